"""Write web pages as ``.warc.gz`` files, with one gzip member per record."""

import base64
import fnmatch
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from cohortqc.llm.warc.framing import encode_chunked, serialize_record
from cohortqc.llm.words import iter_text_slices
from cohortqc.operators.joins import attach_measured
from cohortqc.sources.storage import list_entry_names, mark_complete, rename
from cohortqc.workspace import stored, run_concurrently

PAGE_ID_HEADER = "X-Page-ID"

_TEXT_SUFFIX = ".txt"
_MAX_CONCURRENT_RENAMES = 32

# Literals defined by the WARC 1.1 and HTTP specifications.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size and compression settings for WARC output.

    Blocks larger than ``segment_bytes`` are split into continuation records, which may span files.
    """

    segment_bytes: int = 16_384
    chunk_bytes: int = 4096
    revisit_from_bytes: int = 1000
    records_per_file: int = 65_536
    compression_level: int = 1


DEFAULT_ARCHIVE_LAYOUT = ArchiveLayout()


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = DEFAULT_ARCHIVE_LAYOUT,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest ID is
    written as a response and the others as revisit records. Rows tied for that ID are all responses,
    and null IDs sort lowest. Duplicate rows are each written, with the same record ID.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Other columns are
    ignored. Large pages are segmented, never truncated, and empty input produces no records. The
    ``_SUCCESS`` marker is written last.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["payload"]):
                rows = batch[row_slice].to_pylist()
                records = (
                    record
                    for page in rows
                    for record in _serialize_page(page, layout, warc_date)
                )
                members = [
                    _truncated_gzip_member(record, layout.compression_level)
                    for record in records
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    # Spark's text writer passes bytes through unchanged, and commits each file exactly once.
    members_df = _with_originals(pages, layout).mapInArrow(
        to_gzip_members, "member binary"
    )
    writer = members_df.select(col("member").cast("string")).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        folder, lineSep="\0"
    )
    spark = pages.sparkSession
    part_paths = list_unrenamed_parts(pages.sparkSession, folder)
    archive_paths = (
        f"{path.removesuffix(_TEXT_SUFFIX)}.warc.gz" for path in part_paths
    )
    rename_tasks = (
        partial(rename, spark, *paths) for paths in zip(part_paths, archive_paths)
    )
    run_concurrently(spark, *rename_tasks, at_most=_MAX_CONCURRENT_RENAMES)
    mark_complete(spark, folder)


def list_unrenamed_parts(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of text writer part files that have not yet been renamed to ``.warc.gz``."""
    names = fnmatch.filter(list_entry_names(spark, folder), f"part-*{_TEXT_SUFFIX}")
    return [f"{folder}/{name}" for name in names]


def _with_originals(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Add the ``original`` page for each revisit. Groups by digest, never by the payload itself."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = stored(
        pages.filter(length("payload") >= layout.revisit_from_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    pages = attach_measured(pages, originals, ["content"], "left")
    return pages.withColumn("original", when(is_revisit, col("original")))


def _serialize_page(
    page: dict, layout: ArchiveLayout, warc_date: str
) -> Iterator[bytes]:
    digest = base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], page["content"]
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": _HTTP_CONTENT_TYPE,
    }
    if original:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], page["content"]
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
        yield serialize_record(headers | revisit_headers, _HTTP_HEAD)
    else:
        block = _HTTP_HEAD + encode_chunked(page["payload"], layout.chunk_bytes)
        yield from _split_into_segments(headers, block, layout.segment_bytes)


def _split_into_segments(
    headers: dict, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    yield serialize_record(
        headers | {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(
                headers["WARC-Record-ID"], segment_number
            ),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(
            continuation_headers, block[start : start + segment_bytes]
        )


def _make_record_id(*parts: object) -> str:
    """Derive a deterministic ID from the content, so revisits and task retries can reproduce it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(r"[\s\x00-\x1F]", lambda match: quote(match[0]), url or "about:blank")


def _truncated_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the final zero byte, which the writer adds back as the line separator.

    That byte is the most significant byte of the uncompressed length. If it is nonzero, an empty
    gzip member is appended and truncated instead.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]

"""Read ``.warc.gz`` files into logical records, reassembling segments and decoding HTTP bodies.

Spark's text source decompresses the files and streams them in chunks, so no task loads a whole file.
Only segments are shuffled, to merge each segmented record into a single row. The trade-off is that
the files are decompressed twice: once for unsegmented records and once for segments.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    length,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortqc.llm.warc.framing import (
    VERSION_PREFIX,
    WarcRecord,
    parse_http_response,
    parse_records,
)
from cohortqc.llm.warc.writer import list_unrenamed_parts
from cohortqc.operators.joins import join_lookup
from cohortqc.sources.storage import literal_path

_BATCH_BYTES = 2**22
_HEADER_BYTES = 1024
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RAW_SCHEMA = pa.schema(
    {"headers": _HEADERS_TYPE, "block": pa.binary(), "problem": pa.string()}
)
_DECODED_SCHEMA = pa.schema(
    {
        "headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "problem": pa.string(),
        "status": pa.int32(),
    }
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC files in ``folder`` into one row per logical record.

    The columns are ``record_id``, ``record_type``, ``url``, ``refers_to``, ``headers`` (keyed by
    lowercase name), the HTTP ``status``, ``payload`` and ``problem``.

    Corrupt records are kept, with the error in ``problem`` and a null payload. Revisit records also
    have a null payload. Segments may appear in any order and in any file, and are deduplicated. A
    record is returned once per occurrence of its first segment. A folder with no archives yields no
    rows, and a folder left by an interrupted write raises ``ValueError``.
    """
    if list_unrenamed_parts(spark, folder):
        raise ValueError(f"The writing of the archives in {folder} was not finished")
    chunks = (
        spark.read.option("pathGlobFilter", "*.warc.gz")
        .text(literal_path(folder), lineSep=VERSION_PREFIX.decode())
        .select(col("_metadata.file_path"), col("value").cast("binary"))
    )
    unsegmented = chunks.mapInArrow(
        _decode_unsegmented_records, from_arrow_schema(_DECODED_SCHEMA)
    )
    segments = chunks.mapInArrow(_find_segments, from_arrow_schema(_RAW_SCHEMA))
    reassembled = _reassemble_segments(segments).mapInArrow(
        _decode_reassembled_records, from_arrow_schema(_DECODED_SCHEMA)
    )
    return unsegmented.union(reassembled).select(
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Type").alias("record_type"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Refers-To").alias("refers_to"),
        "headers",
        "status",
        "payload",
        "problem",
    )


def header(name: str) -> Column:
    """Return the value of a record header, or null if it is absent."""
    return try_element_at("headers", lit(name.lower()))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to.

    It is null for other record types and when the response is missing. ``records`` is read twice.
    """
    responses = records.filter("record_type = 'response' AND record_id IS NOT NULL")
    originals = responses.groupBy(col("record_id").alias("refers_to"))
    originals = originals.agg(first(struct(*columns)).alias("original"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = join_lookup(records.filter(is_revisit), originals, ["refers_to"], "left")
    return revisits.unionByName(records.filter(~is_revisit), allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, validating their numbering and total length."""
    segment_number = header("WARC-Segment-Number").try_cast("int")
    origin_id = coalesce(header("WARC-Segment-Origin-ID"), header("WARC-Record-ID"))
    segment = struct(
        segment_number.alias("number"), col("block").cast("string").alias("bytes")
    )
    grouped = segments.groupBy(origin_id.alias("origin")).agg(
        min_by("headers", coalesce(segment_number, lit(2**31 - 1))).alias("headers"),
        sort_array(collect_set(segment)).alias("parts"),
        F.max(header("WARC-Segment-Total-Length").try_cast("long")).alias(
            "total_length"
        ),
        F.max("problem").alias("problem"),
        greatest(count_if(segment_number == 1), lit(1)).alias("n_copies"),
    )
    segment_numbers = col("parts.number")
    block = array_join("parts.bytes", "").cast("binary")
    error = coalesce(
        "problem",
        when(array_distinct(segment_numbers) != segment_numbers, "conflicting segments")
        .when(
            segment_numbers != sequence(lit(1), size(segment_numbers)),
            "missing segment",
        )
        .when(isnull("total_length"), "missing segment")
        .when(length(block) != col("total_length"), "wrong total length"),
    )
    exploded = grouped.withColumn("copy", explode(sequence(lit(1), "n_copies")))
    return exploded.select("headers", block.alias("block"), error.alias("problem"))


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[WarcRecord]:
    """Parse WARC records from batches of file chunks.

    Spark reads each gzip file sequentially in one task, so its chunks are contiguous and ordered.
    """
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for _, file_rows in groupby(rows, key=itemgetter(0)):
        yield from parse_records(
            VERSION_PREFIX + chunk if i else chunk
            for i, (_, chunk) in enumerate(file_rows)
        )


def _is_segment(record: WarcRecord) -> bool:
    return "warc-segment-number" in record.headers


def _decode_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    unsegmented = (
        record for record in _iter_records(batches) if not _is_segment(record)
    )
    return _to_record_batches(map(_decode_record, unsegmented), _DECODED_SCHEMA)


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(filter(_is_segment, _iter_records(batches)), _RAW_SCHEMA)


def _decode_reassembled_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        WarcRecord(dict(headers.as_py()), block.as_py(), error.as_py())
        for batch in batches
        for headers, block, error in zip(*batch.columns)
    )
    return _to_record_batches(map(_decode_record, records), _DECODED_SCHEMA)


def _decode_record(record: WarcRecord) -> tuple:
    headers, block, error = record
    if error or headers.get("warc-type") == "revisit":
        return headers, None, error, None
    is_http = headers.get("content-type", "").startswith("application/http")
    if not is_http or headers.get("warc-type") != "response":
        return headers, block, None, None
    try:
        status, payload = parse_http_response(block)
    except ValueError as exc:
        return headers, None, str(exc), None
    return headers, payload, None, status


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of a few megabytes, estimated from each row's second field."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[1] or b"") + _HEADER_BYTES
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)

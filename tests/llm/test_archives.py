import gzip
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cohortqc.equivalent_sql import load_equivalent_sql
from cohortqc.llm.queries import archive_round_trip
from cohortqc.llm.warc.framing import (
    encode_chunked,
    serialize_record,
    parse_http_response,
    parse_records,
)
from cohortqc.llm.warc.reader import read_archives, resolve_revisits
from cohortqc.llm.warc.writer import ArchiveLayout, write_archives
from tests.comparison import assert_rows_equal
from tests.llm.corpora import run_corpus_sql, make_prose, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: Chunked\r\n\r\n"

# Synthetic page content that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = (
    "0\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n\0é😀"
)


def segment(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    headers = {
        "WARC-Type": "continuation" if segment_number > 1 else "resource",
        "WARC-Record-ID": (
            f"{origin_id}.{segment_number}" if segment_number > 1 else origin_id
        ),
        "WARC-Segment-Origin-ID": origin_id if segment_number > 1 else None,
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return serialize_record(headers, block)


def test_round_trip_matches_equivalent_sql(spark, study_dir):
    expected = run_corpus_sql(load_equivalent_sql("archive_round_trip"), study_dir)
    assert_rows_equal(archive_round_trip(spark, study_dir), expected)


def test_round_trip_matches_equivalent_sql_for_edge_cases_and_revisits(spark, tmp_path):
    multibyte_html = "é" * 500
    long_html = make_prose(200_000, 1)
    rows = [(i, f"http://example.org/{i}", multibyte_html) for i in range(10, 400)]
    rows += [
        (399, "http://example.org/tie", multibyte_html),
        (None, None, multibyte_html),
    ]
    rows += [
        (1, None, None),
        (2, "a\r\nWARC-Type: x", ""),
        (3, "", "x" * 999),
        (4, "", "x" * 999),
    ]
    rows += [(5, "é", long_html), (6, "u", long_html), (6, "u", long_html)]
    rows += [(7, "u", WARC_LIKE_PAYLOAD * 900), (None, "", "")]
    pages = table(spark, rows, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "original": lit(2)}
    )
    for i, input_df in enumerate((pages, pages.limit(0))):
        (input_dir := tmp_path / str(i)).mkdir()
        pq.write_table(input_df.toArrow(), input_dir / "pages.parquet")
        expected = run_corpus_sql(
            load_equivalent_sql("archive_round_trip"), str(input_dir)
        )
        assert_rows_equal(archive_round_trip(spark, str(input_dir)), expected)


def test_archives_are_standard_gzip_and_segments_can_span_files(spark, tmp_path):
    html = WARC_LIKE_PAYLOAD * 3
    archive_dir = str(tmp_path / "crawl [1]")
    layout = ArchiveLayout(
        segment_bytes=50, chunk_bytes=7, revisit_from_bytes=1, records_per_file=3
    )
    write_archives(
        table(spark, [(1, "a b", html), (2, "c", html)], PAGES_SCHEMA),
        archive_dir,
        layout,
    )
    archives = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive_dir).glob("*.warc.gz")
    ]
    assert len(archives) > 2
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in archives
    )
    records = resolve_revisits(read_archives(spark, archive_dir), "payload")
    body = html.encode()
    assert_rows_equal(
        records.select(
            "record_type", "url", "status", "payload", col("original.payload")
        ),
        [("response", "c", 200, body, None), ("revisit", "a%20b", None, None, body)],
    )


def test_reassembles_segments_in_order_and_reports_corrupt_records(spark, tmp_path):
    # Synthetic records, most of them deliberately corrupt.
    records = [segment("sound", i + 1, bytes([250, i])) for i in range(11)]
    records += [records[4], segment("sound", 12, bytes([250, 11]), 24)]
    records += [segment("gap", 1, b"a"), segment("gap", 3, b"c", 3)]
    records += [segment("open", 1, b"a"), segment("headless", 2, b"b", 2)]
    records += [segment("short", 1, b"a"), segment("short", 2, b"b", 3)]
    records += [
        segment("two", 1, b"a"),
        segment("two", 2, b"b", 2),
        segment("two", 2, b"c", 2),
    ]
    headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    records += [
        serialize_record(
            {"WARC-Record-ID": "chunks", **headers}, CHUNKED_HTTP_HEADER + b"5\r\nab"
        )
    ]
    records += [b"WARC/1.0\r\nwarc-record-id:\r\n unsized\r\n\r\njunk\r\n\r\n"]
    Random(0).shuffle(records)
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:11])))
    truncated = serialize_record({"WARC-Record-ID": "cut"}, b"0123456789")[:-8]
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(b"".join(records[11:]) + truncated)
    )
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("sound", b"".join(bytes([250, i]) for i in range(12)), None),
            ("gap", None, "missing segment"),
            ("open", None, "missing segment"),
            ("headless.2", None, "missing segment"),
            ("short", None, "wrong total length"),
            ("two", None, "conflicting segments"),
            ("chunks", None, "broken chunk framing"),
            ("unsized", None, "no content length"),
            ("cut", None, "truncated record"),
        ],
    )


@given(
    st.lists(st.sampled_from([b"", b"\r\n\r\n", WARC_LIKE_PAYLOAD.encode()])),
    st.integers(1, 60),
)
def test_record_parsing_is_independent_of_buffer_size(blocks, buffer_size):
    data = b"".join(serialize_record({}, block) for block in blocks)
    buffers = (
        data[offset : offset + buffer_size]
        for offset in range(0, len(data), buffer_size)
    )
    assert [record.block for record in parse_records(buffers)] == blocks


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert parse_http_response(
        CHUNKED_HTTP_HEADER + encode_chunked(payload, chunk_size)
    ) == (404, payload)


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    body = b"A;name=value\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    assert parse_http_response(CHUNKED_HTTP_HEADER + body) == (404, b"0123456789")
    assert parse_http_response(b"HTTP/1.0 200 OK\r\n\r\n" + body) == (200, body)
    with pytest.raises(ValueError):
        parse_http_response(body)


def test_read_rejects_output_of_write_interrupted_during_rename(
    spark, tmp_path, monkeypatch
):
    def rename_first_part_only(spark, path: str, new_path: str) -> None:
        if "part-00000" not in path:
            raise OSError("Stopped on purpose")
        Path(path).rename(new_path)

    monkeypatch.setattr("cohortqc.llm.warc.writer.rename", rename_first_part_only)
    pages = table(
        spark, [(i, None, "page") for i in range(20)], PAGES_SCHEMA
    ).repartition(3)
    with pytest.raises(OSError, match="on purpose"):
        write_archives(pages, f"{tmp_path}/out")
    assert (
        list(tmp_path.glob("out/*.warc.gz"))
        and not (tmp_path / "out/_SUCCESS").exists()
    )
    with pytest.raises(ValueError, match="not finished"):
        read_archives(spark, f"{tmp_path}/out")

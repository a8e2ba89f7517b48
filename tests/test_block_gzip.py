"""Tests for reading BGZF files in independent byte ranges. Some inputs are deliberately corrupted."""

import gzip
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from cohortqc.columns import FILE_KEY
from cohortqc.plans.filtering import filter_files
from cohortqc.plans.pieces import build_split_index, scan_folder
from cohortqc.sources import bgzf, split_gzip
from cohortqc.sources.files import read_gzip_lines
from cohortqc.sources.study import list_cohort_files
from tests.builders import HEADERS, call, gzip_lines, write_tree
from tests.comparison import assert_rows_equal

VCF_LINES = [*HEADERS, *(call(pos, "0|1" if pos % 3 else "1|1") for pos in range(3000))]


def compress_bgzf(text: bytes | list[str], block_size: int) -> bytes:
    text = (
        text
        if isinstance(text, bytes)
        else "".join(f"{line}\n" for line in text).encode()
    )
    return bgzf.compress_blocks(text, block_size) + bgzf.EOF_BLOCK


def read_in_ranges(content: bytes, range_bytes: int) -> tuple[list[bytes], Counter]:
    """Return the text of each byte range and the number of times each gzip member was decompressed."""
    inflate_counts = Counter()

    class CountingReader(bgzf.BlockReader):
        def _inflated(self, member: int):
            inflate_counts[member] += 1
            return super()._inflated(member)

    def read_range(start: int) -> bytes:
        fragments = CountingReader(pa.BufferReader(content)).owned_text(
            start, start + range_bytes
        )
        return b"".join(text for _, text in fragments)

    return [
        read_range(start) for start in range(0, len(content), range_bytes)
    ], inflate_counts


def test_output_is_valid_gzip_with_standard_eof_marker():
    noise = b"".join(zlib.crc32(bytes(n)).to_bytes(4) for n in range(40_000))
    assert gzip.decompress(compress_bgzf(noise, bgzf.MAX_TEXT_BYTES)) == noise
    assert (
        bgzf.EOF_BLOCK.hex()
        == "1f8b08040000000000ff0600424302001b0003000000000000000000"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("aaab\r\n", max_size=9), st.integers(0, 9)), max_size=14
    ),
    st.integers(1, 150),
)
def test_ranges_split_on_line_boundaries_and_inflate_members_at_most_twice(
    members, range_bytes
):
    content = bgzf.EOF_BLOCK + b"".join(
        (bgzf.block if use_bgzf else gzip.compress)(text.encode())
        for text, use_bgzf in members
    )
    texts, inflate_counts = read_in_ranges(content, range_bytes)
    assert b"".join(texts) == gzip.decompress(content)
    assert all(text.endswith(b"\n") for text in list(filter(None, texts))[:-1])
    assert max(inflate_counts.values()) <= 2


def test_blocks_embedded_in_payload_are_not_treated_as_boundaries():
    outer_block = bgzf.block(
        b"line\n" + bgzf.block(b"not\na line\n") * 20 + b"\n", level=0
    )
    content = outer_block * 3 + bgzf.EOF_BLOCK
    texts, inflate_counts = read_in_ranges(content, 100)
    assert b"".join(texts) == gzip.decompress(content) and len(inflate_counts) == 4


def test_corrupt_or_truncated_input_raises_or_matches_gzip():
    text = b"one\ntwo\nthree\nfour\nfive\n"
    content = compress_bgzf(text, 5)
    for offset in range(len(content)):
        flipped = (
            content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]
        )
        for corrupted in (flipped, content[:offset]):
            try:
                texts, _ = read_in_ranges(corrupted, 40)
            except (OSError, EOFError, zlib.error):
                continue
            assert b"".join(texts) == gzip.decompress(corrupted)


def test_parallel_read_matches_single_task_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(split_gzip, "CHUNK_BYTES", 700)
    edge_case_text = (
        "é\r\n\n" * 40 + "a\rb\r\r\n" * 40 + "long" * 900
    ).encode() + b"\ncaf\xe9\nno end"
    tree = {
        "Cohort_A/genome.gz": compress_bgzf(VCF_LINES, 512),
        "Cohort_A/odd.gz": compress_bgzf(edge_case_text, 7),
        "Cohort_A/mixed.gz": compress_bgzf(edge_case_text, 90)
        + gzip.compress(edge_case_text)
        + compress_bgzf(edge_case_text, 90),
        "Cohort_A/plain.gz": VCF_LINES,
        "Cohort_A/small.gz": compress_bgzf(["x"], 7),
        "Cohort_A/none.gz": bgzf.EOF_BLOCK,
        "Cohort_A/zero bytes.gz": b"",
    }
    files_df = list_cohort_files(spark, write_tree(tmp_path, tree))
    expected = (
        read_gzip_lines(files_df, FILE_KEY).orderBy(*FILE_KEY, "line_no").collect()
    )
    assert_rows_equal(
        split_gzip.read_numbered_lines(files_df, FILE_KEY, 1000), expected
    )
    ordered_df = split_gzip.read_ordered_lines(files_df, FILE_KEY, 1000)
    actual = sorted(ordered_df.withColumn("task", spark_partition_id()).collect())
    assert [(row.file_name, row.line) for row in actual] == [
        row[1::2] for row in expected
    ]
    tasks_per_file = Counter(
        name for name, _ in {(row.file_name, row.task) for row in actual}
    )
    assert tasks_per_file["genome.gz"] > 4 and tasks_per_file["plain.gz"] == 1


def test_filtering_preserves_line_order_across_ranges(spark, tmp_path):
    root = write_tree(
        tmp_path / "in", {"Cohort_A/genome.gz": compress_bgzf(VCF_LINES, 512)}
    )
    files_df = list_cohort_files(spark, root)
    filter_files(
        files_df, split_gzip.read_ordered_lines(files_df, FILE_KEY, 1000)
    ).write(str(tmp_path))
    output_lines = gzip_lines(
        tmp_path / "filtered_gvcf/Cohort_A/genome.het_dp20_gq30.gz"
    )
    assert output_lines == [line for line in VCF_LINES if "1|1" not in line]


@pytest.mark.parametrize("range_bytes", [1, 70, 10**6])
def test_lines_are_counted_in_the_split_containing_their_first_byte(
    spark, tmp_path, range_bytes
):
    passing, failing = (f"{call(1, gt)}\n".encode() for gt in ("0|1", "0/1"))
    payloads = [
        b"#h\n" + passing[:9],
        passing[9:20],
        b"",
        passing[20:],
        b"\n" + failing,
        passing,
    ]
    tree = {
        "Cohort_A/a.gz": b"".join(map(bgzf.block, payloads)),
        "Cohort_A/plain.gz": VCF_LINES[:5],
    }
    files_df = list_cohort_files(spark, write_tree(tmp_path, tree))
    assert_rows_equal(
        build_split_index(files_df, range_bytes=range_bytes).drop(
            "cohort", "piece_offset"
        ),
        [
            ("a.gz", 1, 1, 2, 1, 1),
            ("a.gz", 2, None, 0, 0, 0),
            ("a.gz", 3, None, 0, 0, 0),
            ("a.gz", 4, 3, 2, 1, 0),
            ("a.gz", 5, 5, 1, 1, 1),
            ("plain.gz", 1, 1, 5, 3, 2),
        ],
    )


def test_corrupt_file_raises_with_its_path_unless_cohort_is_excluded(spark, tmp_path):
    valid_content = compress_bgzf(VCF_LINES, 512)
    tree = {
        "A/_any name": compress_bgzf(["x"], 9),
        "B/bad.gz": valid_content[:5000] + b"?" + valid_content[5001:],
    }
    root = write_tree(tmp_path, tree)
    result_df = scan_folder(spark, root, cohorts=["A", "absent"])
    assert_rows_equal(result_df, [("A", "_any name", 1, 0, 1, 1, 0, 0)])
    assert scan_folder(spark, root, cohorts=[]).isEmpty()
    with pytest.raises(PySparkException, match="Unreadable gzip file .*B/bad.gz"):
        scan_folder(spark, root, range_bytes=1000)

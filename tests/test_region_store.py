"""Test sorted, indexed variant files and region lookups that read only the matching splits."""

from random import Random

import pytest
from pyspark.errors import PySparkException

from cohortqc.functions.bins import LEAF_BIN_BITS
from cohortqc.sources import bgzf
from cohortqc.sources.region_store import (
    Region,
    look_up_regions,
    find_matching_splits,
    write_region_store,
)
from tests.builders import HEADERS, block, call, gzip_lines, make_lines_df
from tests.comparison import assert_rows_equal

CHROMS = ["chr1", "1", "HLA-A*01:01"]


def random_pos_near_boundary(rng: Random) -> int:
    return max((rng.randrange(80) << LEAF_BIN_BITS) + rng.randint(-2, 2), 0)


def random_spans(seed: int, count: int) -> list[tuple[str, int, int, str]]:
    """Generate (chrom, start, end, line) tuples for passing records of widely varying length."""
    rng, spans = Random(seed), []
    for _ in range(count):
        chrom = rng.choice(CHROMS)
        pos = random_pos_near_boundary(rng)
        if rng.random() < 0.02:
            block_end = rng.choice([0, pos + 8 ** rng.randrange(13)])
            spans.append(
                (
                    chrom,
                    pos,
                    max(pos, block_end),
                    block(pos, block_end, "0|1", chrom=chrom),
                )
            )
        else:
            ref = "é" * rng.randrange(4)
            ref_end = max(pos, pos + len(ref) - 1)
            spans.append((chrom, pos, ref_end, call(pos, "1|0", chrom=chrom, ref=ref)))
    return spans


LARGE_POSITION = 999_999_999_999
SPANS = {
    "big.gz": random_spans(1, 3000),
    "big": random_spans(2, 40) * 2,
    "far.gz": [
        (
            "chr1",
            LARGE_POSITION,
            LARGE_POSITION + 69_999,
            call(LARGE_POSITION, "0|1", ref="A" * 70_000),
        )
    ],
}
EXCLUDED_LINES = [call(5, "0/1"), call("x", "0|1"), "short", ""]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    files = {
        name: [*(span[3] for span in spans), *EXCLUDED_LINES, *HEADERS]
        for name, spans in SPANS.items()
    }
    store_dir = tmp_path_factory.mktemp("regions") / "store [1]"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines_df = make_lines_df(session, {**files, "nothing.gz": EXCLUDED_LINES})
    write_region_store(lines_df, str(store_dir), piece_bytes=600)
    return store_dir


def test_files_contain_headers_then_records_sorted_by_chrom_and_pos(store):
    for name, spans in SPANS.items():
        path = store / f"files/Cohort_A/{name}.sorted.gz"
        sorted_spans = sorted(spans, key=lambda span: span[:2])
        assert gzip_lines(path) == [*HEADERS, *(span[3] for span in sorted_spans)]
        assert path.read_bytes().endswith(bgzf.EOF_BLOCK)
    assert gzip_lines(store / "files/Cohort_A/nothing.gz.sorted.gz") == []


def test_region_lookup_matches_full_scan(spark, store):
    rng = Random(3)
    regions = [
        ("chr1", 0, 10**30),
        ("chr1", LARGE_POSITION + 69_999, LARGE_POSITION + 70_000),
        ("chr9", 1, 10**9),
    ] * 2
    for _ in range(150):
        start = random_pos_near_boundary(rng)
        regions.append(
            (rng.choice(CHROMS), start, start + rng.choice([0, 1, 9, 10**6]))
        )
    expected = [
        (f"{chrom}:{start}-{end}", "Cohort_A", name, *span[1:])
        for chrom, start, end in regions
        for name, spans in SPANS.items()
        for span in spans
        if span[0] == chrom and span[1] <= end and span[2] >= start
    ]
    region_strings = [f"{chrom}:{start}-{end}" for chrom, start, end in regions]
    assert_rows_equal(look_up_regions(spark, str(store), region_strings), expected)
    assert look_up_regions(spark, str(store), []).isEmpty()


def test_lookup_reads_only_matching_splits(spark, store):
    regions = [f"1:{3 << LEAF_BIN_BITS}-{4 << LEAF_BIN_BITS}"]
    path = store / "files/Cohort_A/big.gz.sorted.gz"
    expected = look_up_regions(spark, str(store), regions).collect()
    content = path.read_bytes()
    splits = (
        find_matching_splits(spark, str(store), regions)
        .filter("file_name = 'big.gz'")
        .collect()
    )
    assert 0 < sum(split.n_bytes for split in splits) < len(content) / 30
    # Deliberately corrupt the file by zeroing every byte outside the matching splits.
    corrupted = bytearray(len(content))
    for byte_range in (
        slice(split.offset, split.offset + split.n_bytes) for split in splits
    ):
        corrupted[byte_range] = content[byte_range]
    path.write_bytes(corrupted)
    try:
        assert_rows_equal(look_up_regions(spark, str(store), regions), expected)
        with pytest.raises(
            PySparkException, match="big.gz.sorted.gz: .* not the one indexed"
        ):
            look_up_regions(spark, str(store), ["chr1:1-9999999"]).collect()
    finally:
        path.write_bytes(content)


@pytest.mark.parametrize(
    "text", ["chr1", "chr1:5", "chr1:9-8", "chr1:-1-5", "chr1:1-2 "]
)
def test_rejects_malformed_region(text):
    with pytest.raises(ValueError, match="CHROM:FIRST-LAST"):
        Region.parse(text)


def test_rejects_directory_without_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Region index"):
        look_up_regions(spark, str(tmp_path), ["chr1:1-2"])

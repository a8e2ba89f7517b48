"""Test interval operations, BED file parsing and counts within target regions."""

from random import Random

import pytest

from cohortqc.cli import main
from cohortqc.genetics.targets import shared_regions, target_het_counts
from cohortqc.operators.intervals import covered_positions, merge_intervals
from cohortqc.plans.targets import SHARED_REGIONS, TARGET_COUNTS
from cohortqc.sources.bed import read_bed
from tests.builders import (
    block,
    call,
    make_df,
    make_lines_df,
    read_part_lines,
    write_tables,
    write_tree,
)
from tests.comparison import assert_rows_equal

REGIONS_SCHEMA = "chrom string, start_pos bigint, end_pos bigint"
BUCKET_BORDER, FAR = 2**22, 999_999_999_999


def test_interval_operations_match_python_sets(spark, many_partitions):
    rng, chroms = Random(0), ["chr1", "1", None]
    positions = range(BUCKET_BORDER - 400, BUCKET_BORDER + 400)
    starts = [(rng.choice(chroms), rng.choice(positions)) for _ in range(400)]
    short_intervals = [
        (chrom, start, start + rng.randint(-2, 12)) for chrom, start in starts
    ] * 2
    covered = {
        (chrom, pos)
        for chrom, start, end in short_intervals
        for pos in range(start, end + 1)
    }
    edge_cases = [
        ("chrX", 5, FAR),
        ("chrX", 10**9, 10**9),
        ("chrX", None, 4),
        ("chrX", 1, None),
    ]
    intervals_df = make_df(spark, short_intervals + edge_cases, REGIONS_SCHEMA)

    def find_end(chrom: str | None, pos: int) -> int:
        return find_end(chrom, pos + 1) if (chrom, pos + 1) in covered else pos

    merged = [
        (chrom, pos, find_end(chrom, pos))
        for chrom, pos in covered
        if (chrom, pos - 1) not in covered
    ]
    assert_rows_equal(
        merge_intervals(intervals_df, ["chrom"]), [*merged, ("chrX", 5, FAR)]
    )

    queries = [
        (chrom, pos) for chrom in [*chroms, "chr2"] for pos in positions[::2]
    ] * 2
    queries += [("chrX", pos) for pos in (None, 4, 5, FAR, FAR + 1)]
    result_df = covered_positions(
        make_df(spark, queries, "chrom string, pos bigint"), intervals_df, ["chrom"]
    )
    assert_rows_equal(
        result_df, covered.intersection(queries) | {("chrX", 5), ("chrX", FAR)}
    )


def test_read_bed_converts_zero_based_half_open_coordinates(spark, tmp_path):
    lines = [
        "# kit",
        "track name=x",
        "",
        "chr1\t99\t200\tA B\t0",
        "track1 0  1",
        "chr1\t7\t7",
    ]
    write_tree(tmp_path, {"kit [1].bed.gz": lines})
    regions_df = read_bed(spark, f"{tmp_path}/kit [1].bed.gz")
    assert_rows_equal(regions_df, [("chr1", 100, 200), ("track1", 1, 1)])


def test_read_bed_rejects_malformed_lines(spark, tmp_path):
    write_tree(
        tmp_path, {"kit.bed": ["chr1\t1\t2", "chr1\t9\t8", "chr1\t5", "chr1\t-1\t4"]}
    )
    with pytest.raises(ValueError, match="3 lines of .* are no regions"):
        read_bed(spark, f"{tmp_path}/kit.bed")


def test_genome_and_panel_het_counts_match_in_shared_regions(spark, tmp_path):
    hets = [call(pos, "0|1") for pos in (100, 150, 200)]
    files = {
        ("Cohort_A", "x.gz"): [
            block(1, 9000),
            *hets,
            *(call(pos, "0|1") for pos in (99, 201, "?")),
        ],
        ("Cohort_B", "x.gz"): [block(101, 149), block(151, 199), *hets],
        ("Cohort_B", "no_blocks.gz"): [
            call(120, "1|0"),
            call(120, "1|0"),
            call(130, "0/1"),
        ],
        ("Cohort_B", "no_calls.gz"): ["#header"],
    }
    rows = [
        (*key, *numbered_line)
        for key, lines in files.items()
        for numbered_line in enumerate(lines)
    ]
    tables_dir = write_tables(tmp_path, {"gvcf_lines": rows})
    output_dir = tmp_path / "output"
    assert main(["shared", tables_dir, str(output_dir), "--min-share", "1"], spark) == 0
    assert read_part_lines(output_dir / SHARED_REGIONS) == ["chr1\t99\t200"]
    assert (
        main(
            ["targets", tables_dir, str(output_dir / SHARED_REGIONS), str(output_dir)],
            spark,
        )
        == 0
    )
    expected = [
        (*key, *counts) for key, counts in zip(files, [(6, 3), (3, 3), (2, 2), (0, 0)])
    ]
    assert_rows_equal(spark.read.parquet(str(output_dir / TARGET_COUNTS)), expected)


def test_shared_regions_are_empty_without_reference_blocks(spark):
    lines_df = make_lines_df(spark, {"a.gz": [call(1, "0|1")]})
    assert_rows_equal(
        target_het_counts(lines_df, shared_regions(lines_df)),
        [("Cohort_A", "a.gz", 1, 0)],
    )
    with pytest.raises(ValueError, match="above 0"):
        shared_regions(lines_df, min_share=0)

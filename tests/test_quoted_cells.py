"""Test that tabs, quotes and line breaks round-trip through every output file. All data is synthetic."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cohortqc.columns import COUNTER_COLUMNS, COUNTS_COLUMNS, PUBLISHED_COLUMNS
from cohortqc.operators.counts import read_cohort_counts, cast_published_columns
from cohortqc.plans.full_run import run_folder
from cohortqc.plans.stepwise import run_in_steps
from cohortqc.sources import saved, sinks
from cohortqc.sources.sheet_records import parse_sheet_records
from tests.builders import call, make_df, read_part_lines, write_tree
from tests.comparison import assert_rows_equal

CELL_VALUES = [
    "a\r\nb",
    "a\rb",
    "\n",
    "tab\there",
    '"',
    '""a"\t"',
    "back\\slash\\",
    "\ufeffmarked",
    "#hash",
    " \x00 ",
    "SampleID\tAge\tAncestry\tIQ\nS9\t33\tNorth\t100",
    "line\r\n" * 500,
]


def format_with_csv_writer(rows: list[list[str]], line_end: str) -> str:
    """Format the rows as TSV, quoted by Python's csv.writer."""

    def format_row(row: list[str]) -> str:
        buffer = io.StringIO(newline="")
        csv.writer(buffer, delimiter="\t").writerow(row)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    return "".join(map(format_row, rows))


@given(
    st.lists(st.lists(st.text('a"\t\r\n ', max_size=8), max_size=4), max_size=6),
    st.sampled_from(["\n", "\r\n", "\r"]),
)
def test_properly_quoted_rows_round_trip(rows, line_end):
    lines = io.StringIO(format_with_csv_writer(rows, line_end), newline="")
    assert list(parse_sheet_records(lines, strict_quotes=True)) == rows


def test_unclosed_quote_does_not_consume_following_rows():
    lines = ["SampleID\tAncestry", '0\t"North', *(f"{i}\tx" for i in range(1, 5000))]
    assert list(parse_sheet_records(iter(lines))) == [
        line.split("\t") for line in lines
    ]


@pytest.mark.parametrize("n_parts", [1, 24])
def test_cells_round_trip_for_any_number_of_part_files(
    spark, tmp_path, configure, many_partitions, monkeypatch, n_parts
):
    configure("spark.sql.shuffle.partitions", n_parts)
    monkeypatch.setattr(sinks, "ROWS_PER_PART", 1)
    cell_pairs = [(cell, CELL_VALUES[i - 1]) for i, cell in enumerate(CELL_VALUES)]
    samples = [("Cohort_A", i, *pair) for i, pair in enumerate(cell_pairs)]
    df = make_df(
        spark,
        samples,
        "cohort string, row_no bigint, sample_id string, ancestry string",
    )
    missing_columns = {*COUNTS_COLUMNS, "line_count", "note"}.difference(df.columns)
    for write in (
        sinks.write_manifest,
        sinks.write_all_counts,
        sinks.write_cohort_counts,
    ):
        write(df.withColumns(dict.fromkeys(missing_columns, lit(None))), str(tmp_path))
    cohort_counts_dir = tmp_path / sinks.COHORT_COUNTS_DIR
    assert len(list(cohort_counts_dir.rglob("part-*"))) == min(
        n_parts, len(samples) + 1
    )
    for loaded_df in (
        saved.read_manifest(spark, f"{tmp_path}/{sinks.MANIFEST_FILE}"),
        saved.read_counts(spark, f"{tmp_path}/{sinks.ALL_COUNTS_FILE}"),
        saved.read_counts(spark, str(cohort_counts_dir)),
        read_cohort_counts(
            saved.read_counts_folder(spark, str(cohort_counts_dir))
        ).rows,
    ):
        assert_rows_equal(loaded_df.select("sample_id", "ancestry"), cell_pairs)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reads_external_manifest_with_any_line_ending(spark, tmp_path, line_end):
    rows = [[cell, "MISSING"] for cell in CELL_VALUES]
    text = format_with_csv_writer([["SampleID", "Note"], *rows], line_end)
    root = write_tree(tmp_path, {"manifest.tsv": text.encode()})
    assert_rows_equal(saved.read_manifest(spark, f"{root}/manifest.tsv"), rows)


def test_log_is_sorted_by_file(spark, tmp_path, many_partitions):
    files = [(f"Cohort_{i % 7}", f"{i:03d}.gz", f"{i % 7}-{i:03d}") for i in range(200)]
    funnel_df = make_df(
        spark, files, "cohort string, file_name string, filtered_gz_file string"
    )
    sinks.write_log(
        funnel_df.withColumns(dict.fromkeys(COUNTER_COLUMNS, lit(0))),
        str(tmp_path),
        "append",
    )
    outputs = [line.split()[2] for line in read_part_lines(tmp_path / sinks.LOG_FILE)]
    assert len(outputs) == 200 and outputs == sorted(outputs)


def test_stepwise_and_full_runs_agree_on_free_text(spark, tmp_path, many_partitions):
    rows = [
        [f"{i:02d}", "41", cell, "99"]
        for i, cell in enumerate([*CELL_VALUES, "a\t1\n77\t2\tb"])
    ]
    sheet = format_with_csv_writer([["SampleID", "Age", "Ancestry", "IQ"], *rows], "\n")
    tree = {
        "Cohort_A/metadata.tsv": sheet.encode(),
        "Cohort_A/00.gz": [call(1, "0|1")] * 7,
    }
    root = write_tree(tmp_path / "in", tree)
    expected = [
        (row[0], 41, row[2], 99, "Cohort_A", 7 if row[0] == "00" else None)
        for row in rows
    ]
    assert_rows_equal(
        run_in_steps(spark, root, f"{tmp_path}/steps", strict_quotes=True), expected
    )
    counts_df = run_folder(spark, root, f"{tmp_path}/run", strict_quotes=True)
    assert_rows_equal(
        cast_published_columns(counts_df).select(*PUBLISHED_COLUMNS), expected
    )


def test_stepwise_run_publishes_samples_without_files(spark, tmp_path):
    root = write_tree(tmp_path / "in", {"Cohort_A/metadata.tsv": ["SampleID", "007"]})
    published_df = run_in_steps(spark, root, f"{tmp_path}/out")
    assert_rows_equal(published_df, [("007", None, None, None, "Cohort_A", None)])

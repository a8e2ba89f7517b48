"""Integration tests for the five pipeline steps, run on disk individually and as a single job."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortqc.cli import main
from cohortqc.functions.names import in_cohort_folder
from cohortqc.operators.logs import get_latest_entries, parse_log_entries
from cohortqc.plans.filtering import filter_work_list
from cohortqc.plans.full_run import run_folder
from cohortqc.plans.ingest import ingest_folder, store_calls
from cohortqc.plans.publish import publish_folder
from cohortqc.plans.queries import (
    merge_run_counts,
    publish_cohorts,
    sample_sheet_scan,
    work_list,
)
from cohortqc.plans.report import report_folder
from cohortqc.plans.verify import verify_folder
from cohortqc.sources.saved import read_cohort_tables, read_counts, read_log
from cohortqc.sources.tables import read_table
from tests.builders import (
    CALL_CASES,
    CASE_RECORDS,
    HEADERS,
    gzip_lines,
    make_lines_df,
    read_part_lines,
    write_tree,
)
from tests.comparison import assert_rows_equal, query_rows

PUBLISHED_COLUMNS = ["SampleID", "Age", "Ancestry", "IQ", "Cohort", "Het_Count"]
FILE_TREE = {
    "Cohort_A/metadata.tsv": [
        "SampleID\tAge\tAncestry\tIQ",
        *(
            f"{id_}\t30\tNA\t>89"
            for id_ in ["001", "002", "003", "004", "005", "S1", "S10"]
        ),
    ],
    "Cohort_A/001.gvcf.gz": [*HEADERS, *CASE_RECORDS, "cut\tshort", ""],
    "Cohort_A/003.gvcf.gz": HEADERS,
    "Cohort_A/003.rerun.gvcf.gz": HEADERS,
    "Cohort_A/004.gvcf.gz": HEADERS,
    "Cohort_A/005.gvcf.gz": [],
    "Cohort_A/S1.gvcf.gz": HEADERS,
    "Cohort_A/S10.gvcf.gz": HEADERS + CASE_RECORDS[:3],
    "Cohort_B/metadata.tsv": [
        "IQ\tSampleID\tAge",
        *(f"100\t{id_}\t41" for id_ in ["001", "T1", "T10", "T10"]),
    ],
    "Cohort_B/001.gvcf.gz": HEADERS + CASE_RECORDS[:3],
    "Cohort_B/T10.gvcf.gz": HEADERS + CASE_RECORDS[3:6],
    "Cohort_B/orphan.gvcf.gz": b"corrupt, and never to be opened",
    "Cohort_C/001.gvcf.gz": HEADERS,
    "Other/metadata.tsv": ["no id here"],
    "Other/001.gvcf.gz": HEADERS,
}
# Cohort, sample ID, note, line count, record count, and counts after the GT, DP and GQ filters.
EXPECTED = [
    ("Cohort_A", "001", "NORMAL", 31, 27, 17, 11, 8),
    ("Cohort_A", "002", "MISSING", None, None, None, None, None),
    ("Cohort_A", "003", "MULTIPLE_MATCH", None, None, None, None, None),
    ("Cohort_A", "004", "NORMAL", 2, 0, 0, 0, 0),
    ("Cohort_A", "005", "NORMAL", 0, 0, 0, 0, 0),
    ("Cohort_A", "S1", "MULTIPLE_MATCH", None, None, None, None, None),
    ("Cohort_A", "S10", "NORMAL", 5, 3, 2, 1, 1),
    ("Cohort_B", "001", "NORMAL", 5, 3, 2, 1, 1),
    ("Cohort_B", "T1", "NORMAL", 5, 3, 3, 2, 1),
    ("Cohort_B", "T10", "NORMAL", 5, 3, 3, 2, 1),
    ("Cohort_B", "T10", "NORMAL", 5, 3, 3, 2, 1),
]


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    return write_tree(tmp_path_factory.mktemp("input"), FILE_TREE)


@pytest.fixture(scope="module")
def output(spark, tree, tmp_path_factory):
    """Return the output directory of a run on `tree` that overwrote a run on different input."""
    output_dir = tmp_path_factory.mktemp("output")
    old_files = {
        "Cohort_Old/metadata.tsv": ["SampleID", "x"],
        "Cohort_Old/x.gz": CASE_RECORDS,
    }
    (output_dir / "notes.txt").write_text("not ours")
    for root in (write_tree(tmp_path_factory.mktemp("earlier"), old_files), tree):
        assert main(["run", root, str(output_dir)], spark) == 0
    return output_dir


def read_sample_counts(spark, folder):
    count_columns = ["n_records", "after_gt_het", "after_dp", "het_count"]
    return read_counts(spark, str(folder)).select("cohort", "sample_id", *count_columns)


def test_writes_combined_and_per_cohort_counts(spark, output):
    for name in ("all_cohorts_progressive_counts.tsv", "cohort_counts"):
        assert_rows_equal(
            read_sample_counts(spark, output / name),
            [row[:2] + row[4:] for row in EXPECTED],
        )
        assert "002\t30\tNA\t>89\tCohort_A" + "\tNA" * 7 in read_part_lines(
            output / name
        )


def test_manifest_and_work_list_contain_full_paths(tree, output):
    manifest = read_part_lines(output / "file_check.tsv")
    assert (
        manifest[0] == "SampleID\tAge\tAncestry\tIQ\tCohort\tGZ_File\tLine_Count\tNote"
    )
    assert (
        f"T1\t41\t\t100\tCohort_B\t{tree}/Cohort_B/T10.gvcf.gz\t5\tNORMAL" in manifest
    )
    rows = [line.split("\t") for line in manifest[1:]]
    actual = [(row[4], row[0], row[7], int(row[6]) if row[6] else None) for row in rows]
    assert actual == [row[:4] for row in EXPECTED]
    assert read_part_lines(output / "gz_index.txt") == [
        row[5] for row in rows if row[5]
    ]


def test_each_matched_file_is_filtered_and_logged_once(output):
    filtered_dir = output / "filtered_gvcf"
    passing = [
        line for line, case in zip(CASE_RECORDS, CALL_CASES) if case[2] == "pass"
    ]
    assert (
        gzip_lines(filtered_dir / "Cohort_A/001.gvcf.het_dp20_gq30.gz")
        == HEADERS + passing
    )
    assert gzip_lines(filtered_dir / "Cohort_A/005.gvcf.het_dp20_gq30.gz") == []
    log = read_part_lines(output / "log.txt")
    assert len(log) == len(list(filtered_dir.glob("*/*.gz"))) == 6
    assert (
        "[OK] in=T10.gvcf.gz out=T10.gvcf.het_dp20_gq30.gz "
        "N_Records=3 After_GT_Het=3 After_DP=2 After_GQ=1 Het_Count=1"
    ) in log


def test_cohort_tables_share_the_published_schema(output):
    schemas = {
        pq.read_schema(part).remove_metadata()
        for part in output.glob("cohorts/*/part-*")
    }
    types = ["string", "double", "string", "double", "string", "int64"]
    assert schemas == {pa.schema(zip(PUBLISHED_COLUMNS, types))}


def test_rerun_overwrites_only_its_own_outputs(output):
    assert not list(output.rglob("*Cohort_Old*"))
    assert (output / "notes.txt").read_text() == "not ours"


def test_report_writes_all_tables(output):
    assert_rows_equal(pq.read_table(output / "report/overview"), [(11, 6, 9, 2)])
    row_counts = {
        table.name: pq.read_table(table).num_rows
        for table in (output / "report").iterdir()
    }
    assert row_counts == {
        "overview": 1,
        "summary": 5,
        "box_stats": 5,
        "outliers": 1,
        "scatter": 12,
    }


def test_report_summarizes_only_available_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"Cohort": ["A", None], "Age": [1, 2]}), tmp_path / "a.parquet"
    )
    summary_df = report_folder(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(
        summary_df.select("cohort", "cohort_order", "mean"),
        [("A", 1, 1), (None, None, 2)],
    )
    overview = pq.read_table(tmp_path / "report/overview").to_pylist()
    assert overview == [{"n_rows": 2, "n_columns": 2, "n_cohorts": 2}]


def test_samples_are_listed_despite_unbalanced_quote_and_no_matching_files(
    spark, tmp_path
):
    samples = [("001", '"41'), ("002", " "), ("003", "7")]
    sheet = ["SampleID\tAge", *map("\t".join, samples)]
    root = write_tree(tmp_path / "in", {"Cohort_A/metadata.tsv": sheet})
    counts_df = run_folder(spark, root, str(tmp_path / "out"))
    assert_rows_equal(
        counts_df,
        [(*fields, None, None, "Cohort_A", *[None] * 7) for fields in samples],
    )
    manifest_df = verify_folder(spark, root, str(tmp_path / "checked"))
    assert_rows_equal(manifest_df.select("sample_id", "age"), samples)


def test_individual_steps_match_full_run(spark, output, tmp_path):
    # The log cannot distinguish files with the same base name, so change the extension of one.
    renamed = {
        name.replace("B/001.gvcf", "B/001.vcf"): content
        for name, content in FILE_TREE.items()
    }
    root = write_tree(tmp_path / "in", renamed)
    out = str(tmp_path / "out")
    steps = [
        ["verify", root, out],
        ["filter", f"{out}/gz_index.txt", out],
        ["merge", f"{out}/file_check.tsv", f"{out}/log.txt", out],
        ["publish", f"{out}/cohort_counts", out],
        ["report", f"{out}/cohorts", out],
    ]
    assert [main(step, spark) for step in steps] == [0] * 5
    for table in [
        "cohorts",
        *(f"report/{path.name}" for path in (output / "report").iterdir()),
    ]:
        assert_rows_equal(
            pq.read_table(f"{out}/{table}"), pq.read_table(output / table)
        )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ({"Cohort_B/T10.gvcf.gz": b"corrupt"}, "Unreadable gzip file"),
        ({"Cohort_C/metadata.tsv": ["sampleid", "001"]}, "metadata.tsv lacks SampleID"),
        ({"Cohort_C/metadata.tsv": b""}, "metadata.tsv lacks SampleID"),
    ],
)
def test_invalid_input_fails_before_writing_output(spark, tmp_path, damage, message):
    with pytest.raises(Exception, match=message):
        run_folder(
            spark,
            write_tree(tmp_path / "in", {**FILE_TREE, **damage}),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_filter_supports_incremental_runs_and_reprocessing(spark, tmp_path):
    out = tmp_path / "out"
    for name, content in [
        ("a", CASE_RECORDS),
        ("b", CASE_RECORDS),
        ("a", CASE_RECORDS[:1]),
    ]:
        path = f"Cohort_A/{name}.gz"
        write_tree(tmp_path, {path: content, "list.txt": [f"{tmp_path}/{path}"] * 2})
        filter_work_list(spark, f"{tmp_path}/list.txt", str(out))
    output_files = sorted(out.glob("filtered_gvcf/Cohort_A/*"))
    assert [len(gzip_lines(path)) for path in output_files] == [1, 8]
    entries_df = get_latest_entries(
        parse_log_entries(read_log(spark, f"{out}/log.txt")), run=()
    )
    assert_rows_equal(
        entries_df.select("gz_file", "het_count"), [("a.gz", 1), ("b.gz", 8)]
    )


def test_filter_raises_when_listed_file_is_missing(spark, tmp_path):
    write_tree(tmp_path, {"list.txt": ["", f"{tmp_path}/Cohort_A/gone.gz"]})
    with pytest.raises(Exception, match="Input file not found"):
        filter_work_list(spark, f"{tmp_path}/list.txt", f"{tmp_path}/out")


def test_filter_rejects_output_path_collision(spark, tmp_path):
    paths = ["old/Cohort_A/a.gz", "new/Cohort_A/a.gz"]
    full_paths = [f"{tmp_path}/{path}" for path in paths]
    write_tree(tmp_path, {**dict.fromkeys(paths, HEADERS), "list.txt": full_paths})
    with pytest.raises(
        ValueError, match="would be written to filtered_gvcf/Cohort_A/a"
    ):
        filter_work_list(spark, f"{tmp_path}/list.txt", f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("step", "message"),
    [
        (["verify", "absent"], "Input folder not found"),
        (["filter", "absent"], "Work list not found"),
        (["merge", "absent", "other/a.txt"], "Manifest not found"),
        (["merge", "other/a.txt", "absent"], "Log not found"),
        (["publish", "other"], "No per-cohort counts files"),
        (["report", "absent"], "not found"),
        (["report", "other"], "No Parquet files"),
        (["report", "."], "No Cohort column"),
    ],
)
def test_missing_input_exits_with_error(spark, tmp_path, capsys, step, message):
    write_tree(tmp_path, {"other/a.txt": ["SampleID"]})
    pq.write_table(pa.table({"Age": [1]}), tmp_path / "a.parquet")
    command, *paths = step
    assert (
        main([command, *(f"{tmp_path}/{path}" for path in [*paths, "out"])], spark) == 1
    )
    assert message in capsys.readouterr().err


def test_publish_overwrites_valid_datasets_and_reports_rejected_ones(spark, tmp_path):
    def write_datasets(name, **datasets):
        files = {
            f"Cohort_{key}_progressive_counts.tsv": lines
            for key, lines in datasets.items()
        }
        return write_tree(tmp_path / name, files)

    def make_tsv(*het_counts):
        return [
            "\t".join(PUBLISHED_COLUMNS),
            *(f"007\t41\tNA\tx\tC\t{count}" for count in het_counts),
        ]

    out = str(tmp_path / "out")
    publish_folder(
        spark,
        write_datasets(
            "first", A=make_tsv(1), B=make_tsv(2), C=make_tsv(3), D=make_tsv(4)
        ),
        out,
    )
    incomplete_header = ["SampleID\tCohort\tAncestry\tAge"]
    second_dir = write_datasets(
        "second", A=make_tsv("5.0"), C=make_tsv(), D=incomplete_header, E=[]
    )
    with pytest.raises(
        ValueError, match="Cohort_D_progressive_counts.tsv lacks IQ, Het_Count"
    ):
        publish_folder(spark, second_dir, out)
    published = pq.read_table(f"{out}/cohorts").select(
        ["dataset", "SampleID", "Het_Count"]
    )
    assert_rows_equal(
        published,
        [("Cohort_A", "007", 5), ("Cohort_B", "007", 2), ("Cohort_D", "007", 4)],
    )
    assert pq.read_table(f"{out}/refused_counts_files").num_rows == 2


def test_publish_from_files_matches_publish_from_lines_table(spark, odd_dir, tmp_path):
    sql = "SELECT file_name, list(line ORDER BY line_no) FROM counts_lines GROUP BY ALL"
    input_dir = write_tree(tmp_path / "in", dict(query_rows(sql, odd_dir)))
    with pytest.raises(
        ValueError, match="Cohort_01_progressive_counts.tsv lacks Ancestry"
    ):
        publish_folder(spark, input_dir, str(tmp_path))
    assert_rows_equal(
        read_cohort_tables(spark, f"{tmp_path}/cohorts"),
        publish_cohorts(spark, odd_dir),
    )


def test_publish_keeps_all_rows_with_unbalanced_quote_or_headerless_part_file(
    spark, tmp_path
):
    header = "\t".join(PUBLISHED_COLUMNS)
    row = '007\t41\t"North\t99\tA\t5'
    parts = [[header, row, row], [row], [header, row]]
    files = {
        f"Cohort_A_progressive_counts.tsv/part-{i}": part
        for i, part in enumerate(parts)
    }
    published_df = publish_folder(
        spark, write_tree(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert_rows_equal(published_df, [("Cohort_A", "007", 41, '"North', 99, "A", 5)] * 4)


def test_publish_job_count_does_not_grow_with_empty_datasets(spark, tmp_path):
    def count_publish_jobs(n_datasets: int) -> int:
        job_group = f"empty-{n_datasets}"
        file_names = (f"Cohort_{i}_progressive_counts.tsv" for i in range(n_datasets))
        input_dir = write_tree(
            tmp_path / job_group,
            dict.fromkeys(file_names, ["\t".join(PUBLISHED_COLUMNS)]),
        )
        spark.sparkContext.setJobGroup(job_group, job_group)
        publish_folder(spark, input_dir, f"{tmp_path}/out")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    # Job counts vary slightly because AQE may launch a stage that it later optimizes away.
    assert abs(count_publish_jobs(1) - count_publish_jobs(500)) <= 4
    parts = list(tmp_path.glob("out/cohorts/*/*.parquet"))
    assert len(parts) == 500 and pq.read_schema(parts[0]).names == PUBLISHED_COLUMNS


def test_ingest_loads_unmatched_and_empty_files_and_is_idempotent(spark, tmp_path):
    files = {
        "Cohort_1/a+b [%20].gz": ["#", "", "#"],
        "Cohort_1/e.gz": [],
        "Other/a.gz": ["x"],
    }
    root = write_tree(tmp_path / "in", files)
    out = tmp_path / "out"
    for _ in range(2):
        lines_df = ingest_folder(spark, root, str(out))
    file_key = ("Cohort_1", "a+b [%20].gz")
    assert_rows_equal(
        lines_df, [(*file_key, 1, "#"), (*file_key, 2, ""), (*file_key, 3, "#")]
    )
    loaded_files = pq.read_table(out / "loaded_files.parquet").select(
        ["file_name", "line_count"]
    )
    assert_rows_equal(loaded_files, [("a+b [%20].gz", 3), ("e.gz", 0)])
    assert (out / "gvcf_lines.parquet/cohort=Cohort_1").is_dir()


def test_named_queries_run_on_ingested_tables(spark, tmp_path, capsys):
    root = write_tree(
        tmp_path / "in", {**FILE_TREE, "Cohort_B/orphan.gvcf.gz": HEADERS}
    )
    tables_dir = str(tmp_path / "tables")
    out = tmp_path / "out"
    assert main(["ingest", root, tables_dir], spark) == 0
    assert main(["query", "cohort_table", tables_dir, str(out)], spark) == 0
    actual = pq.read_table(out / "cohort_table.parquet").select(
        ["cohort", "sample_id", "het_count"]
    )
    assert_rows_equal(actual, [(*row[:2], row[-1]) for row in EXPECTED])
    assert (out / "cohorts").is_dir()
    assert main(["query", "no_such_query", tables_dir, str(out)], spark) == 1
    assert (
        main(["list"]) == 0
        and "\nunused_files: The delivered" in capsys.readouterr().out
    )


def test_store_calls_quarantines_short_lines(spark, tmp_path):
    lines_df = make_lines_df(spark, {"a": [HEADERS[0], "cut", CASE_RECORDS[0], ""]})
    calls_df, short_lines_df = store_calls(lines_df, str(tmp_path))
    assert_rows_equal(calls_df.select("line_no", "outcome"), [(3, "pass")])
    assert_rows_equal(
        short_lines_df, [("Cohort_A", "a", 2, "cut"), ("Cohort_A", "a", 4, "")]
    )


def test_saved_run_outputs_are_partitioned_by_run(spark, odd_dir, tmp_path):
    merged_df = merge_run_counts(spark, odd_dir, str(tmp_path)).drop("gz_file")
    for name, expected_df in {
        "all_cohorts_progressive_counts.tsv": merged_df,
        "cohort_counts": merged_df.dropna(subset="cohort"),
    }.items():
        assert_rows_equal(
            read_counts(spark, str(tmp_path / name)).select(merged_df.columns),
            expected_df,
        )
    pending_df = (
        work_list(spark, odd_dir, str(tmp_path))
        .filter("NOT done")
        .select("gz_file", "run_id")
    )
    assert_rows_equal(spark.read.text(str(tmp_path / "still_to_do")), pending_df)


def test_uploads_without_sample_id_column_are_reported(spark, odd_dir, tmp_path):
    samples_df = sample_sheet_scan(spark, odd_dir, str(tmp_path))
    lines_df = read_table(spark, odd_dir, "sheet_uploads").filter(in_cohort_folder())
    uploads_df = lines_df.select("cohort", "uploaded_at")
    rejected = pq.read_table(tmp_path / "refused_uploads")
    assert (
        rejected.num_rows
        == uploads_df.subtract(samples_df.select(uploads_df.columns)).count()
        > 0
    )
    assert set(rejected["absent_columns"].to_pylist()) == {"SampleID"}


def test_lookup_commands_accept_upstream_outputs(spark, output, tmp_path):
    files = {
        "Cohort_A/metadata.tsv": ["SampleID", "a"],
        "Cohort_B/b.gz": [*HEADERS, *CASE_RECORDS],
    }
    root = write_tree(tmp_path / "in", files)
    out = str(tmp_path / "out")
    commands = [
        ["scan", root, out, "--cohorts", "Cohort_B", "--genotypes", "0/1"],
        ["ingest", root, f"{out}/tables"],
        ["index", f"{out}/tables", f"{out}/store"],
        ["lookup", f"{out}/store", out, "--regions", "chr1:2-17", "chr2:1-9"],
        ["cluster", str(output / "cohorts"), out],
        ["lookup", f"{out}/store", out, "--regions", "chr1"],
    ]
    assert [main(command, spark) for command in commands] == [0, 0, 0, 0, 0, 1]
    assert pq.read_table(f"{out}/pieces.parquet")["het_count"].to_pylist() == [1]
    assert pq.read_table(f"{out}/region_calls.parquet")["line"].to_pylist() == [
        CASE_RECORDS[4]
    ]
    published = pq.read_table(output / "cohorts").drop_columns("dataset")
    assert_rows_equal(pq.read_table(f"{out}/people.parquet"), published)

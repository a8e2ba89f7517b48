"""Test that stateful jobs give the same result after interruptions, reruns and out-of-order input."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortqc.cli import main
from cohortqc.columns import PUBLISHED_COLUMNS
from cohortqc.equivalent_sql import load_equivalent_sql
from cohortqc.operators.counts import cohort_table
from cohortqc.operators.funnel import kept_lines
from cohortqc.plans.corrections import SampleTable
from cohortqc.plans.filtering import FilterResult
from cohortqc.plans.refresh import CohortRefresh
from cohortqc.plans.resume import ResumableFilter
from cohortqc.sources.keyed_table import KeyedTable
from cohortqc.sources.tables import read_lines, read_study, read_table
from tests.builders import CASE_RECORDS, gzip_lines, read_part_lines, write_tree
from tests.comparison import assert_matches_sql, assert_rows_equal


class Stopped(Exception):
    pass


def inject_failure_at_call(
    monkeypatch, target, method_name: str, call_number: int
) -> None:
    """Make the nth call to a method fail, as if the job had been killed just before it."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def snapshot_parquet_files(folder):
    return {(path, path.stat().st_mtime_ns) for path in folder.rglob("*.parquet")}


def test_interrupted_filter_resumes_without_reprocessing_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines_df = read_lines(spark, odd_dir)
    job = ResumableFilter(spark, str(tmp_path))
    inject_failure_at_call(monkeypatch, ResumableFilter, "record", 2)
    with pytest.raises(Stopped):
        job.attempt(lines_df, lines_per_batch=lines_df.count() // 3)
    finished_df = job.finished().select("cohort", "file_name")
    assert not finished_df.isEmpty()
    assert_rows_equal(
        job.lines(), kept_lines(lines_df).join(finished_df, finished_df.columns)
    )
    files_after_failure = snapshot_parquet_files(tmp_path)

    job.attempt(lines_df)
    assert files_after_failure < snapshot_parquet_files(tmp_path)
    assert_rows_equal(job.lines(), kept_lines(lines_df))
    assert_rows_equal(
        job.summary().filter("attempt = 1").select(finished_df.columns), finished_df
    )
    assert_matches_sql(
        job.summary().drop("attempt"), load_equivalent_sql("filtered_files"), odd_dir
    )

    files_after_resume = snapshot_parquet_files(tmp_path)
    job.attempt(lines_df)
    assert snapshot_parquet_files(tmp_path) == files_after_resume


def test_filter_command_resumes_after_interruption(spark, tmp_path, monkeypatch):
    tree = dict.fromkeys(["Cohort_A/a.gz", "Cohort_B/a.gz"], CASE_RECORDS)
    write_tree(tmp_path, {**tree, "list.txt": [f"{tmp_path}/{name}" for name in tree]})
    command = [
        "filter",
        f"{tmp_path}/list.txt",
        f"{tmp_path}/out",
        "--batch-bytes",
        "1",
    ]
    inject_failure_at_call(monkeypatch, FilterResult, "write", 2)
    with pytest.raises(Stopped):
        main(command, spark)
    write_tree(tmp_path, {"Cohort_A/a.gz": b"finished, and so never opened again"})
    assert main([*command, "--resume"], spark) == 0
    assert [
        len(gzip_lines(path)) for path in tmp_path.glob("out/filtered_gvcf/*/*.gz")
    ] == [8, 8]
    assert len(read_part_lines(tmp_path / "out/log.txt")) == 2


def test_interrupted_refresh_resumes_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    study = read_study(spark, odd_dir)
    refresh = CohortRefresh(spark, str(tmp_path))
    inject_failure_at_call(monkeypatch, KeyedTable, "upsert", 3)
    with pytest.raises(Stopped):
        refresh.catch_up(*study)
    assert refresh.changes().select("batch_start").distinct().count() == 1

    refresh.catch_up(*study)
    assert_matches_sql(
        refresh.changes(), load_equivalent_sql("incremental_cohort_refresh"), odd_dir
    )
    published = pq.read_table(tmp_path / "cohorts").drop_columns("dataset")
    assert_rows_equal(published, cohort_table(*study).select(*PUBLISHED_COLUMNS))

    files_before_rerun = snapshot_parquet_files(tmp_path)
    refresh.catch_up(*study)
    assert snapshot_parquet_files(tmp_path) == files_before_rerun


def test_late_arriving_files_rewrite_only_their_cohort_partition(
    spark, odd_dir, tmp_path
):
    samples_df, files_df, lines_df = read_study(spark, odd_dir)
    refresh = CohortRefresh(spark, str(tmp_path))
    refresh.catch_up(samples_df, files_df.filter("cohort != 'Cohort_of_one'"), lines_df)
    files_before = snapshot_parquet_files(tmp_path / "cohorts")
    refresh.catch_up(samples_df, files_df, lines_df)
    rewritten = {
        path.parent.name
        for path, _ in snapshot_parquet_files(tmp_path / "cohorts") ^ files_before
    }
    assert rewritten == {"dataset=Cohort_of_one"}


def test_merge_handles_out_of_order_and_duplicate_corrections(spark, odd_dir, tmp_path):
    uploads_df = read_table(spark, odd_dir, "sheet_uploads")
    table = SampleTable(spark, str(tmp_path))
    table.start(read_table(spark, odd_dir, "samples"))
    for day in (1, 30, 31, 30):
        table.merge(uploads_df.filter(F.day("uploaded_at") == day))
    assert_matches_sql(
        table.current(), load_equivalent_sql("sheet_corrections_upsert"), odd_dir
    )
    rejected_df = table.set_aside()
    assert_rows_equal(rejected_df, rejected_df.distinct())
    assert_rows_equal(
        rejected_df.select("reason").distinct(),
        [("MISSING_ID",), ("NO_SAMPLE_ID_COLUMN",)],
    )

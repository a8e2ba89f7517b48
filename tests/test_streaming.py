"""Test that streaming results match batch results despite out-of-order data, restarts and replays."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cohortqc.equivalent_sql import load_equivalent_sql
from cohortqc.operators.funnel import kept_lines
from cohortqc.sources.tables import read_lines, read_table
from cohortqc.streaming.base import read_inbox_stream
from cohortqc.streaming.results import StreamingCohortSummary, StreamingLogCounts
from cohortqc.streaming.sessions import StreamingDeliverySessions
from cohortqc.streaming.variants import StreamingCohortTable, StreamingVariantFilter
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows_equal


def run_batches_with_replay(job, data_dir, inbox, tables, static_dfs=()):
    """Stream the tables in three batches split by row hash and return the job's result.

    The second batch is replayed to simulate recovery from a crash.
    """
    spark = job.spark
    for batch_id in range(3):
        for table in tables:
            df = read_table(spark, data_dir, table)
            batch_df = df.filter(pmod(F.hash(*df.columns), lit(3)) == batch_id)
            batch_df.write.parquet(f"{inbox}/{table}/{batch_id}")
        job.run(
            *static_dfs,
            *(read_inbox_stream(spark, f"{inbox}/{table}", table) for table in tables),
        )
        if batch_id == 1:
            delete_batch_commit(job, batch=1)
    return job.result()


def delete_batch_commit(job, batch: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash between the sink write and the commit."""
    commit_dirs = list(Path(job.output_dir).glob("progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        (commit_dir / str(batch)).unlink()
        (commit_dir / f".{batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (StreamingLogCounts, "run_logs", "latest_counts"),
        (StreamingCohortSummary, "published_rows", "live_cohort_summary"),
        (StreamingDeliverySessions, "input_files", "delivery_sessions"),
    ],
)
def test_streaming_result_matches_batch_result(
    spark, odd_dir, tmp_path, job, table, statement
):
    result_df = run_batches_with_replay(
        job(spark, str(tmp_path / "out")), odd_dir, tmp_path, [table]
    )
    assert_matches_sql(result_df, load_equivalent_sql(statement), odd_dir)


def test_streaming_filter_counts_and_appends_each_line_exactly_once(
    spark, odd_dir, tmp_path
):
    job = StreamingVariantFilter(spark, str(tmp_path / "out"))
    funnel_df = run_batches_with_replay(job, odd_dir, tmp_path, ["gvcf_lines"])
    assert_matches_sql(funnel_df, load_equivalent_sql("live_funnel"), odd_dir)
    assert_rows_equal(job.kept_lines(), kept_lines(read_lines(spark, odd_dir)))


def test_streaming_cohort_table_handles_out_of_order_lines_and_file_events(
    spark, odd_dir, tmp_path
):
    job = StreamingCohortTable(spark, str(tmp_path / "out"))
    samples_df = read_table(spark, odd_dir, "samples")
    people_df = run_batches_with_replay(
        job, odd_dir, tmp_path, ["input_files", "gvcf_lines"], [samples_df]
    )
    assert_matches_sql(people_df, load_equivalent_sql("live_cohort_table"), odd_dir)


def test_late_file_merges_two_sessions_in_running_query(spark, tmp_path):
    def write_file_events(*days):
        timestamps = [datetime(2025, 1, day, tzinfo=UTC) for day in days]
        events = [("Cohort_A", f"{ts.day}.gz", 10, ts, ts) for ts in timestamps]
        make_df(spark, events, "input_files").write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )

    job = StreamingDeliverySessions(
        spark, f"{tmp_path}/out", interval="100 milliseconds"
    )
    write_file_events(1, 3)
    events_stream = read_inbox_stream(
        spark, f"{tmp_path}/inbox", "input_files", files_per_batch=9
    )
    (query,) = job.start(events_stream)
    try:
        query.processAllAvailable()
        assert_rows_equal(job.result().select("n_files"), [(1,), (1,)])
        write_file_events(2)
        query.processAllAvailable()
        assert_rows_equal(job.result().select("n_files", "total_bytes"), [(3, 30)])
    finally:
        query.stop()

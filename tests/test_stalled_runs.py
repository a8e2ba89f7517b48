"""Test alerts for runs that stop logging. All logs are synthetic."""

import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortqc.equivalent_sql import load_equivalent_sql
from cohortqc.sources.tables import read_table
from cohortqc.streaming.base import read_inbox_stream
from cohortqc.streaming.stalls import StalledRunMonitor
from tests.builders import make_arrow_table, make_df
from tests.comparison import assert_matches_sql, assert_rows_equal

ONE_MILLISECOND = timedelta(milliseconds=1)
LARGE_ID = 2**62 + 1


@pytest.fixture
def manifests(spark, configure):
    configure("spark.sql.shuffle.partitions", 2)
    paths_by_run = {
        1: ["A/a.gz", "B/a.gz", "A/b.gz", "A/c d.gz"],
        LARGE_ID: ["a.gz", "b.gz"],
        3: ["a.gz"],
    }
    rows = [
        (run_id, path, "NORMAL")
        for run_id, paths in paths_by_run.items()
        for path in paths
    ]
    return make_df(spark, rows, "run_id bigint, gz_file string, note string")


def write_to_inbox(inbox: Path, log_rows: list[tuple]) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(log_rows, "run_logs"), inbox / "_draft")
    (inbox / "_draft").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


def test_alerts_are_raised_once_and_retracted_across_restarts_and_replays(
    spark, manifests, tmp_path
):
    job = StalledRunMonitor(spark, str(tmp_path / "out"), silence=ONE_MILLISECOND)
    inbox = tmp_path / "in"

    def run_and_get_alerts():
        job.run(manifests, read_inbox_stream(spark, str(inbox), "run_logs"))
        return job.result()

    write_to_inbox(
        inbox,
        [(1, 5, "[OK] in=a.gz"), (LARGE_ID, LARGE_ID, "[ERROR] disk"), (4, 1, "")],
    )
    assert_rows_equal(run_and_get_alerts(), [])
    expected_alerts = [(1, 2, 1, 5, False), (LARGE_ID, 2, 2, LARGE_ID, True)]
    assert_rows_equal(run_and_get_alerts(), expected_alerts)
    # Simulate a crash between writing the alerts and committing their micro-batch.
    last_commit = max((tmp_path / "out/progress/alerts/commits").glob("[0-9]"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()
    assert_rows_equal(run_and_get_alerts(), expected_alerts)
    written_df = spark.read.parquet(f"{tmp_path}/out/alerts/*")
    assert_rows_equal(written_df.select(job.result().columns), expected_alerts)
    late_rows = [
        (LARGE_ID, line_no, f"[OK] in={name}")
        for line_no, name in enumerate(["a.gz", "a.gz", "z.gz"])
    ]
    write_to_inbox(inbox, [(1, 1, "[OK] in=a.gz"), (1, 2, "[OK] in=b.gz"), *late_rows])
    assert_rows_equal(run_and_get_alerts(), [])
    assert_rows_equal(run_and_get_alerts(), [(LARGE_ID, 2, 1, LARGE_ID, True)])


def test_running_job_alerts_only_after_inactivity_timeout(spark, manifests, tmp_path):
    job = StalledRunMonitor(
        spark, str(tmp_path / "out"), "1 second", silence=timedelta(seconds=8)
    )
    write_to_inbox(tmp_path / "in", [(3, 1, "starting")])
    (query,) = job.start(
        manifests, read_inbox_stream(spark, str(tmp_path / "in"), "run_logs")
    )
    start_time = time.monotonic()
    try:
        while not (alerts := job.result().collect()):
            assert (
                not query.awaitTermination(0.5) and time.monotonic() < start_time + 120
            )
    finally:
        query.stop()
    assert alerts == [(3, 1, 1, 1, False)] and time.monotonic() > start_time + 7


def test_streaming_alerts_converge_to_batch_result(
    spark, configure, data_dir, tmp_path
):
    configure("spark.sql.shuffle.partitions", 2)
    read_table(spark, data_dir, "run_logs").repartition(3).write.parquet(
        f"{tmp_path}/in"
    )
    job = StalledRunMonitor(spark, f"{tmp_path}/out", silence=ONE_MILLISECOND)
    log_stream = read_inbox_stream(
        spark, f"{tmp_path}/in", "run_logs", files_per_batch=1
    )
    for _ in range(2):
        job.run(read_table(spark, data_dir, "saved_manifests"), log_stream)
    assert_matches_sql(job.result(), load_equivalent_sql("stalled_runs"), data_dir)

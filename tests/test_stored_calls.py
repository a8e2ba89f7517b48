"""Test that each task sorts and writes a bounded number of calls."""

from cohortqc.operators import tasks
from cohortqc.plans.ingest import store_calls
from tests.builders import call, make_lines_df
from tests.task_log import logged_tasks


def test_large_input_partition_is_split_across_write_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    file_lines = ["short", *(call(pos, "0|1") for pos in range(9))]
    lines_df = make_lines_df(spark, {str(i): file_lines for i in range(400)}).coalesce(
        1
    )
    with logged_tasks(spark) as task_log:
        calls_df, short_lines_df = store_calls(lines_df, str(tmp_path))
    assert (calls_df.distinct().count(), short_lines_df.distinct().count()) == (
        3600,
        400,
    )
    assert sum(task_log.written_rows) == 4000 and max(task_log.written_rows) <= 600

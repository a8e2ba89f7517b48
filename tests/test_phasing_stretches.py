"""Test that calls are shuffled in bounded-size chunks before being exploded into windows."""

from cohortqc.genetics import phasing
from cohortqc.operators import tasks
from tests.builders import call, make_lines_df
from tests.comparison import assert_rows_equal
from tests.task_log import logged_tasks


def sparse_carriers(spark):
    """Build two phased files with 64 sites and 160 unphased files with four distant site pairs each."""
    files = dict.fromkeys(
        "ab", [call(pos, "1|0" if pos % 2 else "0|1") for pos in range(64)]
    )
    for i in range(160):
        files[str(i)] = [call(pos, "0/1") for pos in range(64) if pos // 2 % 8 == i % 8]
    return make_lines_df(spark, files)


def assert_pairs_are_in_trans(calls_df):
    expected = [(pos, "1|0" if pos % 2 else "0|1", pos - pos % 2) for pos in range(64)]
    assert_rows_equal(calls_df.select("pos", "phased_gt", "phase_set"), expected * 20)


def rare_phased_calls(spark):
    """Build 800 phased files such that no two calls in a file share a window."""
    files = {
        f"P{i}": [call(pos, "0|1") for pos in range(i % 16, 64, 16)] for i in range(800)
    }
    return make_lines_df(spark, files)


def test_phased_calls_are_not_shuffled_once_per_window(spark):
    lines_df = rare_phased_calls(spark)
    with logged_tasks(spark) as task_log:
        assert phasing.phase_calls(lines_df).collect() == []
    assert 0 < max(task_log.shuffled_rows.values()) <= lines_df.count()


def test_windows_are_complete_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(phasing, "WINDOWS_PER_STRETCH", 2)
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    assert_pairs_are_in_trans(phasing.phase_calls(sparse_carriers(spark)))

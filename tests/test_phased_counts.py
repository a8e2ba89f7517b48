"""Test that counting het calls after phasing shuffles at most one row per call."""

from cohortqc.genetics.phasing import count_hets_after_phasing, phase_calls
from tests.comparison import assert_rows_equal
from tests.task_log import logged_tasks
from tests.test_phasing_stretches import rare_phased_calls, sparse_carriers


def test_counting_does_not_shuffle_phased_calls_once_per_window(spark):
    lines_df = rare_phased_calls(spark)
    with logged_tasks(spark) as task_log:
        counts_df = count_hets_after_phasing(lines_df).select(
            "phased_het_count", "n_gained"
        )
        assert_rows_equal(counts_df, [(4, 0)] * 800)
    assert 0 < max(task_log.shuffled_rows.values()) <= lines_df.count()


def test_counting_peak_task_memory_is_close_to_phasing_without_broadcast_joins(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines_df = sparse_carriers(spark)
    with logged_tasks(spark) as phasing_log:
        assert len(phase_calls(lines_df).collect()) == 1280
    with logged_tasks(spark) as counting_log:
        counts_df = count_hets_after_phasing(lines_df).select(
            "het_count", "n_gained", "phased_het_count"
        )
        assert_rows_equal(counts_df, [(64, 0, 64)] * 2 + [(0, 8, 8)] * 160)
    assert 0 < max(counting_log.peak_bytes) <= 1.1 * max(phasing_log.peak_bytes)

"""Tests that density windows count distinct files without collecting file names."""

from cohortqc.genetics.sites import compute_het_density_windows
from tests.builders import call, make_lines_df
from tests.comparison import assert_rows_equal
from tests.task_log import logged_tasks


def test_counts_distinct_files_without_shuffling_them_per_window(spark):
    positions = [35, 55, 135]
    calls = [call(pos, "0|1") for pos in positions]
    lines_df = make_lines_df(spark, {str(i): calls for i in range(300)})
    site_counts = {
        start: sum(0 <= pos - start < 40 for pos in positions)
        for start in range(0, 140, 10)
    }
    expected = [(start, 300 * n, n, 300) for start, n in site_counts.items() if n]
    with logged_tasks(spark) as log:
        windows_df = compute_het_density_windows(lines_df, step=10)
        assert_rows_equal(
            windows_df.select("window_start", "n_calls", "n_sites", "n_files"), expected
        )
    assert 0 < max(log.shuffled_rows.values()) < 1.5 * lines_df.count()

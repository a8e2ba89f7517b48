"""Tests that the ingested lines table's part file count scales with data size, not tasks times cohorts."""

from cohortqc.plans.ingest import LINES_TABLE, ingest_folder
from cohortqc.sources import study
from tests.builders import call, write_tree
from tests.comparison import assert_rows_equal


def ingest_and_count_parts(spark, folder, n_cohorts: int, n_files: int) -> int:
    rows = [
        (f"Cohort_{cohort}", f"{file_no}.vcf.gz", 1, call(file_no, "0|1"))
        for cohort in range(n_cohorts)
        for file_no in range(n_files)
    ]
    root = write_tree(
        folder / "in", {f"{cohort}/{name}": [line] for cohort, name, _, line in rows}
    )
    assert_rows_equal(ingest_folder(spark, root, str(folder / "out")), rows)
    return len(list((folder / "out" / LINES_TABLE).rglob("part-*")))


def test_small_cohort_writes_single_part_file(spark, tmp_path):
    assert ingest_and_count_parts(spark, tmp_path, n_cohorts=6, n_files=20) == 6


def test_large_cohort_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(study, "MIN_BUNDLE_BYTES", 100)
    assert ingest_and_count_parts(spark, tmp_path, n_cohorts=1, n_files=100) > 4

"""Tests for the file listing data source and its directory pruning via filter pushdown."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col, lit

from cohortqc.sources.cohort_files import CohortFilesReader, cohort_files
from cohortqc.sources.study import list_files_by_folder
from tests.builders import write_tree
from tests.comparison import assert_rows_equal

COHORT_KEY = ("cohort",)
FILE_TREE = {
    "Cohort_A/_a [1]+%20.gz": ["x"],
    "Cohort_A/empty.gz": b"",
    "Cohort_A/deeper/ignored.gz": ["x"],
    "Cohort_B/b.tsv": ["x"],
    "Other/c.gz": ["x"],
    "notes.txt": ["x"],
}


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ([ds.StringStartsWith(COHORT_KEY, "Cohort_")], ["Cohort_A", "Cohort_B"]),
        (
            [ds.LessThan(COHORT_KEY, "P"), ds.Not(ds.StringEndsWith(COHORT_KEY, "A"))],
            ["Cohort_B", "Other"],
        ),
        (
            [
                ds.In(COHORT_KEY, ("Other", "Cohort_B")),
                ds.StringContains(COHORT_KEY, "_"),
            ],
            ["Cohort_B"],
        ),
        ([ds.In(COHORT_KEY, ("..", "", "Cohort_A/deeper"))], []),
    ],
)
def test_cohort_filters_prune_directories(tmp_path, filters, expected):
    unsupported = [
        ds.EqualTo(("file_name",), "x"),
        ds.Not(ds.In(COHORT_KEY, ("a", None))),
        ds.IsNull(COHORT_KEY),
    ]
    reader = CohortFilesReader(write_tree(tmp_path, FILE_TREE), 2, schema=None)
    assert reader.pushFilters([*filters, *unsupported]) == unsupported
    assert (
        sorted(name for partition in reader.partitions() for name in partition.value)
        == expected
    )


def test_equality_filter_skips_root_listing():
    reader = CohortFilesReader("/no/such/root", 2, schema=None)
    reader.pushFilters([ds.EqualTo(COHORT_KEY, "Cohort_A")])
    assert [partition.value for partition in reader.partitions()] == [["Cohort_A"]]


def test_listing_can_be_reused_with_different_filters(spark, tmp_path):
    root = write_tree(tmp_path, FILE_TREE)
    (tmp_path / "Cohort_without_files").mkdir()
    files_df = cohort_files(spark, root)
    cohort_b_df, other_df = (
        files_df.filter(col("cohort") == name) for name in ("Cohort_B", "Other")
    )
    assert_rows_equal(
        cohort_b_df.union(other_df).select("file_name"), [("b.tsv",), ("c.gz",)]
    )
    assert_rows_equal(files_df, list_files_by_folder(spark, root, lit(True)))


def test_pruned_directory_is_not_listed(spark, tmp_path):
    root = write_tree(tmp_path, FILE_TREE)
    # Deliberately invalid: a non-UTF-8 file name makes any listing of its directory fail.
    (tmp_path / "Other/\udcff.gz").write_bytes(b"")
    files_df = cohort_files(spark, root, "cohort LIKE 'Cohort%' AND size_bytes > 0")
    assert_rows_equal(files_df.select("file_name"), [("_a [1]+%20.gz",), ("b.tsv",)])
    with pytest.raises(PySparkException):
        cohort_files(spark, root)

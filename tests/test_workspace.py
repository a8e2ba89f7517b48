from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from cohortqc.operators.graphs import find_component_roots
from cohortqc.workspace import (
    IterationCheckpointer,
    get_scratch_dir,
    stored,
    temporary_tables,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def n_new_tables(spark):
    """Return a function that counts the tables the test has added to the shared scratch directory.

    The function also asserts that no pre-existing table has been deleted.
    """

    def list_tables() -> set[Path]:
        return set(Path(get_scratch_dir(spark)).glob("table-*/**/_SUCCESS"))

    def count_new_tables() -> int:
        assert initial_tables <= list_tables()
        return len(list_tables() - initial_tables)

    initial_tables = list_tables()
    return count_new_tables


def test_checkpointer_keeps_only_latest_checkpoint_and_preserves_input(
    spark, n_new_tables
):
    df = input_df = stored(spark.range(3))
    checkpointer = IterationCheckpointer(spark)
    for _ in range(3):
        df = checkpointer.store(df.withColumn("id", col("id") * 2))
        assert n_new_tables() == 2
    assert_rows_equal(df, [(0,), (8,), (16,)])
    assert input_df.count() == 3


def test_failed_write_preserves_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    df = checkpointer.store(spark.range(3, numPartitions=1))
    with pytest.raises(PySparkException):
        checkpointer.store(df.filter(raise_error("lost").cast("boolean")))
    assert checkpointer.store(df).count() == 3


def test_temporary_tables_cleans_up_all_but_result_on_exit(spark, n_new_tables):
    result_checkpointer = IterationCheckpointer(spark)
    with temporary_tables():
        outer_df = stored(spark.range(2))
        with pytest.raises(KeyError), temporary_tables():
            IterationCheckpointer(spark).store(stored(outer_df))
            assert n_new_tables() == 3
            raise KeyError
        assert n_new_tables() == 1
        result_df = result_checkpointer.store(outer_df)
    assert n_new_tables() == 1
    assert stored(result_df).count() == n_new_tables() == 2


def test_find_component_roots_cleans_up_intermediate_tables(spark, n_new_tables):
    edges_df = spark.range(20).select(
        col("id").alias("low"), (col("id") + 1).alias("high")
    )
    assert_rows_equal(
        find_component_roots(edges_df), [(node, 0) for node in range(1, 21)]
    )
    assert n_new_tables() == 1

"""Partitioning helpers for stages that are compute-heavy relative to their input size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import ceil, count, pmod, spark_partition_id, xxhash64

from cohortqc.operators.joins import join_lookup

ROWS_PER_TASK = 250_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame, n_rows: int) -> int:
    """Return the shuffle partition count, raised if partitions would exceed ``ROWS_PER_TASK``."""
    return max(get_shuffle_partitions(rows), math.ceil(n_rows / ROWS_PER_TASK))


def required_task_count() -> Column:
    """Return an aggregate expression for the number of tasks a group's rows need."""
    return ceil(count("*") / ROWS_PER_TASK)


def spread(rows: DataFrame, keys: Sequence[str], n_rows: int = 0) -> DataFrame:
    """Repartition by ``keys`` to the shuffle partition count, or more if ``n_rows`` requires it.

    Adaptive query execution coalesces small partitions, which would serialise groups that are
    small but expensive to process. An explicit partition count prevents this.
    """
    return rows.repartition(estimate_partitions(rows, n_rows), *keys)


def repartition_and_group(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition with ``spread``, then group by the same keys."""
    return spread(rows, keys).groupBy(*keys)


def with_salt(rows: DataFrame, keys: Sequence[str], rows_per_salt: int) -> DataFrame:
    """Add a salt column, ``part``, that splits groups larger than ``rows_per_salt``; 0 otherwise.

    ``rows`` is read twice. The hash includes the input partition ID so that duplicate rows are
    distributed too.
    """
    salt_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_n_parts")
    )
    salted = rows.withColumn("_salt", xxhash64(*rows.columns, spark_partition_id()))
    return join_lookup(salted, salt_counts, keys).select(
        *rows.columns, pmod("_salt", "_n_parts").alias("part")
    )

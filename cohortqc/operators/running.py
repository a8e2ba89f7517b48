"""Running aggregates over groups that are too large for one task.

A plain window sorts a whole group in one task. Here each group is split into ordered buckets, and
each bucket is pre-aggregated to one row. A window over those few rows computes each bucket's
carry-in from the preceding buckets, which is then prepended to the bucket's window as a seed row.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log,
    shiftright,
    spark_partition_id,
    when,
)

from cohortqc.functions.text import column
from cohortqc.workspace import checkpoint_eagerly

# An aggregate function that can merge its own partial results, such as sum or max,
# paired with its input column.
MergeableAggregate = tuple[Callable[[Column | str], Column], Column | str]


def line_bucket() -> Column:
    """Bucket by line number, with at most 65,536 lines of a file per bucket."""
    return shiftright("line_no", 16)


def position_bucket() -> Column:
    """Bucket by position, with about four megabases of a chromosome per bucket."""
    return shiftright("pos", 22)


def value_bucket(value: Column | str) -> Column:
    """Bucket finite doubles on a log scale: 0.4% wide, or several hundred per power of ten."""
    value = column(value)
    magnitude = coalesce(floor(log(F.abs(value)) * 256) + 2**18, lit(0))
    return when(value < 0, -magnitude).otherwise(magnitude)


def with_range_bucket(df: DataFrame, *order: str) -> DataFrame:
    """Add ``range_bucket``: evenly sized buckets for non-numeric sort keys, such as strings.

    Range boundaries are sampled, so the result is checkpointed to ensure that all consumers and
    retried tasks see the same boundaries.
    """
    partitioned = df.repartitionByRange(*order)
    return checkpoint_eagerly(
        partitioned.withColumn("range_bucket", spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over strictly preceding rows (``before``) or the whole group (``overall``).

    ``bucket`` must be non-decreasing in ``order``. An aggregate over no rows is null. ``df`` is
    read twice, so it should be an aggregate, whose shuffle Spark reuses, or a checkpoint. Without
    ``keys`` Spark warns of an unpartitioned window, but that window has only one row per bucket.
    """
    overall = overall or {}
    df = df.withColumn("_bucket", bucket)
    partial_aggs = [
        agg_fn(value).alias(name)
        for name, (agg_fn, value) in {**before, **overall}.items()
    ]
    group_window = Window.partitionBy(*keys)
    preceding_buckets = group_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        df.groupBy(*keys, "_bucket")
        .agg(*partial_aggs)
        .select(
            *keys,
            "_bucket",
            lit(False).alias("_is_row"),
            *(
                agg_fn(name).over(preceding_buckets).alias(name)
                for name, (agg_fn, _) in before.items()
            ),
            *(
                agg_fn(name).over(group_window).alias(name)
                for name, (agg_fn, _) in overall.items()
            ),
        )
    )
    input_columns = {name: column(value) for name, (_, value) in before.items()}
    preceding_rows = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_columns = {
        name: agg_fn(name).over(preceding_rows)
        for name, (agg_fn, _) in {**before, **overall}.items()
    }
    return (
        df.withColumns({"_is_row": lit(True), **input_columns})
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(result_columns)
        .filter("_is_row")
        .drop("_bucket", "_is_row")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``bucket`` defaults to sampled range buckets."""
    if bucket is None:
        df = with_range_bucket(df, *keys, *order)
        bucket = col("range_bucket")
    counted = with_running_aggregates(
        df, keys, order, bucket, {output_col: (F.sum, lit(1))}
    )
    return counted.withColumn(output_col, coalesce(output_col, lit(0)) + 1).drop(
        "range_bucket"
    )

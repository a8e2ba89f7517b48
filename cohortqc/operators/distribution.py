"""Exact ranks and quantiles per group, without collecting a whole group in one task.

Spark's ``percentile`` holds all distinct values of a group in memory. Here equal values are
counted before the shuffle, and a bucketed running total ranks each value within its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from cohortqc.functions.moments import clamp
from cohortqc.operators.running import value_bucket, with_running_aggregates


def value_distribution(
    values: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct ``value``, which must not be null.

    ``ties`` counts the rows with that value and ``below`` those with a smaller one. ``n`` and
    ``mean`` describe the whole group. ``weight`` names a column of row counts.
    """
    frequency = F.sum(weight) if weight else count("*")
    value_counts = values.groupBy(*keys, "value").agg(frequency.alias("ties"))
    cumulative = with_running_aggregates(
        value_counts,
        keys,
        ["value"],
        value_bucket("value"),
        before={"below": (F.sum, "ties")},
        overall={"n": (F.sum, "ties"), "total": (F.sum, col("value") * col("ties"))},
    )
    return cumulative.select(
        *keys,
        "value",
        "ties",
        coalesce("below", lit(0)).alias("below"),
        "n",
        (col("total") / col("n")).alias("mean"),
    )


def mean_rank() -> Column:
    """Return a value's 1-based rank in a distribution, using the average rank for ties."""
    return col("below") + (col("ties") + 1) / 2


def quantile(share: float) -> Column:
    """Aggregate a distribution to the linearly interpolated value at ``(n - 1) * share``."""
    position = (col("n") - 1) * share
    lower = F.max(when(col("below") <= floor(position), col("value")))
    upper = F.max(when(col("below") <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def mean() -> Column:
    """Aggregate a distribution to its mean, clamped to the value range against rounding error."""
    return clamp(F.max("mean"), F.min("value"), F.max("value"))


def standard_deviation() -> Column:
    """Aggregate a distribution to its sample standard deviation; null for a single observation."""
    sum_of_squares = F.sum(col("ties") * (col("value") - col("mean")) ** 2)
    return sqrt(
        try_divide(when(count("*") > 1, sum_of_squares).otherwise(0.0), F.max("n") - 1)
    )

"""Aggregates that support partial aggregation, so they work for any group size and in streaming."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)


def summary_stats(col_name: str) -> list[Column]:
    """Return the ``n``, ``mean``, sample ``std``, ``min`` and ``max`` aggregates for a column."""
    return [
        count(col_name).alias("n"),
        avg(col_name).alias("mean"),
        stddev_samp(col_name).alias("std"),
        F.min(col_name).alias("min"),
        F.max(col_name).alias("max"),
    ]


def is_non_constant(col_name: str) -> Column:
    """Check whether a column has multiple distinct values. Unlike a variance check, this is exact."""
    return F.min(col_name) < F.max(col_name)


def safe_corr(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null where a constant column would make ``corr`` fail."""
    correlation = try_divide(
        covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col)
    )
    return when(
        is_non_constant(x_col) & is_non_constant(y_col), clamp(correlation, -1.0, 1.0)
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to bounds that it may exceed through rounding error. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)

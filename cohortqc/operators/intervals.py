"""Operators on closed intervals from ``start_pos`` to ``end_pos``.

Intervals are never exploded to positions or range-joined to points. They are aggregated to one row
per start and processed with a bucketed sweep, so cost is independent of length and overlap depth.
An interval with a null endpoint, or that ends before it starts, is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, lit, when

from cohortqc.operators.running import position_bucket, with_running_aggregates
from cohortqc.workspace import checkpoint_eagerly


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent intervals within each key."""
    starts = (
        _starts(intervals, keys)
        .groupBy(*keys, "pos")
        .agg(F.max("end_pos").alias("end_pos"))
    )
    is_new_interval = coalesce(col("pos") > col("reach") + 1, lit(True))
    flagged = _with_running_max_end(starts, keys).withColumn(
        "opening", when(is_new_interval, col("pos"))
    )
    aggregates = {"last_opening": (F.max, "opening")}
    return (
        with_running_aggregates(
            checkpoint_eagerly(flagged), keys, ["pos"], position_bucket(), aggregates
        )
        .groupBy(*keys, coalesce("opening", "last_opening").alias("start_pos"))
        .agg(F.max("end_pos").alias("end_pos"))
    )


def covered_positions(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys and ``pos`` of points covered by an interval with the same key."""
    query_points = points.select(*keys, "pos", lit(True).alias("is_asked"))
    events = (
        query_points.unionByName(_starts(intervals, keys), allowMissingColumns=True)
        .groupBy(*keys, "pos")
        .agg(F.max("end_pos").alias("end_pos"), bool_or("is_asked").alias("is_asked"))
    )
    is_covered = greatest("reach", "end_pos") >= col("pos")
    return (
        _with_running_max_end(events, keys)
        .filter(col("is_asked") & is_covered)
        .select(*keys, "pos")
    )


def _starts(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_empty = intervals.filter(col("start_pos") <= col("end_pos"))
    return non_empty.select(*keys, col("start_pos").alias("pos"), "end_pos")


def _with_running_max_end(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reach``: the maximum ``end_pos`` of the intervals that start before ``pos``."""
    aggregates = {"reach": (F.max, "end_pos")}
    return with_running_aggregates(
        checkpoint_eagerly(events), keys, ["pos"], position_bucket(), aggregates
    )

"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from cohortqc.columns import FILE_KEY

BROADCAST_LIMIT_BYTES = 128 * 2**20
_ROW_OVERHEAD_BYTES = 64


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only if nothing else depends on
    the join's shuffles. The null-safe condition ensures this: an aggregation on the same key,
    before or after, cannot reuse them. A second ``join_lookup`` on the same key would, so join the
    two lookups first. A lookup that turns out to be small is broadcast instead; ``rows`` never is.
    """
    if how == "inner":
        return _inner_join_lookup(rows, lookup, keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def attach_measured(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Broadcast-join ``lookup`` if it fits ``limit_bytes``, else fall back to ``join_lookup``.

    Use this when ``rows`` is expensive to shuffle and the join keys are never null. AQE learns the
    lookup's size only after the shuffle of ``rows`` has started, so the size is estimated up front.
    The lookup should therefore be cheap to read twice.
    """
    row_text = concat_ws("", *(col(name).cast("string") for name in lookup.columns))
    size_bytes = lookup.agg(
        F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    if (size_bytes or 0) <= limit_bytes:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_lookup(rows, lookup, keys, how)


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Return the rows whose key, by default the file key, is in ``lookup``."""
    return attach_measured(rows, lookup.select(*keys), keys, "left_semi")


def join_file_counts(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join ``counts`` to ``files``, filling missing counters with 0."""
    counter_columns = [name for name, dtype in counts.dtypes if dtype == "bigint"]
    return files.join(counts, FILE_KEY, "left").fillna(0, counter_columns)


def _inner_join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emulate an inner join with a left join and a generator that drops unmatched rows.

    Spark may broadcast either side of a true inner join, based on a size estimate that ignores
    compression and exploded rows. A plain filter would be optimized back into an inner join.
    """
    flagged = lookup.withColumn("_found", lit(True))
    lookup_values = when(col("_found"), array(struct(*flagged.drop(*keys).columns)))
    return (
        join_lookup(rows, flagged, keys, "left")
        .select(*rows.columns, inline(lookup_values))
        .drop("_found")
    )

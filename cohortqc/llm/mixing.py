"""Sample a corpus to match target token shares across several columns at once.

Tokens are summed per *cell*, a combination of values such as source, language and topic. Iterative
proportional fitting (Deming and Stephan, 1940) then finds one factor per value, and a document's
sampling probability is the product of its factors. Sampling is without replacement, so the product
is capped at 1.

Targets, cells and factors are DataFrames, so columns may have any cardinality. Values not listed in
a column's targets are pooled. Documents are shuffled only if a table is too large to broadcast.

Values are compared as strings, and nulls are pooled with the unlisted values. A null or negative
``n_tokens`` counts as 0. Sampling uses a hash of id and text, so it is deterministic across runs
and duplicate rows. Empty input produces empty output.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cohortqc.llm.raking import TOLERANCE, reconcile_targets, rake
from cohortqc.operators.joins import attach_measured
from cohortqc.workspace import create_small_table, stored

# The weight of each value, per column. The ``None`` key covers all unlisted values; without it
# their target share is zero. A DataFrame has one ``value``, ``weight`` row per value.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]


@dataclass(frozen=True)
class Calibration:
    """The sampling ``probability`` per ``cell`` and the largest deviation from a target share."""

    targets: Mapping[str, DataFrame]
    probabilities: DataFrame
    largest_gap: float


def count_tokens_by(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``n_tokens`` grouped by ``columns``."""
    n_tokens = F.sum(greatest("n_tokens", lit(0)))
    return docs.groupBy(*columns).agg(n_tokens.alias("n_tokens"))


def compute_temperature_targets(
    counts: DataFrame, column: str, token_share: float, exponent: float
) -> DataFrame:
    """Compute a ``weight`` per ``value``, proportional to its token count raised to ``exponent``.

    An exponent of 1 preserves the distribution and 0 makes it uniform. Each target is capped at
    ``token_share`` of the value's tokens plus half of the remainder, which leaves slack for other
    columns' targets. Any excess is redistributed to the other values.
    """
    token_counts = counts.groupBy(col(column).cast("string").alias("value"))
    token_counts = token_counts.agg(F.sum("n_tokens").alias("size")).filter("size > 0")
    weight = F.pow("size", exponent)
    cap = col("size") * (1 + token_share) / 2
    rate, n_capped = 0.0, -1
    while True:
        is_capped = rate * weight > cap
        remaining_budget = token_share * F.sum("size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_rate = try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        stats = token_counts.agg(
            next_rate.alias("rate"), count_if(is_capped).alias("n_full")
        ).first()
        if stats.n_full == n_capped:
            return stored(
                token_counts.select("value", least(rate * weight, cap).alias("weight"))
            )
        rate = max(rate, stats.rate or 0)
        n_capped = stats.n_full


def calibrate(
    counts: DataFrame, targets: Targets, token_share: float, reconcile: bool = False
) -> Calibration:
    """Fit probabilities that sample ``token_share`` of the tokens in the target proportions.

    If the targets are infeasible, warn and return the probabilities from the last iteration. With
    ``reconcile``, fit a compromise between the columns instead and return it as the result's
    ``targets``.
    """
    weight_tables = {
        name: _weights_to_df(counts.sparkSession, weights)
        for name, weights in targets.items()
    }
    weight_stats = [
        df.agg(F.sum("weight"), F.min("weight")).first()
        for df in weight_tables.values()
    ]
    if not 0 < token_share <= 1 or any(
        (min_weight or 0) < 0 for _, min_weight in weight_stats
    ):
        raise ValueError(
            "The token share must be above 0 and at most 1, and no weight negative"
        )
    target_shares = [
        df.select("value", (col("weight") / (total or 1)).alias("target"))
        for df, (total, _) in zip(weight_tables.values(), weight_stats)
    ]
    cells = _assign_cells(counts, weight_tables).groupBy("cell")
    cells = stored(cells.agg(F.sum("doc.n_tokens").cast("double").alias("size")))
    token_budget = token_share * (cells.agg(F.sum("size")).first()[0] or 0)
    cells = cells.withColumn("size", col("size") / (token_budget or 1))
    fit = rake(cells, target_shares)
    if reconcile and fit.largest_gap > TOLERANCE:
        target_shares = reconcile_targets(fit, target_shares)
        weight_tables = {
            name: df.toDF("value", "weight")
            for name, df in zip(weight_tables, target_shares)
        }
        fit = rake(cells, target_shares)
    if (gap := fit.largest_gap) > TOLERANCE:
        warnings.warn(
            f"The corpus misses a target by {gap:.2%} of the tokens", stacklevel=2
        )
    return Calibration(weight_tables, fit.probabilities(), gap)


def draw_sample(docs: DataFrame, calibration: Calibration, seed: int = 0) -> DataFrame:
    """Return the sampled rows with their ``probability``, overwriting any column of that name."""
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc.doc_id", "doc.text"), 11) / 2**53
    )
    rows = _assign_cells(docs, calibration.targets).withColumn("draw", uniform_draw)
    return (
        attach_measured(rows, calibration.probabilities, ["cell"])
        .filter("draw < probability")
        .select(col("doc").withField("probability", col("probability")).alias("doc"))
        .select("doc.*")
    )


def sample_with_temperature(
    docs: DataFrame,
    columns: Sequence[str] = ("source", "lang", "topic"),
    token_share: float = 0.5,
    exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``token_share`` of the tokens, upweighting the rare values of each column.

    Conflicting targets, such as when each source has a single language, are reconciled to a
    compromise.
    """
    counts = stored(count_tokens_by(docs, columns))
    targets = {
        name: compute_temperature_targets(counts, name, token_share, exponent)
        for name in columns
    }
    return draw_sample(
        docs, calibrate(counts, targets, token_share, reconcile=True), seed
    )


def _weights_to_df(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        return weights.select(col("value").cast("string"), col("weight").cast("double"))
    values = [None if value is None else str(value) for value in weights]
    return create_small_table(
        spark, "value string, weight double", [values, list(weights.values())]
    )


def _assign_cells(docs: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``cell``: a value per column, null if pooled."""
    rows = docs.select(
        struct("*").alias("doc"), array().cast("array<string>").alias("cell")
    )
    for name, weights in targets.items():
        listed_values = weights.select("value", col("value").alias("named")).dropna()
        rows = rows.withColumn("value", col(f"doc.{name}").cast("string"))
        rows = attach_measured(rows, listed_values, ["value"], "left")
        rows = rows.select("doc", concat("cell", array("named")).alias("cell"))
    return rows

"""Sigma clipping: iteratively remove each cohort's outlier counts until none remain.

One Spark job per iteration would be slow, and one task per cohort would not scale. Instead, Spark
aggregates each cohort into the moments of a bounded number of bins, and a task clips whole bins
until a threshold falls inside one. Only then are that cohort's remaining counts rebinned. The
result is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, try_divide, var_pop, when

from cohortqc.operators.joins import join_lookup
from cohortqc.operators.summary import get_het_count_values
from cohortqc.workspace import checkpoint_eagerly, stored

MAX_DEVIATIONS = 3

_PROGRESS_SCHEMA = (
    "cohort string, n_total bigint, n_kept bigint, rounds bigint, mean double, std double, "
    "min double, max double, is_final boolean"
)


def clipped_cohort_stats(samples: DataFrame, n_bins: int = 2**16) -> DataFrame:
    """Return sigma-clipped statistics per cohort and the number of ``rounds`` that removed rows."""
    values = get_het_count_values(samples).select("cohort", "value")
    all_passes = current_pass = _clip_bins(values, n_bins)
    while not (unconverged := current_pass.filter(~col("is_final"))).isEmpty():
        with_bounds = join_lookup(
            values, unconverged.select("cohort", "min", "max"), ["cohort"]
        )
        in_bounds = col("value").between(col("min"), col("max"))
        values = stored(with_bounds.filter(in_bounds).select("cohort", "value"))
        current_pass = _clip_bins(values, n_bins)
        all_passes = all_passes.union(current_pass)

    def get_final_value(col_name: str) -> Column:
        return F.max(when(col("is_final"), col(col_name))).alias(col_name)

    return all_passes.groupBy("cohort").agg(
        F.max("n_total").alias("n_total"),
        get_final_value("n_kept"),
        F.sum("rounds").cast("int").alias("rounds"),
        *map(get_final_value, ("mean", "std", "min", "max")),
    )


def _clip_bins(values: DataFrame, n_bins: int) -> DataFrame:
    value, size = col("value"), count("*")
    ranges = values.groupBy("cohort").agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    normalized_value = try_divide(value - col("low"), col("high") - col("low"))
    bins = (
        join_lookup(values, ranges, ["cohort"])
        .groupBy("cohort", floor(normalized_value * n_bins).alias("bin"))
        .agg(
            size.alias("size"),
            F.sum(value).alias("total"),
            (size * var_pop(value)).alias("squares"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )
    return checkpoint_eagerly(
        bins.groupBy("cohort").applyInArrow(_sigma_clip_cohort, _PROGRESS_SCHEMA)
    )


def _sigma_clip_cohort(bins: pa.Table) -> pa.Table:
    """Clip one cohort's bins. If not converged, ``min`` and ``max`` bound the remaining values."""
    bins = bins.sort_by("min")
    bin_stats = np.array(
        [bins[name] for name in ("size", "total", "squares", "min", "max")], float
    )
    n_total, rounds = int(bin_stats[0].sum()), 0
    while True:
        sizes = bin_stats[0]
        totals = bin_stats[1]
        within_ss = bin_stats[2]
        extrema = bin_stats[3:]
        n = int(sizes.sum())
        low = extrema.min()
        high = extrema.max()
        mean = np.clip(totals.sum() / n, low, high)
        total_ss = (
            within_ss + sizes * (np.clip(totals / sizes, *extrema) - mean) ** 2
        ).sum()
        std = np.sqrt(total_ss / (n - 1)) if n > 1 else None
        # Compare squared deviations so that a value exactly on a threshold is retained.
        is_outlier = (extrema - mean) ** 2 * (n - 1) > MAX_DEVIATIONS**2 * total_ss
        if not is_outlier.any():
            break
        rounds += 1
        outlier_sign = np.sign(extrema - mean) * is_outlier
        if (outlier_sign[0] != outlier_sign[1]).any():
            # A threshold falls inside a bin. Keep flagged extrema excluded regardless of rounding.
            inner_bounds = np.nextafter(extrema, mean)
            low = inner_bounds[outlier_sign < 0].max(
                initial=max(low, mean - MAX_DEVIATIONS * std)
            )
            high = inner_bounds[outlier_sign > 0].min(
                initial=min(high, mean + MAX_DEVIATIONS * std)
            )
            break
        bin_stats = bin_stats[:, ~is_outlier[0]]
    stats = {"mean": mean, "std": std, "min": low, "max": high}
    return pa.table(
        {
            "cohort": bins["cohort"][:1],
            "n_total": [n_total],
            "n_kept": [n],
            "rounds": [rounds],
            **{name: pa.array([value], pa.float64()) for name, value in stats.items()},
            "is_final": [not is_outlier.any()],
        }
    )

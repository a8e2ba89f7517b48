"""Least absolute deviations (LAD) regression, robust to outliers such as failed samples.

This follows the aggregate-and-disaggregate method of Park and Klabjan (2016). Spark aggregates each
series into grid cell centroids, which are fitted in a single task. Averaging never increases
absolute error, so the minimum error on the centroids is a lower bound for the series. A fit is
accepted once its true error is within tolerance of that bound; until then the cells are split
along the previously fitted lines.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asinh,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    element_at,
    floor,
    lit,
    stddev_pop,
    struct,
    transform,
    try_divide,
    var_pop,
)

from cohortqc.functions.moments import is_non_constant
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.summary import COHORT_SERIES_KEY, scatter_series
from cohortqc.operators.tasks import repartition_and_group
from cohortqc.workspace import checkpoint_eagerly, stored

# Fits usually converge in one or two passes. Only values too extreme for doubles could hit this.
MAX_PASSES = 100

_FIT_SCHEMA = "cohort string, x_measure string, intercept double, slope double, least_error double"
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2


def robust_het_trends(
    people_df: DataFrame, relative_gap: float = 0.005, absolute_gap: float = 0.05
) -> DataFrame:
    """Fit a LAD regression line to each scatter series, within the given optimality gaps."""
    points_df = checkpoint_eagerly(scatter_series(people_df))
    series_df = _initial_least_squares_fits(points_df)
    tolerances = (relative_gap / 50, absolute_gap / 50)
    is_converged = (
        col("mean_abs_error") <= col("least_error") * (1 + relative_gap) + absolute_gap
    )
    accepted_df = None
    for _ in range(MAX_PASSES):
        grouped_cells = repartition_and_group(
            _cells(points_df, series_df), COHORT_SERIES_KEY
        )
        fits_df = grouped_cells.applyInArrow(
            lambda cells: _fit_centroids(cells, *tolerances), _FIT_SCHEMA
        )
        evaluated_df = stored(
            join_lookup(points_df, fits_df, COHORT_SERIES_KEY)
            .groupBy(*fits_df.columns)
            .agg(
                count("*").alias("n"),
                avg(F.abs(_residual(struct("intercept", "slope")))).alias(
                    "mean_abs_error"
                ),
            )
        )
        converged_df = evaluated_df.filter(is_converged)
        pending_df = evaluated_df.filter(~is_converged)
        accepted_df = (
            converged_df if accepted_df is None else accepted_df.union(converged_df)
        )
        if pending_df.isEmpty():
            return accepted_df.select(
                *COHORT_SERIES_KEY, "n", "intercept", "slope", "mean_abs_error"
            )
        fit_history = array_append("tried", struct("intercept", "slope"))
        series_df = stored(
            series_df.join(pending_df, COHORT_SERIES_KEY)
            .withColumn("tried", fit_history)
            .select(series_df.columns)
        )
    raise ArithmeticError(
        f"No trend line could be confirmed for {series_df.count()} series"
    )


def _residual(fit: Column) -> Column:
    return col("het_count") - fit["intercept"] - fit["slope"] * col("x")


def _initial_least_squares_fits(points_df: DataFrame) -> DataFrame:
    slope = coalesce(try_divide(covar_pop("x", "het_count"), var_pop("x")), lit(0.0))
    intercept = avg("het_count") - slope * avg("x")
    return (
        points_df.groupBy(*COHORT_SERIES_KEY)
        .agg(
            is_non_constant("x").alias("has_slope"),
            avg("x").alias("x_centre"),
            stddev_pop("x").alias("x_spread"),
            array(struct(intercept.alias("intercept"), slope.alias("slope"))).alias(
                "tried"
            ),
        )
        .filter("has_slope")
    )


def _cells(points_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Bin the points into grid cells and return each cell's centroid and weight.

    Cells are smallest near the mean of x and the latest fit, and widen geometrically from there.
    """
    standardized_x = try_divide(col("x") - col("x_centre"), "x_spread")
    return (
        join_lookup(points_df, series_df, COHORT_SERIES_KEY)
        .groupBy(
            *COHORT_SERIES_KEY,
            floor(asinh(8 * standardized_x) * 8).alias("column"),
            floor(asinh(_residual(element_at("tried", -1))) * 16).alias("row"),
            transform("tried", lambda fit: _residual(fit) > 0).alias("sides"),
        )
        .agg(
            count("*").alias("weight"), avg("x").alias("x"), avg("het_count").alias("y")
        )
        .select(*COHORT_SERIES_KEY, "weight", "x", "y")
    )


def _fit_centroids(cells: pa.Table, rel_tol: float, abs_tol: float) -> pa.Table:
    """Fit a weighted LAD line to the centroids by golden-section search on the slope.

    The optimal intercept for a given slope is the weighted median of the residuals.
    """
    x, y, weight = (cells[name].to_numpy() for name in ("x", "y", "weight"))
    weight = weight / weight.sum()

    def median_and_deviation(values: np.ndarray) -> tuple[float, float]:
        """Return the weighted median and the weighted mean absolute deviation from it."""
        order = values.argsort()
        median = values[order[weight[order].cumsum().searchsorted(0.5)]]
        return median, weight @ np.abs(values - median)

    # The error changes by at most ``x_scale`` per unit of slope, and the optimal slope lies within
    # ``2 * error / x_scale`` of 0, where ``error`` is that of the zero-slope fit. The far bound is
    # extended so that 0 divides the search interval in the golden ratio.
    x_scale = median_and_deviation(x)[1] or 1.0
    slope = 0.0
    intercept, error = median_and_deviation(y)
    near_bound = -2 * error / x_scale
    far_bound = 2 * error / x_scale / _INVERSE_GOLDEN_RATIO
    while (
        error_margin := abs(far_bound - near_bound) * x_scale
    ) > rel_tol * error + abs_tol:
        if abs(far_bound - slope) < abs(near_bound - slope):
            near_bound, far_bound = far_bound, near_bound
        trial_slope = slope + (far_bound - slope) * (1 - _INVERSE_GOLDEN_RATIO)
        if trial_slope == slope:
            break
        trial_intercept, trial_error = median_and_deviation(y - trial_slope * x)
        if trial_error < error:
            near_bound = slope
            slope = trial_slope
            intercept = trial_intercept
            error = trial_error
        else:
            far_bound = trial_slope
    fit = {
        "intercept": [intercept],
        "slope": [slope],
        "least_error": [error - error_margin],
    }
    return pa.table({**cells.select(COHORT_SERIES_KEY)[:1].to_pydict(), **fit})

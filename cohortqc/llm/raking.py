"""Iterative proportional fitting (raking), with factors capped at 1 when used as probabilities.

Each sweep scales the cells to each dimension's target marginals in turn, using one aggregation and
one join per dimension. A table small enough for one task runs the same sweeps in memory to avoid
those Spark jobs. Both paths share a stopping criterion, so they produce the same probabilities
even when the targets are infeasible.

A *cell* is an array of dimension values with a ``size``. The targets (``wanted``) are one
DataFrame of ``value`` and ``target`` per dimension.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, posexplode, try_divide

from cohortqc.operators.joins import join_lookup
from cohortqc.workspace import IterationCheckpointer, stored

TOLERANCE = 1e-7
CELLS_PER_TASK = 500_000

# Stop early once the total error has improved by less than 1% over this many sweeps.
PATIENCE = 5

# Without a cap, the factors of a value with too few tokens to meet its target would diverge.
_MAX_FACTOR = 1e9


class RakingResult(NamedTuple):
    """The cells, each with the product of its per-dimension factors, and the maximum target error."""

    cells: DataFrame
    largest_gap: float

    def probabilities(self) -> DataFrame:
        return self.cells.select("cell", _sampling_probability().alias("probability"))


def rake(cells: DataFrame, wanted: Sequence[DataFrame]) -> RakingResult:
    """Fit the cells to the target marginals, iterating until the fit converges or stalls."""
    fit_fn = (
        _sweep_in_single_task if cells.count() <= CELLS_PER_TASK else _sweep_with_joins
    )
    fitted_df = fit_fn(cells, wanted)
    return RakingResult(fitted_df, _compute_target_errors(fitted_df, wanted)[0])


def reconcile_targets(
    stalled_fit: RakingResult, wanted: Sequence[DataFrame]
) -> list[DataFrame]:
    """Replace conflicting targets with jointly feasible ones.

    The stalled fit is scaled to each dimension's targets separately, giving one feasible sample
    per dimension. Their mean is also feasible, so its marginals are consistent and favour no
    single dimension.
    """
    checkpointer = IterationCheckpointer(stalled_fit.cells.sparkSession)
    cells = stalled_fit.cells.withColumn("mean", lit(0.0))
    mean = (col("mean") + least(_rescaled_factor(), lit(1.0)) / len(wanted)).alias(
        "mean"
    )
    for dim, targets in enumerate(wanted):
        joined_df = _with_marginal(cells, dim, targets)
        cells = checkpointer.store(joined_df.select("cell", "size", "factor", mean))
    shares_df = _explode_cell_shares(cells.withColumn("factor", col("mean")))
    reconciled_df = stored(
        shares_df.groupBy("place", "value").agg(F.sum("reached").alias("target"))
    )
    return [
        reconciled_df.filter(col("place") == dim).drop("place")
        for dim in range(len(wanted))
    ]


def _iterate_until_converged(sweep: Callable[[], tuple[float, float]]) -> None:
    """Call ``sweep``, which returns the maximum and total error, until it converges or stalls."""
    error_history = []
    while True:
        max_error, total_error = sweep()
        if max_error <= TOLERANCE or (
            len(error_history) >= PATIENCE
            and total_error > 0.99 * error_history[-PATIENCE]
        ):
            return
        error_history.append(total_error)


def _sampling_probability() -> Column:
    return least("factor", lit(1.0))


def _achieved_share() -> Column:
    return (col("size") * _sampling_probability()).alias("reached")


def _rescaled_factor() -> Column:
    ratio = coalesce(try_divide("target", "reached"), lit(0.0))
    return least(col("factor") * ratio, lit(_MAX_FACTOR))


def _explode_cell_shares(cells: DataFrame) -> DataFrame:
    return cells.select(posexplode("cell").alias("place", "value"), _achieved_share())


def _compute_marginals(
    shares_df: DataFrame, targets: DataFrame, *keys: str
) -> DataFrame:
    """Return each key's ``target`` and achieved share (``reached``, null if it has no cells)."""
    target = coalesce(F.sum("target"), lit(0.0)).alias("target")
    combined_df = shares_df.unionByName(targets, allowMissingColumns=True)
    return combined_df.groupBy(*keys).agg(target, F.sum("reached").alias("reached"))


def _with_marginal(cells: DataFrame, dim: int, targets: DataFrame) -> DataFrame:
    keyed_df = cells.withColumn("value", col("cell")[dim])
    marginals_df = _compute_marginals(
        keyed_df.select("value", _achieved_share()), targets, "value"
    )
    return join_lookup(keyed_df, marginals_df, ["value"], "left")


def _compute_target_errors(
    cells: DataFrame, wanted: Sequence[DataFrame]
) -> tuple[float, ...]:
    """Return the overall maximum error, then the maximum and total over values that have cells.

    A sweep cannot reduce the error of a value with no cells.
    """
    target_dfs = (
        targets.withColumn("place", lit(dim)) for dim, targets in enumerate(wanted)
    )
    marginals_df = _compute_marginals(
        _explode_cell_shares(cells),
        reduce(DataFrame.unionByName, target_dfs),
        "place",
        "value",
    )
    error = F.abs(col("reached") - col("target"))
    stats = marginals_df.agg(
        F.max(coalesce(error, "target")), F.max(error), F.sum(error)
    ).first()
    return tuple(stat or 0.0 for stat in stats)


def _sweep_with_joins(cells: DataFrame, wanted: Sequence[DataFrame]) -> DataFrame:
    checkpointer = IterationCheckpointer(cells.sparkSession)
    cells = cells.withColumn("factor", lit(1.0))

    def sweep() -> tuple[float, float]:
        nonlocal cells
        for dim, targets in enumerate(wanted):
            joined_df = _with_marginal(cells, dim, targets)
            cells = checkpointer.store(
                joined_df.select("cell", "size", _rescaled_factor().alias("factor"))
            )
        return _compute_target_errors(cells, wanted)[1:]

    _iterate_until_converged(sweep)
    return cells


def _sweep_in_single_task(cells: DataFrame, wanted: Sequence[DataFrame]) -> DataFrame:
    target_cols = [f"target_{dim}" for dim in range(len(wanted))]
    for dim, (name, targets) in enumerate(zip(target_cols, wanted)):
        keyed_df = cells.withColumn("value", col("cell")[dim])
        cells = join_lookup(
            keyed_df, targets.withColumnRenamed("target", name), ["value"], "left"
        )

    def fit(table: pa.Table) -> pa.Table:
        value_codes, target_shares = [], []
        for dim, name in enumerate(target_cols):
            values = pc.list_element(table["cell"], dim).combine_chunks()
            value_codes.append(
                values.dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            target_shares.append(
                table[name].to_numpy()[np.unique(value_codes[-1], return_index=True)[1]]
            )
        factors = _fit_factors(table["size"].to_numpy(), value_codes, target_shares)
        return table.select(["cell", "size"]).append_column("factor", pa.array(factors))

    single_group = cells.fillna(0.0).groupBy()
    return stored(
        single_group.applyInArrow(fit, "cell array<string>, size double, factor double")
    )


def _fit_factors(
    sizes: np.ndarray, value_codes: Sequence[np.ndarray], wanted: Sequence[np.ndarray]
) -> np.ndarray:
    def compute_marginals(dim: int) -> np.ndarray:
        return np.bincount(value_codes[dim], sizes * np.minimum(factors, 1))

    def sweep() -> tuple[float, float]:
        for dim, target in enumerate(wanted):
            achieved = compute_marginals(dim)
            ratios = np.divide(
                target, achieved, out=np.zeros(len(target)), where=achieved > 0
            )
            np.minimum(factors * ratios[value_codes[dim]], _MAX_FACTOR, out=factors)
        errors = np.abs(
            np.concatenate(
                [compute_marginals(i) - expected for i, expected in enumerate(wanted)]
            )
        )
        return errors.max(), errors.sum()

    factors = np.ones(len(sizes))
    _iterate_until_converged(sweep)
    return factors

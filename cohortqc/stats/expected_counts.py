"""Fit the additive model count = cohort effect + ancestry effect by least squares.

Samples are aggregated into one cell per cohort and ancestry. Given the ancestry effects, a cohort
effect is a simple mean, so only the ancestry effects need solving. The conjugate gradient method
takes one pass over the cells per iteration. The cells stay on the executors, and only one value per
ancestry is exchanged with the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, struct, xxhash64

from cohortqc.functions.text import is_missing
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.summary import get_het_count_values
from cohortqc.workspace import checkpoint_eagerly, create_small_table

RELATIVE_TOLERANCE = 1e-13
# One iteration per ancestry suffices in exact arithmetic. Far more means the solver has stalled.
MAX_ITERATIONS_PER_ANCESTRY = 20


def expected_het_counts(samples: DataFrame) -> DataFrame:
    """Return the ``observed`` and ``expected`` mean count for each cohort and ancestry.

    Zero counts are excluded: they indicate unphased input, not an absence of heterozygous sites.
    """
    cells = checkpoint_eagerly(
        get_het_count_values(samples)
        .filter((col("value") > 0) & ~is_missing("ancestry"))
        .groupBy("cohort", "ancestry")
        .agg(count("*").alias("n"), avg("value").alias("observed"))
        .withColumn("code", xxhash64("ancestry"))
    )
    with_ancestry_effects = join_lookup(cells, _fit_ancestry_effects(cells), ["code"])
    mean_residual = F.sum(col("n") * (col("observed") - col("term"))) / F.sum("n")
    cohort_effects = with_ancestry_effects.groupBy("cohort").agg(
        mean_residual.alias("cohort_term")
    )
    expected = (col("term") + col("cohort_term")).alias("expected")
    return join_lookup(with_ancestry_effects, cohort_effects, ["cohort"]).select(
        *cells.drop("code").columns, expected
    )


def _fit_ancestry_effects(cells: DataFrame) -> DataFrame:
    sum_squares = F.sum(col("n") * col("observed") ** 2)
    ancestry_stats = (
        cells.groupBy("code").agg(F.sum("n"), sum_squares).toArrow().sort_by("code")
    )
    codes, ancestry_sizes, sum_squares = (
        column.to_numpy() for column in ancestry_stats.columns
    )
    cohort_cells = collect_list(struct("code", "n", "observed")).alias("cells")
    cohorts = checkpoint_eagerly(
        cells.groupBy("cohort").agg(cohort_cells).select("cells")
    )
    compute_totals = partial(_centred_ancestry_totals, cohorts, codes)
    effects = _solve_conjugate_gradient(
        compute_totals,
        compute_totals(None),
        ancestry_sizes,
        goal=RELATIVE_TOLERANCE**2 * sum_squares.sum(),
    )
    return create_small_table(
        cells.sparkSession, "code bigint, term double", [codes, effects]
    )


def _centred_ancestry_totals(
    cohorts: DataFrame, codes: np.ndarray, terms: np.ndarray | None
) -> np.ndarray:
    """Sum cohort-centered values per ancestry, using ``terms`` or, if None, the observed counts."""

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cohort_index = batch["cells"].value_parent_indices().to_numpy()
            code, n, observed = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            value = observed if terms is None else terms[np.searchsorted(codes, code)]
            cohort_means = np.bincount(cohort_index, n * value) / np.bincount(
                cohort_index, n
            )
            yield pa.record_batch(
                {"code": code, "part": n * (value - cohort_means[cohort_index])}
            )

    partial_totals = cohorts.mapInArrow(
        compute_partial_totals, "code bigint, part double"
    )
    return (
        partial_totals.groupBy("code")
        .agg(F.sum("part"))
        .toArrow()
        .sort_by("code")[1]
        .to_numpy()
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    ancestry_sizes: np.ndarray,
    goal: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, preconditioned by the ancestry sizes."""
    solution, direction = np.zeros((2, len(rhs)))
    residual, prev_norm_sq = rhs, np.inf
    for _ in range(MAX_ITERATIONS_PER_ANCESTRY * len(rhs) + 1):
        if (norm_sq := residual @ (residual / ancestry_sizes)) <= goal:
            return solution
        direction = residual / ancestry_sizes + norm_sq / prev_norm_sq * direction
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
    raise ArithmeticError("The fit of the ancestry terms does not converge")

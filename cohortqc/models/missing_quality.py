"""Predict from allele depths whether a high-depth heterozygous call passes the quality filter.

The model is a logistic regression on ln(1 + minor allele reads). Files are hashed into folds and
predictions are out-of-fold, so no call is scored by a model trained on its own file. Spark
aggregates the calls into counts per fold and feature bin. All models are fitted from that
bounded-size table, with no further pass over the calls.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    least,
    lit,
    log1p,
    pmod,
)

from cohortqc.columns import FILE_KEY
from cohortqc.functions.arrays import evaluate_once
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter, allele_depth
from cohortqc.functions.moments import clamp
from cohortqc.operators.records import filter_by_genotype
from cohortqc.workspace import checkpoint_eagerly

N_FOLDS = 64
# Read counts have at most 12 digits, so this yields fewer than 1,800 bins.
BINS_PER_UNIT = 64
MAX_LOG_ODDS = 15.0
# A small L2 penalty keeps the coefficients finite under perfect separation.
RIDGE_PENALTY = 1e-3


def predict_pass_probability(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return high-depth heterozygous calls with their predicted pass probability, ``p_pass``.

    ``passed`` holds the observed outcome, or null if the call has no parsable quality.
    """
    calls = checkpoint_eagerly(
        filter_by_genotype(lines, call_filter.genotypes)
        .filter(call_filter.depth_passes())
        .withColumn("ref_reads", evaluate_once(allele_depth(0)))
        .withColumn("alt_reads", evaluate_once(allele_depth(1)))
        .dropna(subset=["ref_reads", "alt_reads"])
        .select(
            *FILE_KEY,
            "line_no",
            least("ref_reads", "alt_reads").alias("minor_reads"),
            call_filter.quality_passes().alias("passed"),
        )
    )
    fold = pmod(F.hash(*FILE_KEY), lit(N_FOLDS))
    feature = log1p("minor_reads")
    bins = (
        calls.filter(col("passed").isNotNull())
        .groupBy(fold.alias("fold"), floor(feature * BINS_PER_UNIT))
        .agg(
            avg(feature).alias("x"),
            count("*").alias("n"),
            count_if("passed").alias("k"),
        )
        .toArrow()
    )
    folds, x, n, k = (bins[name].to_numpy() for name in ("fold", "x", "n", "k"))
    fold_coefs = [
        _fit_logistic(x[train_mask], n[train_mask], k[train_mask])
        for train_mask in (folds != held_out for held_out in range(N_FOLDS))
    ]
    intercepts, slopes = (get(lit(values), fold) for values in np.transpose(fold_coefs))
    log_odds = clamp(intercepts + slopes * feature, -MAX_LOG_ODDS, MAX_LOG_ODDS)
    return calls.withColumn("p_pass", 1 / (1 + exp(-log_odds)))


def _fit_logistic(x: np.ndarray, n: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to k successes in n trials at each x, using damped Newton steps.

    Returns the intercept and slope. Both are zero for empty input, giving a probability of 0.5.
    """
    design = np.column_stack([np.ones_like(x), x])

    def loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return (
            n @ np.logaddexp(0, log_odds)
            - k @ log_odds
            + RIDGE_PENALTY * coefs @ coefs / 2
        )

    coefs = np.zeros(2)
    while True:
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        gradient = design.T @ (n * probs - k) + RIDGE_PENALTY * coefs
        hessian = design.T * (
            n * probs * (1 - probs)
        ) @ design + RIDGE_PENALTY * np.eye(2)
        step = np.linalg.lstsq(hessian, gradient)[0]
        current_loss = loss(coefs)
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step
        if current_loss - loss(coefs) <= 1e-9 * n.sum():
            return coefs

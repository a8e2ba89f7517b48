"""Test statistics that have no SQL equivalent against NumPy reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cohortqc.functions.text import MISSING_MARKERS
from cohortqc.operators import summary
from cohortqc.sources.tables import read_people
from cohortqc.stats.bootstrap import bootstrap_het_means
from cohortqc.stats.clipping import clipped_cohort_stats
from cohortqc.stats.comparisons import cohort_effect_tests
from cohortqc.stats.expected_counts import expected_het_counts
from cohortqc.stats.regression import het_count_regression
from cohortqc.stats.trends import robust_het_trends
from tests.builders import make_people_df
from tests.comparison import assert_rows_equal


def make_people_with_counts(spark, cohorts):
    rows = [
        {"cohort": name, "het_count": n}
        for name, counts in cohorts.items()
        for n in counts
    ]
    return make_people_df(spark, rows)


def counts_by_cohort(people_df):
    pdf = people_df.toPandas().dropna(subset=["cohort", "het_count"])
    return {
        cohort: group["het_count"].to_numpy() for cohort, group in pdf.groupby("cohort")
    }


def test_box_stats_match_hand_computed_values(spark):
    cohorts = {
        "clamped": [1, 2, 3, 10],
        "on the fence": [1, 2, 3, 4, 7],
        "no spread": [5, 5, 5, 5, 9],
        "one number": [42, "NA", "unknown", "NaN", "1d"],
        "no number": ["NA"],
    }
    people_df = make_people_with_counts(spark, cohorts)
    distribution_df = summary.measure_distribution(people_df)
    summary_df = summary.summarize(distribution_df)
    expected = [
        ("clamped", 4, 1.75, 2.5, 4.75, 1, 4.75, 1),
        ("on the fence", 5, 2, 3, 4, 1, 7, 0),
        ("no spread", 5, 5, 5, 5, 5, 5, 1),
        ("one number", 1, 42, 42, 42, 42, 42, 0),
    ]
    assert_rows_equal(
        summary.box_stats(distribution_df, summary_df).drop("measure"), expected
    )
    outliers_df = summary.outliers(people_df, summary_df)
    assert_rows_equal(outliers_df.select("value", "side"), [(9, "high"), (10, "high")])
    assert summary_df.filter("n = 1").first()["std"] is None


@pytest.mark.parametrize(
    ("cohorts", "expected"),
    [
        ({"a": [0.1] * 3, "b": [0.7] * 3}, (1.0, None, 5.0)),
        ({"a": [0.1] * 3, "b": [0.1] * 3}, (None, None, None)),
        ({"a": [1, 2, 3]}, (None, None, None)),
    ],
)
def test_effect_tests_handle_zero_variance_and_single_cohort(spark, cohorts, expected):
    effects_df = cohort_effect_tests(make_people_with_counts(spark, cohorts))
    assert_rows_equal(
        effects_df.select("eta_squared", "f_value", "h_value"), [expected]
    )


def reference_clipped_stats(cohort, counts):
    inliers, n_iterations = counts, 0
    while (
        len(inliers) > 1
        and (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    std = inliers.std(ddof=1) if len(inliers) > 1 else None
    return (
        cohort,
        len(counts),
        len(inliers),
        n_iterations,
        inliers.mean(),
        std,
        inliers.min(),
        inliers.max(),
    )


def test_sigma_clipping_matches_reference(spark, data_dir):
    people_df = read_people(spark, data_dir)
    expected = [
        reference_clipped_stats(*cohort)
        for cohort in counts_by_cohort(people_df).items()
    ]
    assert_rows_equal(clipped_cohort_stats(people_df), expected)


@pytest.mark.parametrize("n_bins", [6, 2**16])
def test_sigma_clipping_is_exact_regardless_of_bin_count(spark, n_bins):
    cohorts = {
        "heavy tails": np.random.default_rng(4).standard_t(2, 400).tolist(),
        "one at a time": [0, 1] * 20 + [10**power for power in range(1, 13)],
        "exactly on the limit": [-1, 1] + [0] * 17,
        "single": [5],
    }
    people_df = make_people_with_counts(spark, cohorts)
    expected = [
        reference_clipped_stats(*cohort)
        for cohort in counts_by_cohort(people_df).items()
    ]
    assert_rows_equal(clipped_cohort_stats(people_df, n_bins), expected)


def assert_near_minimum_error(people_df, rel_tol, abs_tol):
    """Assert that each fit's mean absolute error is within tolerance of the minimum.

    At least one optimal line passes through two of the points, so a brute-force search
    over all pairwise slopes finds the minimum.
    """
    fits = robust_het_trends(people_df, rel_tol, abs_tol).toPandas()
    points = (
        summary.scatter_series(people_df).toPandas().groupby(summary.COHORT_SERIES_KEY)
    )
    assert len(fits) == (points["x"].nunique() > 1).sum() > 0
    for key, fit in fits.set_index(summary.COHORT_SERIES_KEY).iterrows():
        x, y = points.get_group(key)[["x", "het_count"]].to_numpy().T
        slopes = {
            (y1 - y2) / (x1 - x2)
            for (x1, y1), (x2, y2) in combinations(zip(x, y), 2)
            if x1 != x2
        }
        offsets = y - np.outer(list(slopes), x)
        min_error = (
            abs(offsets - np.median(offsets, axis=1, keepdims=True)).mean(axis=1).min()
        )
        assert fit.n == len(x)
        assert fit.mean_abs_error == pytest.approx(
            abs(y - fit.intercept - fit.slope * x).mean()
        )
        assert fit.mean_abs_error <= min_error * (1 + rel_tol) + abs_tol


def test_robust_trends_minimize_absolute_error(spark, odd_dir):
    assert_near_minimum_error(read_people(spark, odd_dir), 0.005, 0.05)


def test_robust_trends_converge_when_outliers_skew_initial_fit(spark):
    rng = np.random.default_rng(5)
    points = [
        (age, 1000 + 7 * age + rng.integers(40)) for age in rng.integers(20, 80, 150)
    ]
    rows = [
        {"cohort": "far", "age": x, "het_count": y}
        for x, y in [*points, (999, 0), (21, 1e5)]
    ]
    rows += [
        {"cohort": "exact", "iq": x / 1000, "het_count": 1e6 * x} for x in range(5)
    ]
    assert_near_minimum_error(make_people_df(spark, rows), 1e-6, 1e-4)


@pytest.mark.parametrize("values_per_chunk", [7, 2048])
def test_bootstrap_matches_numpy_resampling(spark, values_per_chunk):
    rng = np.random.default_rng(6)
    cohorts = {
        "skewed": rng.geometric(0.02, 150),
        "two": [1, 5],
        "flat": [0.1] * 3,
        "one": [1],
    }
    cohorts["tied"] = rng.geometric(0.4, 300)
    people_df = make_people_with_counts(spark, cohorts)
    actual = bootstrap_het_means(people_df, values_per_chunk=values_per_chunk).collect()
    assert {row.cohort for row in actual} == {"skewed", "tied", "two", "flat"}
    for cohort, n, mean, ci_low, ci_high in actual:
        counts = cohorts[cohort]
        means = rng.choice(counts, (20_000, len(counts))).mean(axis=1).round(9)
        bounds = np.percentile(means, [0.5, 6, 94, 99.5])
        assert (n, mean) == (len(counts), pytest.approx(np.mean(counts)))
        assert bounds[0] <= ci_low <= bounds[1] and bounds[2] <= ci_high <= bounds[3]
    rerun_df = bootstrap_het_means(
        people_df.repartition(3), values_per_chunk=values_per_chunk
    )
    assert_rows_equal(rerun_df, actual, tolerance=0)


def reference_least_squares(cohort, pdf):
    design = np.column_stack([np.ones(len(pdf)), pdf["age"], pdf["iq"]])
    y = pdf["het_count"]
    if len(pdf) < 10 or np.linalg.matrix_rank(design) < 3:
        return cohort, len(pdf), *[None] * 6
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(design, y)
    std_errors = np.sqrt(
        residual_ss / (len(pdf) - 3) * np.linalg.inv(design.T @ design).diagonal()
    )
    r_squared = (
        1 - residual_ss / ((y - y.mean()) ** 2).sum() if y.nunique() > 1 else None
    )
    return cohort, len(pdf), *coefficients, *std_errors[1:], r_squared


def test_regression_matches_numpy_least_squares(spark, data_dir):
    edge_cases = [
        {"cohort": cohort, "age": 0.1 * n, "iq": iq, "het_count": count}
        for n in range(12)
        for cohort, iq, count in [
            ("on one line", 0.3 * n, n),
            ("constant", n * n, 7),
            ("exact", n * n, 900 * n),
        ]
    ]
    people_df = read_people(spark, data_dir).union(make_people_df(spark, edge_cases))
    pdf = people_df.toPandas().query(
        "0 <= age <= 250 and 0 <= iq <= 250 and het_count.notna()"
    )
    expected = [reference_least_squares(*cohort) for cohort in pdf.groupby("cohort")]
    assert_rows_equal(het_count_regression(people_df), expected, tolerance=1e-7)


def reference_additive_fit(people_df):
    pdf = (
        people_df.toPandas()
        .dropna(subset=["cohort", "ancestry"])
        .query("het_count > 0")
    )
    pdf = pdf[~pdf["ancestry"].isin(MISSING_MARKERS)]
    design = pd.get_dummies(pdf[["cohort", "ancestry"]]).to_numpy(float)
    pdf = pdf.assign(fitted=design @ np.linalg.lstsq(design, pdf["het_count"])[0])
    groups = pdf.groupby(["cohort", "ancestry"])
    return [
        (*key, len(group), group.het_count.mean(), group.fitted.mean())
        for key, group in groups
    ]


def test_expected_counts_match_dense_fit(spark, data_dir):
    people_df = read_people(spark, data_dir)
    assert_rows_equal(expected_het_counts(people_df), reference_additive_fit(people_df))


def test_expected_counts_handle_high_cardinality_ancestry(spark):
    draws = np.random.default_rng(7).integers([20, 400, 999], size=(1500, 3))
    rows = [
        {"cohort": c, "ancestry": f"a{a}", "het_count": count} for c, a, count in draws
    ]
    people_df = make_people_df(spark, rows)
    assert_rows_equal(expected_het_counts(people_df), reference_additive_fit(people_df))


def test_expected_counts_handle_disconnected_design(spark):
    cells = ["ax", "ax", "ay", "bx", "by", "bz", "cz", "cx", "dw", "ev", "eu"]
    rows = [
        {"cohort": c, "ancestry": a, "het_count": n * n + 1}
        for n, (c, a) in enumerate(cells)
    ]
    people_df = make_people_df(spark, rows)
    assert_rows_equal(
        expected_het_counts(people_df),
        reference_additive_fit(people_df),
        tolerance=1e-7,
    )

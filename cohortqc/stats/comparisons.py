"""Compare samples with their cohort, and cohorts and demographic groups with each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    floor,
    grouping_id,
    try_divide,
    var_pop,
    when,
)

from cohortqc.functions.moments import safe_corr, summary_stats
from cohortqc.operators.distribution import value_distribution, mean_rank, quantile
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.summary import (
    COHORT_SERIES_KEY,
    get_het_count_values,
    drop_null_cohorts,
    unpivot_measures,
    scatter_series,
)

MAX_AGE = 130
# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def het_by_demographics(samples: DataFrame) -> DataFrame:
    """Cube the counts by cohort, ancestry and age decade. ``level`` is the grouping ID bitmask."""
    age = col("age")
    decade = when((age >= 0) & (age < MAX_AGE), (floor(age / 10) * 10).cast("int"))
    dimensions = ["cohort", "ancestry", "age_decade"]
    group_stats = (
        samples.filter(col("het_count").isNotNull())
        .withColumn("age_decade", decade)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("level"), *summary_stats("het_count"))
    )
    return group_stats.select("level", *group_stats.drop("level").columns)


def het_correlations(samples: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each scatter plot series."""
    points = scatter_series(samples)
    ranked = points
    for col_name in ("x", "het_count"):
        ranks = _centered_ranks(
            points.withColumnRenamed(col_name, "value"), COHORT_SERIES_KEY
        ).drop("mean")
        ranks = ranks.withColumnsRenamed(
            {"value": col_name, "rank": f"{col_name}_rank"}
        )
        ranked = join_lookup(ranked, ranks, [*COHORT_SERIES_KEY, col_name])
    return ranked.groupBy(*COHORT_SERIES_KEY).agg(
        count("*").alias("n"),
        safe_corr("x", "het_count").alias("pearson"),
        safe_corr("x_rank", "het_count_rank").alias("spearman"),
    )


def het_relative_scores(samples: DataFrame) -> DataFrame:
    """Compute the percentile and robust z-score of each sample's count within its cohort."""
    samples = get_het_count_values(samples)
    distribution = value_distribution(samples, ["cohort"])
    medians = _medians(distribution, "median")
    deviation = col("value") - col("median")
    abs_deviations = join_lookup(distribution, medians, ["cohort"]).withColumn(
        "value", F.abs(deviation)
    )
    cohort_mads = _medians(
        value_distribution(abs_deviations, ["cohort"], weight="ties"), "spread"
    )
    scores = join_lookup(
        distribution, medians.join(cohort_mads, "cohort"), ["cohort"]
    ).select(
        "cohort",
        "value",
        ((col("below") + col("ties") / 2) / col("n")).alias("percentile"),
        try_divide(deviation, MAD_TO_SIGMA * col("spread")).alias("robust_z"),
    )
    return join_lookup(samples, scores, ["cohort", "value"]).select(
        "cohort", "sample_id", col("value").alias("het_count"), "percentile", "robust_z"
    )


def cohort_effect_tests(samples: DataFrame) -> DataFrame:
    """Compute eta squared, one-way ANOVA F and Kruskal-Wallis H across cohorts for each measure.

    H is computed as (n - 1) times the eta squared of the ranks, which includes the tie correction.
    """
    values = unpivot_measures(drop_null_cohorts(samples)).select(
        "cohort", "measure", "value"
    )
    size = count("*")
    cohort_stats = (
        join_lookup(values, _centered_ranks(values, ["measure"]), ["measure", "value"])
        .withColumn("offset", col("value") - col("mean"))
        .groupBy("measure", "cohort")
        .agg(
            size.alias("size"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            (size * avg("offset") ** 2).alias("between"),
            (size * var_pop("offset")).alias("within"),
            (size * avg("rank") ** 2).alias("rank_between"),
            (size * var_pop("rank")).alias("rank_within"),
        )
    )
    n, n_cohorts = F.sum("size"), count("*")
    between_ss = F.sum("between")
    within_ss = F.sum("within")
    rank_between_ss = F.sum("rank_between")
    rank_within_ss = F.sum("rank_within")
    f_value = try_divide(between_ss * (n - n_cohorts), within_ss * (n_cohorts - 1))
    statistics = {
        "eta_squared": try_divide(between_ss, between_ss + within_ss),
        "f_value": when(bool_or(col("lowest") < col("highest")), f_value),
        "h_value": try_divide(
            (n - 1) * rank_between_ss, rank_between_ss + rank_within_ss
        ),
    }
    is_testable = (n_cohorts > 1) & (F.min("lowest") < F.max("highest"))
    return cohort_stats.groupBy("measure").agg(
        n.alias("n"),
        n_cohorts.alias("n_cohorts"),
        *(when(is_testable, value).alias(name) for name, value in statistics.items()),
    )


def _centered_ranks(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct value with its zero-centered ``rank`` and its group's ``mean`` value."""
    centered_rank = mean_rank() - (col("n") + 1) / 2
    return value_distribution(values, keys).select(
        *keys, "value", centered_rank.alias("rank"), "mean"
    )


def _medians(distribution: DataFrame, output_col: str) -> DataFrame:
    return distribution.groupBy("cohort").agg(quantile(0.5).alias(output_col))

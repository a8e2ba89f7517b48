"""Entry points that compute each statistic from the published rows in a study's data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.sources.tables import read_people
from cohortqc.stats import (
    bootstrap,
    clipping,
    comparisons,
    expected_counts,
    regression,
    trends,
)


def het_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize heterozygous counts by cohort, ancestry and age decade, with all subtotals."""
    return comparisons.het_by_demographics(read_people(spark, data_dir))


def het_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of the count with age and with IQ, per cohort."""
    return comparisons.het_correlations(read_people(spark, data_dir))


def het_standing_in_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sample's count within its cohort, so that cohorts can be compared."""
    return comparisons.het_relative_scores(read_people(spark, data_dir))


def cohort_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test how strongly age, IQ and the heterozygous count differ between cohorts."""
    return comparisons.cohort_effect_tests(read_people(spark, data_dir))


def clipped_cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's typical range of counts after iterative sigma clipping."""
    return clipping.clipped_cohort_stats(read_people(spark, data_dir))


def robust_het_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scatter plot trend lines that are robust to failed or contaminated samples."""
    return trends.robust_het_trends(read_people(spark, data_dir))


def bootstrap_het_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's mean count with a 95% bootstrap confidence interval."""
    return bootstrap.bootstrap_het_means(read_people(spark, data_dir))


def het_count_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of the heterozygous count on age and IQ for each cohort."""
    return regression.het_count_regression(read_people(spark, data_dir))


def expected_het_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected count per cohort and ancestry by fitting both effects jointly."""
    return expected_counts.expected_het_counts(read_people(spark, data_dir))

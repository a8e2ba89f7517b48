"""Statistics for the cohort report: overview, summaries, box plots and scatter points.

The ``people`` argument holds published rows whose measures were cast by ``coerce_numeric``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cohortqc.columns import COLUMN_HEADERS, MEASURE_COLUMNS, PUBLISHED_COLUMNS
from cohortqc.functions.text import as_number
from cohortqc.operators.distribution import (
    value_distribution,
    mean,
    quantile,
    standard_deviation,
)
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.running import with_row_number

COHORT_MEASURE_KEY = ["cohort", "measure"]
COHORT_SERIES_KEY = ["cohort", "x_measure"]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Cast the columns to numbers, regardless of their input type. Missing columns are skipped."""
    existing_columns = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: as_number(col(name).cast("string")) for name in existing_columns}
    )


def drop_null_cohorts(df: DataFrame) -> DataFrame:
    """Drop rows with a null cohort, which are excluded from every plot."""
    return df.filter(col("cohort").isNotNull())


def get_het_count_values(people: DataFrame) -> DataFrame:
    """Return rows with a non-null cohort and ``het_count``, renaming the count to ``value``."""
    valid_rows = drop_null_cohorts(people).filter(col("het_count").isNotNull())
    return valid_rows.withColumnRenamed("het_count", "value")


def unpivot_measures(
    people: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Unpivot to one row per person and ``measure``, dropping rows with a null ``value``."""
    measure_structs = (
        struct(
            lit(COLUMN_HEADERS.get(name, name)).alias("measure"),
            col(name).alias("value"),
        )
        for name in measures
    )
    return people.select("*", inline(array(*measure_structs))).filter(
        col("value").isNotNull()
    )


def measure_distribution(people: DataFrame) -> DataFrame:
    """Compute the exact distribution of each measure in each cohort."""
    return value_distribution(unpivot_measures(people), COHORT_MEASURE_KEY)


def dataset_overview(
    people: DataFrame, n_columns: int = len(PUBLISHED_COLUMNS)
) -> DataFrame:
    """Count rows, columns, distinct sample IDs and cohorts. Null counts as one extra cohort."""
    has_null_cohort = count_if(col("cohort").isNull()) > 0
    return people.agg(
        count("*").alias("n_rows"),
        lit(n_columns).cast("long").alias("n_columns"),
        count_distinct("sample_id").alias("n_samples"),
        (count_distinct("cohort") + has_null_cohort.cast("long")).alias("n_cohorts"),
    )


def cohort_order(people: DataFrame) -> DataFrame:
    """Number cohorts from 1 in lexicographic order, so ``Cohort_10`` precedes ``Cohort_2``."""
    cohorts = drop_null_cohorts(people).select("cohort").distinct()
    return with_row_number(cohorts, "cohort_order", [], ["cohort"])


def summarize(distribution: DataFrame) -> DataFrame:
    """Aggregate a ``measure_distribution`` to count, mean, std, min, max and exact quartiles."""
    return distribution.groupBy(*COHORT_MEASURE_KEY).agg(
        F.max("n").alias("n"),
        mean().alias("mean"),
        standard_deviation().alias("std"),
        F.min("value").alias("min"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.max("value").alias("max"),
    )


def box_stats(distribution: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute Tukey box plot statistics.

    Whiskers extend to the most extreme values within the fences, and never end inside the box.
    """
    value = col("value")
    is_inlier = value.between(col("low_fence"), col("high_fence"))
    return (
        join_lookup(
            drop_null_cohorts(distribution),
            _outlier_fences(summary),
            COHORT_MEASURE_KEY,
        )
        .groupBy(*COHORT_MEASURE_KEY, "n", *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, value)), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("ties"))).alias("n_outliers"),
        )
    )


def outliers(people: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row per person and measure strictly outside the cohort's Tukey fences."""
    value = col("value")
    side = when(value < col("low_fence"), "low").when(value > col("high_fence"), "high")
    return (
        join_lookup(
            unpivot_measures(drop_null_cohorts(people)),
            _outlier_fences(summary),
            COHORT_MEASURE_KEY,
        )
        .select(*COHORT_MEASURE_KEY, "sample_id", "value", side.alias("side"))
        .filter(col("side").isNotNull())
    )


def scatter_series(people: DataFrame) -> DataFrame:
    """Return points of ``het_count`` against age and IQ. An invalid age does not drop the IQ point."""
    valid_rows = drop_null_cohorts(people).filter(col("het_count").isNotNull())
    return unpivot_measures(valid_rows, ["age", "iq"]).select(
        "cohort",
        col("measure").alias("x_measure"),
        col("value").alias("x"),
        "het_count",
    )


def _outlier_fences(summary: DataFrame) -> DataFrame:
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    return summary.select(
        *COHORT_MEASURE_KEY,
        *QUARTILES,
        (col("q1") - fence_offset).alias("low_fence"),
        (col("q3") + fence_offset).alias("high_fence"),
    )

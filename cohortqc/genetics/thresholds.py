"""Filter sensitivity analysis: how many calls each rule drops, and what other rules would keep."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from cohortqc.columns import FILE_KEY
from cohortqc.functions.calls import (
    ANY_HET,
    PHASED_HET,
    STANDARD_FILTER,
    UNPHASED_HET,
    CallFilter,
    alleles_differ,
)
from cohortqc.functions.text import as_digits
from cohortqc.operators.distribution import value_distribution, quantile
from cohortqc.operators.funnel import filter_funnel
from cohortqc.operators.records import filter_by_genotype, decode

DEPTH_THRESHOLDS = (0, 10, 15, 20, 25, 30, 40)
QUALITY_THRESHOLDS = (0, 20, 30, 40, 60)
MAX_BIN = 100
INVALID_BIN = -1


def compute_cohort_funnel(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Sum the filter funnel per cohort, with pass rates. The grand total row has a null cohort."""
    stages = ["n_records", "after_gt_het", "after_dp", "after_gq"]
    rate_specs = zip(("gt_rate", "dp_rate", "gq_rate"), stages[1:], stages)
    agg_exprs = [
        count("*").alias("n_files"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in stages),
        *(
            try_divide(F.sum(passed), F.sum(tested)).alias(name)
            for name, passed, tested in rate_specs
        ),
        count_if(col("after_gq") == 0).alias("zero_files"),
    ]
    per_file = filter_funnel(lines, call_filter)
    per_cohort = per_file.groupBy("cohort").agg(*agg_exprs)
    return per_cohort.unionByName(per_file.agg(*agg_exprs), allowMissingColumns=True)


def sweep_thresholds(
    lines: DataFrame,
    depths: Sequence[int] = DEPTH_THRESHOLDS,
    qualities: Sequence[int] = QUALITY_THRESHOLDS,
) -> DataFrame:
    """Summarize per-file het counts by cohort for every DP/GQ threshold pair in a single scan."""
    threshold_pairs = list(product(depths, qualities))
    calls = decode(lines)
    is_het = col("gt").isin(*PHASED_HET)
    depth, quality = col("depth"), col("quality")
    counts = (
        struct(
            lit(dp_threshold).alias("dp_above"),
            lit(gq_threshold).alias("gq_from"),
            count(when((depth > dp_threshold) & (quality >= gq_threshold), 1)).alias(
                "value"
            ),
        )
        for dp_threshold, gq_threshold in threshold_pairs
    )
    per_file = (
        calls.select(
            *FILE_KEY,
            when(is_het, as_digits("dp")).alias("depth"),
            when(is_het, as_digits("gq")).alias("quality"),
        )
        .groupBy(*FILE_KEY)
        .agg(array(*counts).alias("counts"))
        .select("cohort", inline_outer("counts"))
    )
    group_key = ["cohort", "dp_above", "gq_from"]
    return (
        value_distribution(per_file, group_key)
        .groupBy(*group_key)
        .agg(
            F.sum(col("value") * col("ties")).alias("total_het"),
            F.max("mean").alias("mean_het"),
            quantile(0.5).alias("median_het"),
            F.max("value").alias("max_het"),
        )
    )


def summarize_uncounted_hets(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Count each file's well-supported hets by category: counted, unphased or other alleles."""
    supported_gt = when(call_filter.is_supported(), col("gt"))
    genotype_counts = decode(lines).groupBy(*FILE_KEY, supported_gt.alias("gt")).count()
    gt = col("gt")
    categories = {
        "n_counted": gt.isin(*PHASED_HET),
        "n_unphased": gt.isin(*UNPHASED_HET),
        "n_other_allele": ~gt.isin(*ANY_HET) & alleles_differ(),
    }
    per_file = genotype_counts.groupBy(*FILE_KEY).agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in categories.items()
        )
    )
    n_uncounted = col("n_unphased") + col("n_other_allele")
    return per_file.withColumn(
        "lost_share", try_divide(n_uncounted, n_uncounted + col("n_counted"))
    )


def compute_depth_quality_histogram(lines: DataFrame) -> DataFrame:
    """Bin each cohort's phased heterozygous calls by depth (width 5) and quality (width 10)."""
    bins = (
        filter_by_genotype(lines, PHASED_HET)
        .groupBy(
            "cohort", _bin("dp", 5).alias("dp_bin"), _bin("gq", 10).alias("gq_bin")
        )
        .agg(count("*").alias("n_calls"))
    )
    cohort_calls = F.sum("n_calls").over(Window.partitionBy("cohort"))
    return bins.withColumn("share", col("n_calls") / cohort_calls)


def _bin(col_name: str, width: int) -> Column:
    value = least(coalesce(as_digits(col_name), lit(INVALID_BIN)), lit(MAX_BIN))
    return greatest(floor(value / width) * width, lit(INVALID_BIN)).cast("int")

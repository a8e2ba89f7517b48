"""Approximate call statistics from mergeable sketches, in one scan and without shuffling calls."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from cohortqc.columns import SITE_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.functions.text import as_integer, as_number
from cohortqc.operators.records import decode, filter_valid_sites, passing_calls
from cohortqc.operators.running import with_range_bucket, with_running_aggregates

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A theta sketch of 2**14 entries is exact up to that count; beyond it, its error is about 0.8%.
LOG_SKETCH_ENTRIES = 14
# A frequent-items sketch of this size has a count error below 0.02% of all calls.
MAX_TRACKED_SITES = 20_000
# Per-partition sketches are first merged into this many groups, so no task receives them all.
NUM_MERGE_GROUPS = 256


def estimate_depth_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of DP, GQ and QUAL over each cohort's variant records."""
    metrics = {
        "DP": as_integer("dp"),
        "GQ": as_integer("gq"),
        "QUAL": as_number("qual"),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        struct(
            lit(name).alias("metric"),
            count(name).alias("n"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias("values"),
        )
        for name in metrics
    )
    return (
        decode(lines)
        .filter("is_variant")
        .select(
            "cohort",
            *(value.cast("double").alias(name) for name, value in metrics.items()),
        )
        .groupBy("cohort")
        .agg(array(*summaries).alias("summaries"))
        .select("cohort", inline_outer("summaries"))
        .select("cohort", "metric", "n", posexplode("values").alias("place", "value"))
        .withColumn("percent", get(lit(list(percentiles)), col("place")))
        .select("cohort", "metric", "percent", "n", "value")
    )


def estimate_distinct_het_sites(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Estimate distinct site counts per cohort, and cumulatively in order of cohort name."""
    calls = filter_valid_sites(passing_calls(lines, call_filter)).select(
        "cohort", xxhash64(*SITE_KEY).alias("site")
    )
    cohort_sketches = (
        calls.unionByName(lines.select("cohort").distinct(), allowMissingColumns=True)
        .groupBy("cohort")
        .agg(
            count("site").alias("n_calls"),
            theta_sketch_agg("site", LOG_SKETCH_ENTRIES).alias("sketch"),
        )
    )
    union_agg = partial(theta_union_agg, lgNomEntries=LOG_SKETCH_ENTRIES)
    running_sketches = with_running_aggregates(
        with_range_bucket(cohort_sketches, "cohort"),
        keys=[],
        order=["cohort"],
        bucket=col("range_bucket"),
        before={"earlier": (union_agg, "sketch")},
    )
    cumulative_sketch = coalesce(
        theta_union("earlier", "sketch", LOG_SKETCH_ENTRIES), "sketch"
    )
    return running_sketches.select(
        "cohort",
        "n_calls",
        theta_sketch_estimate("sketch").alias("n_sites"),
        theta_sketch_estimate(cumulative_sketch).alias("n_sites_so_far"),
    )


def find_frequent_het_sites(
    lines: DataFrame,
    min_share: float = 0.0015,
    call_filter: CallFilter = STANDARD_FILTER,
) -> DataFrame:
    """Return the sites estimated to account for at least ``min_share`` of all passing calls."""
    calls = filter_valid_sites(passing_calls(lines, call_filter)).select(
        (spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group"),
        concat_ws("\t", *SITE_KEY).alias("site"),
    )
    sketch = expr(f"approx_top_k_accumulate(site, {MAX_TRACKED_SITES})").alias("sketch")
    agg_exprs = count("*").alias("n"), sketch
    group_sketches = calls.groupBy("merge_group").agg(*agg_exprs).drop("merge_group")
    # approx_top_k_combine fails on empty input, so always include an empty sketch.
    partial_sketches = group_sketches.union(calls.limit(0).agg(*agg_exprs))
    combine_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_SITES})"
    top_k = partial_sketches.agg(
        F.sum("n").alias("n_total"),
        expr(f"approx_top_k_estimate({combine_sql}, {int(2 / min_share)})").alias(
            "top"
        ),
    )
    return (
        top_k.select("n_total", inline("top"))
        .filter(col("count") >= min_share * col("n_total"))
        .select(
            substring_index("item", "\t", 1).alias("chrom"),
            substring_index("item", "\t", -1).cast("long").alias("pos"),
            col("count").alias("n_calls"),
            "n_total",
        )
    )

"""Test properties of executed plans that run times on small data would not reveal."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, sequence, when

from cohortqc.audits import queries as audits
from cohortqc.genetics import queries as genetics
from cohortqc.genetics.relatedness import find_rare_site_carriers
from cohortqc.operators import counts
from cohortqc.operators import queries as operators
from cohortqc.operators.joins import join_lookup
from cohortqc.sources.tables import read_lines, read_study
from cohortqc.stats import queries as stats


@pytest.fixture
def final_plan(configure):
    """Disable auto-broadcast and return a function that runs a DataFrame and gets its final physical plan."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_final_plan(df) -> str:
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )

    return get_final_plan


def test_cohort_table_runs_in_jvm_and_splits_each_line_once(spark, odd_dir, final_plan):
    plan = final_plan(counts.cohort_table(*read_study(spark, odd_dir)))
    assert not re.search("Python|Arrow|lambdafunction|Cartesian|NestedLoop", plan)
    assert plan.count("split(line") == 1
    assert "StringContains(line,0|1)" in plan
    assert re.search(r"SortMergeJoin \[coalesce\(cohort.*coalesce\(sample_id", plan)


@pytest.mark.parametrize(
    "query",
    [
        audits.format_profile,
        genetics.cohort_funnel,
        genetics.threshold_sweep,
        genetics.file_qc_metrics,
        genetics.het_density_windows,
        genetics.homozygosity_runs,
        genetics.ancestry_site_frequencies,
        genetics.approx_frequent_het_sites,
        lambda spark, data_dir: find_rare_site_carriers(read_lines(spark, data_dir)),
    ],
    ids=lambda query: query.__name__,
)
def test_variant_text_is_scanned_and_split_once(spark, odd_dir, final_plan, query):
    plan = final_plan(query(spark, odd_dir))
    assert (
        len(re.findall(r"ReadSchema: \S*line:string", plan))
        == plan.count("split(line")
        == 1
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [
        (operators.cohort_summary, 1),
        (operators.cohort_box_stats, 1),
        (stats.het_standing_in_cohort, 2),
    ],
)
def test_exact_quantiles_reuse_shuffle(spark, odd_dir, final_plan, query, n_scans):
    plan = final_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == n_scans
    assert "percentile(" not in plan and "SinglePartition" not in plan


def test_line_counts_prune_text_column(spark, odd_dir, final_plan):
    assert "line:string" not in final_plan(operators.sample_manifest(spark, odd_dir))


def test_skew_join_applies_between_aggregations_on_join_key(
    spark, final_plan, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id") % 997)
    df = spark.range(50_000, numPartitions=8).withColumn("key", skewed_key)
    means_df = df.groupBy("key").agg(avg("id").alias("mean"))
    deviations_df = (
        join_lookup(df, means_df, ["key"])
        .groupBy("key")
        .agg(F.max(col("id") - col("mean")))
    )
    assert "skew=true" in final_plan(deviations_df)


def test_join_lookup_does_not_broadcast_left_side_despite_small_size_estimate(spark):
    df = spark.range(1).select(explode(sequence(lit(0), lit(999))).alias("id"))
    lookup_df = spark.range(500).withColumn("limit", col("id") + 1)
    joined_df = join_lookup(df, lookup_df, ["id"]).filter(col("id") < col("limit"))
    assert "BuildLeft" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.count() == 500

"""Per-file QC metrics for distinguishing technical artifacts from biological variation."""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    substring_index,
    translate,
    try_divide,
    when,
)

from cohortqc.columns import FILE_KEY
from cohortqc.functions.arrays import evaluate_once
from cohortqc.functions.calls import (
    ANY_HET,
    HOM_ALT,
    STANDARD_FILTER,
    CallFilter,
    allele_depth,
    is_no_call,
)
from cohortqc.functions.text import as_integer
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.records import decode
from cohortqc.workspace import checkpoint_eagerly

SUBSTITUTIONS = [">".join(pair) for pair in permutations("ACGT", 2)]
TRANSITIONS = ["A>G", "C>T", "G>A", "T>C"]


def compute_file_qc_metrics(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Compute call rate, depth, het/hom ratio, Ti/Tv and allele balance over each file's variants."""
    is_variant = col("variant")
    passes_filter = col("passes")
    substitution = concat("ref", lit(">"), substring_index("alt", ",", 1))
    calls = (
        decode(lines)
        .withColumn("variant", evaluate_once(col("is_variant")))
        .withColumn("passes", evaluate_once(is_variant & call_filter.passes()))
        .select(
            *FILE_KEY,
            is_variant,
            when(is_variant, col("gt")).alias("gt"),
            when(is_variant, as_integer("dp")).alias("depth"),
            when(passes_filter, translate(substitution, "acgt", "ACGT")).alias(
                "change"
            ),
            when(passes_filter, allele_depth(0)).cast("double").alias("ref_reads"),
            when(passes_filter, allele_depth(1)).cast("double").alias("alt_reads"),
        )
    )
    gt = col("gt")
    total_reads = col("ref_reads") + col("alt_reads")
    n_variants = count_if(is_variant)
    n_het = count_if(gt.isin(*ANY_HET))
    n_hom_alt = count_if(gt.isin(*HOM_ALT))
    n_transitions = count_if(col("change").isin(TRANSITIONS))
    n_transversions = count_if(col("change").isin(SUBSTITUTIONS)) - n_transitions
    alt_reads = F.sum(when(total_reads.isNotNull(), col("alt_reads")))
    return calls.groupBy(*FILE_KEY).agg(
        n_variants.alias("n_variants"),
        try_divide(count_if(~is_no_call()), n_variants).alias("call_rate"),
        avg("depth").alias("mean_dp"),
        try_divide(n_het, n_hom_alt).alias("het_hom_ratio"),
        try_divide(n_transitions, n_transversions).alias("ti_tv"),
        try_divide(alt_reads, F.sum(total_reads)).alias("allele_balance"),
    )


def count_hets_by_chromosome(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Count each file's heterozygous calls on every chromosome in its cohort, with the cohort mean."""
    het_counts = checkpoint_eagerly(
        decode(lines)
        .groupBy(*FILE_KEY, "chrom")
        .agg(count_if(call_filter.passes()).alias("het_count"))
    )
    file_totals = het_counts.groupBy(*FILE_KEY).agg(
        F.sum("het_count").alias("file_total")
    )
    cohort_sizes = file_totals.groupBy("cohort").agg(count("*").alias("n_files"))
    chromosome_totals = (
        het_counts.filter(col("chrom").isNotNull())
        .groupBy("cohort", "chrom")
        .agg(F.sum("het_count").alias("cohort_total"))
    )
    file_chromosomes = join_lookup(
        file_totals, chromosome_totals.join(cohort_sizes, "cohort"), ["cohort"]
    )
    het_count = coalesce("het_count", lit(0))
    return file_chromosomes.join(het_counts, [*FILE_KEY, "chrom"], "left").select(
        *FILE_KEY,
        "chrom",
        het_count.alias("het_count"),
        (col("cohort_total") / col("n_files")).alias("cohort_mean"),
        try_divide(het_count, "file_total").alias("file_share"),
    )

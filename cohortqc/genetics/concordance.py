"""Compare files delivered for the same person to distinguish true reruns from sample mix-ups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, try_divide, when

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter, allele_pair
from cohortqc.functions.text import is_missing
from cohortqc.genetics.doses import get_latest_values
from cohortqc.operators.graphs import symmetrize_edges
from cohortqc.operators.joins import join_lookup, filter_by_keys
from cohortqc.operators.pairs import generate_pairs_by_key
from cohortqc.operators.records import header_samples
from cohortqc.workspace import checkpoint_eagerly

_HEADER_SAMPLE_KEY = ["cohort", "header_sample"]


def compute_rerun_concordance(
    lines: DataFrame, rule: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Compute genotype concordance for each pair of files with the same cohort and header sample.

    Only well-supported diploid calls are compared, ignoring phase, and only files that belong to
    a pair are decoded. Calls at each site are paired in tiles and aggregated in the same stage,
    so the per-pair, per-site rows are never shuffled.
    """
    file_samples = header_samples(lines).filter(~is_missing("header_sample"))
    members = checkpoint_eagerly(file_samples.withColumn("member", struct(*FILE_KEY)))
    pairs = checkpoint_eagerly(generate_pairs_by_key(members, _HEADER_SAMPLE_KEY))
    calls = checkpoint_eagerly(
        _get_supported_calls(
            filter_by_keys(lines, symmetrize_edges(pairs).select("node.*").distinct()),
            rule,
        )
    )
    sample_calls = join_lookup(
        calls, members.select("member", *_HEADER_SAMPLE_KEY), ["member"]
    ).select(
        *_HEADER_SAMPLE_KEY,
        *SITE_KEY,
        struct("member", "alleles", "is_het").alias("member")
    )
    pair_stats = (
        generate_pairs_by_key(sample_calls, [*_HEADER_SAMPLE_KEY, *SITE_KEY])
        .groupBy(col("low.member").alias("one"), col("high.member").alias("other"))
        .agg(
            count("*").alias("n_compared"),
            count_if(col("low.alleles") == col("high.alleles")).alias("n_agree"),
            count_if(col("low.is_het") & col("high.is_het")).alias("het_both"),
        )
        .withColumnsRenamed({"one": "low", "other": "high"})
    )
    het_counts = calls.filter("is_het").groupBy("member").count()
    member_stats = members.join(het_counts, "member", "left").select(
        "member", "header_sample", "count"
    )
    pairs = pairs.join(pair_stats, ["low", "high"], "left")
    pairs = join_lookup(
        pairs, member_stats.toDF("low", "header_sample", "het_a"), ["low"], "left"
    )
    pairs = join_lookup(
        pairs, het_counts.toDF("high", "het_b"), ["high"], "left"
    ).fillna(0)
    return pairs.select(
        "low.cohort",
        col("low.file_name").alias("file_a"),
        col("high.file_name").alias("file_b"),
        "header_sample",
        "n_compared",
        "n_agree",
        try_divide("n_agree", "n_compared").alias("concordance"),
        "het_a",
        "het_b",
        "het_both",
    )


def _get_supported_calls(lines: DataFrame, rule: CallFilter) -> DataFrame:
    alleles = when(rule.is_supported(), allele_pair())
    latest_calls = get_latest_values(
        lines, alleles=alleles, is_het=rule.genotype_passes()
    )
    member = struct(*FILE_KEY).alias("member")
    return latest_calls.dropna(subset="alleles").select(
        member, *SITE_KEY, "alleles", "is_het"
    )

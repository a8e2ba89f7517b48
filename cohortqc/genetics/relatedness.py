"""Detect relatives and duplicate enrollments from shared rare heterozygous sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.genetics.sites import MAX_RARE_CARRIERS
from cohortqc.operators.graphs import (
    symmetrize_edges,
    find_component_roots,
    find_greedy_excluded_nodes,
)
from cohortqc.operators.joins import join_lookup, join_file_counts
from cohortqc.operators.records import distinct_files, distinct_passing_sites
from cohortqc.operators.running import with_row_number
from cohortqc.workspace import checkpoint_eagerly

MIN_SHARED_SITES = 5


def find_rare_site_carriers(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return one row per rare site and carrier ``file``."""
    file_sites = distinct_passing_sites(lines, call_filter)
    common_sites = (
        file_sites.groupBy(*SITE_KEY).count().filter(col("count") > MAX_RARE_CARRIERS)
    )
    return join_lookup(file_sites, common_sites, SITE_KEY, "left_anti").select(
        *SITE_KEY, struct(*FILE_KEY).alias("file")
    )


def links(rare_carriers: DataFrame) -> DataFrame:
    """Return the file pairs (``low`` < ``high``) sharing at least ``MIN_SHARED_SITES`` rare sites.

    A rare site has at most ten carriers by definition, so it generates at most 45 pairs.
    """
    carriers_by_site = rare_carriers.groupBy(*SITE_KEY).agg(
        sort_array(collect_list("file")).alias("files")
    )
    return (
        carriers_by_site.filter(size("files") > 1)
        .select("files", posexplode("files").alias("n_before", "high"))
        .select(explode(F.slice("files", 1, col("n_before"))).alias("low"), "high")
        .groupBy("low", "high")
        .agg(count("*").alias("n_shared"))
        .filter(col("n_shared") >= MIN_SHARED_SITES)
    )


def pair_columns() -> list[Column]:
    """Flatten a pair's ``low`` and ``high`` file structs into four columns."""
    return [
        col("low.cohort").alias("cohort_a"),
        col("low.file_name").alias("file_a"),
        col("high.cohort").alias("cohort_b"),
        col("high.file_name").alias("file_b"),
    ]


def related_file_pairs(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return related pairs. ``overlap`` is near 1 for the same person, 0.5 for close relatives."""
    rare_carriers = checkpoint_eagerly(find_rare_site_carriers(lines, call_filter))
    rare_counts = rare_carriers.groupBy("file").count()
    pairs = join_lookup(
        links(rare_carriers), rare_counts.toDF("low", "rare_a"), ["low"]
    )
    pairs = join_lookup(pairs, rare_counts.toDF("high", "rare_b"), ["high"])
    overlap = col("n_shared") / least("rare_a", "rare_b")
    return pairs.select(
        *pair_columns(), "n_shared", "rare_a", "rare_b", overlap.alias("overlap")
    )


def assign_family_groups(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Assign each file to a family: its connected component in the relatedness graph."""
    roots = find_component_roots(_build_edges(lines, call_filter)).select(
        "node.*", "root"
    )
    family_key = ["family_cohort", "family_file"]
    members = (
        distinct_files(lines)
        .join(roots, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            coalesce("root.cohort", "cohort").alias("family_cohort"),
            coalesce("root.file_name", "file_name").alias("family_file"),
        )
    )
    family_sizes = members.groupBy(*family_key).agg(
        count("*").alias("family_size"), count_distinct("cohort").alias("n_cohorts")
    )
    return join_lookup(members, family_sizes, family_key)


def select_unrelated_files(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Flag an independent set of the relatedness graph as ``kept``, preferring low-degree files."""
    edges = _build_edges(lines, call_filter)
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("n_links"))
    ranked_nodes = checkpoint_eagerly(
        with_row_number(degrees, "rank", [], ["n_links", "node"])
    )
    ranks = ranked_nodes.select("node", "rank")
    edges = join_lookup(edges, ranks.toDF("low", "one"), ["low"])
    edges = join_lookup(edges, ranks.toDF("high", "other"), ["high"])
    rank_edges = edges.select(
        least("one", "other").alias("low"), greatest("one", "other").alias("high")
    )
    excluded = (
        find_greedy_excluded_nodes(checkpoint_eagerly(rank_edges))
        .toDF("rank")
        .withColumn("kept", lit(False))
    )
    related_files = ranked_nodes.join(excluded, "rank", "left").select(
        "node.*", "n_links", "kept"
    )
    return join_file_counts(distinct_files(lines), related_files).fillna(True, ["kept"])


def _build_edges(lines: DataFrame, call_filter: CallFilter) -> DataFrame:
    return checkpoint_eagerly(
        links(find_rare_site_carriers(lines, call_filter)).select("low", "high")
    )

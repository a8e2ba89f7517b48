"""Estimate inbreeding and detect contamination from heterozygosity at LD-pruned common sites.

Nearby sites are in linkage disequilibrium (LD), so common sites are pruned first: a site is dropped
if its dosages correlate with those of an earlier retained site. Correlations are computed by summing
matrix products over bounded-size tiles, each covering two chunks of nearby sites and one file shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.genetics.doses import doses, aggregate_site_dosages
from cohortqc.operators.graphs import find_greedy_excluded_nodes
from cohortqc.operators.joins import join_lookup, attach_measured, join_file_counts
from cohortqc.operators.records import distinct_files
from cohortqc.operators.running import position_bucket, with_row_number
from cohortqc.operators.tasks import repartition_and_group
from cohortqc.workspace import checkpoint_eagerly, stored

MIN_ALLELE_PERCENT = 5
MAX_DISTANCE = 100_000
MAX_R_SQUARED_PERCENT = 20
SITES_PER_CHUNK = 256
FILES_PER_SHARD = 4096

# Sums over files for a site pair. The hidden_* sums cover files where the other site is missing.
_PAIR_SUM_COLUMNS = [
    "products",
    "both_unknown",
    "hidden_total_low",
    "hidden_squares_low",
    "hidden_total_high",
    "hidden_squares_high",
]


def inbreeding(
    lines: DataFrame,
    sites_per_chunk: int = SITES_PER_CHUNK,
    files_per_share: int = FILES_PER_SHARD,
) -> DataFrame:
    """Compute each file's observed and expected heterozygous counts at non-missing LD-pruned sites.

    ``inbreeding`` is the inbreeding coefficient, ``1 - observed / expected``. It is well below 0
    for a contaminated file.
    """
    files = checkpoint_eagerly(distinct_files(lines))
    sparse_dosages = stored(doses(lines))
    n_files = files.count()
    common_sites = _select_common_sites(
        aggregate_site_dosages(sparse_dosages, n_files), sites_per_chunk
    )
    common_dosages = attach_measured(
        sparse_dosages, common_sites.select(*SITE_KEY, "node", "chunk"), SITE_KEY
    )
    pair_sums = _compute_pair_sums(
        common_dosages, common_sites, n_shares=n_files // files_per_share + 1
    )
    excluded_nodes = find_greedy_excluded_nodes(
        stored(_find_correlated_pairs(pair_sums, common_sites, n_files))
    )

    alt_freq = col("total") / (2 * col("n_known"))
    het_probability = (2 * alt_freq * (1 - alt_freq)).alias("het_chance")
    retained_sites = checkpoint_eagerly(
        common_sites.join(excluded_nodes, "node", "left_anti").select(
            *SITE_KEY, het_probability
        )
    )
    n_retained, total_expected_het = retained_sites.agg(
        count("*"), F.sum("het_chance")
    ).first()
    file_stats = attach_measured(sparse_dosages, retained_sites, SITE_KEY).groupBy(
        *FILE_KEY
    )
    file_stats = file_stats.agg(
        count_if(isnull("dose")).alias("n_unknown"),
        count_if(col("dose") == 1).alias("n_het"),
        F.sum(when(isnull("dose"), col("het_chance"))).alias("unknown_chances"),
    )
    n_sites = n_retained - col("n_unknown")
    expected_het = when(
        n_sites > 0, (total_expected_het or 0.0) - coalesce("unknown_chances", lit(0))
    )
    return join_file_counts(files, file_stats).select(
        *FILE_KEY,
        n_sites.alias("n_sites"),
        "n_het",
        coalesce(expected_het, lit(0.0)).alias("expected_het"),
        (1 - col("n_het") / expected_het).alias("inbreeding"),
    )


def _select_common_sites(site_stats: DataFrame, sites_per_chunk: int) -> DataFrame:
    """Filter sites by minor allele frequency and assign ``node`` and ``chunk`` IDs in position order."""
    n_alleles = 2 * col("n_known")
    minor_allele_count = least("total", n_alleles - col("total"))
    is_common = (minor_allele_count > 0) & (
        100 * minor_allele_count >= MIN_ALLELE_PERCENT * n_alleles
    )
    common_sites = checkpoint_eagerly(site_stats.filter(is_common))
    indexed_sites = with_row_number(
        common_sites, "node", [], ["pos"], struct("chrom", position_bucket())
    )
    return stored(
        indexed_sites.withColumn("chunk", floor(col("node") / sites_per_chunk))
    )


def _build_chunk_pairs(common_sites: DataFrame) -> DataFrame:
    """Map each ``chunk`` to the nearby (``left``, ``right``) pairs it is in, including its self-pair."""
    bounds = F.min("pos").alias("start"), F.max("pos").alias("end")
    chunk_ranges = common_sites.groupBy("chrom", "chunk").agg(*bounds)
    end_bucket = floor(col("end") / MAX_DISTANCE)
    left_chunks = chunk_ranges.select("chrom", col("chunk").alias("left"), "end")
    left_chunks = left_chunks.withColumn(
        "stretch", explode(array(end_bucket, end_bucket + 1))
    )
    right_chunks = chunk_ranges.select("chrom", col("chunk").alias("right"), "start")
    right_chunks = right_chunks.withColumn(
        "stretch", floor(col("start") / MAX_DISTANCE)
    )
    nearby_pairs = left_chunks.join(right_chunks, ["chrom", "stretch"])
    nearby_pairs = nearby_pairs.filter(
        (col("start") - col("end")).between(1, MAX_DISTANCE)
    )
    pair_members = nearby_pairs.select(
        "chrom", "left", "right", explode(array("left", "right")).alias("chunk")
    )
    return pair_members.union(chunk_ranges.select("chrom", "chunk", "chunk", "chunk"))


def _compute_pair_sums(
    dosages: DataFrame, common_sites: DataFrame, n_shares: int
) -> DataFrame:
    """Compute ``_PAIR_SUM_COLUMNS`` for each (``low``, ``high``) site pair within ``MAX_DISTANCE``."""
    site_columns = ["chrom", "chunk", "node", "pos"]
    entries = dosages.select(
        *site_columns, xxhash64(*FILE_KEY).alias("file"), coalesce("dose", lit(-1))
    )
    # Add a dummy zero row per site so a pair is emitted even if no shard has rows for both sites.
    entries = entries.union(common_sites.select(*site_columns, lit(0), lit(0))).toDF(
        *site_columns, "file", "dose"
    )
    tiles = join_lookup(entries, _build_chunk_pairs(common_sites), ["chrom", "chunk"])
    tiles = tiles.withColumn("share", pmod("file", lit(n_shares)))
    schema = ", ".join(f"{name} bigint" for name in ["low", "high", *_PAIR_SUM_COLUMNS])
    partial_sums = repartition_and_group(
        tiles, ["chrom", "left", "right", "share"]
    ).applyInArrow(_compute_tile_sums, schema)
    return partial_sums.groupBy("low", "high").agg(
        *(F.sum(name).alias(name) for name in _PAIR_SUM_COLUMNS)
    )


def _compute_tile_sums(tile: pa.Table) -> pa.Table:
    nodes, first_indices, col_indices = np.unique(
        tile["node"], return_index=True, return_inverse=True
    )
    files, row_indices = np.unique(tile["file"], return_inverse=True)
    dense_matrix = np.zeros((len(files), len(nodes)))
    dense_matrix[row_indices, col_indices] = tile["dose"]
    dosages = np.maximum(dense_matrix, 0)
    missing_mask = (dense_matrix < 0).astype(float)
    totals = dosages.T @ missing_mask
    squares = (dosages**2).T @ missing_mask
    sum_matrices = (
        dosages.T @ dosages,
        missing_mask.T @ missing_mask,
        totals,
        squares,
        totals.T,
        squares.T,
    )

    pos, chunk = (tile[name].to_numpy()[first_indices] for name in ("pos", "chunk"))
    in_tile = np.outer(
        chunk == tile["left"][0].as_py(), chunk == tile["right"][0].as_py()
    )
    low, high = np.nonzero(np.triu(in_tile & (pos - pos[:, None] <= MAX_DISTANCE), 1))
    pair_sums = {
        name: matrix[low, high].astype(np.int64)
        for name, matrix in zip(_PAIR_SUM_COLUMNS, sum_matrices)
    }
    return pa.table({"low": nodes[low], "high": nodes[high], **pair_sums})


def _find_correlated_pairs(
    pair_sums: DataFrame, common_sites: DataFrame, n_files: int
) -> DataFrame:
    """Return the site pairs whose r-squared exceeds ``MAX_R_SQUARED_PERCENT``.

    Only files with a known dosage at both sites count. The comparison uses exact integer arithmetic.
    """
    sides = ("low", "high")
    stat_columns = ("n_known", "total", "squares")
    for side in sides:
        site_stats = common_sites.select("node", *stat_columns).toDF(
            side, *(f"{name}_{side}" for name in stat_columns)
        )
        pair_sums = join_lookup(pair_sums, site_stats, [side])
    n = col("n_known_low") + col("n_known_high") - n_files + col("both_unknown")
    sum_x, sum_y, sum_xx, sum_yy = (
        col(f"{name}_{side}") - col(f"hidden_{name}_{side}")
        for name in ("total", "squares")
        for side in sides
    )
    covariance, x_variance, y_variance = (
        (n * sum_ab - sum_a * sum_b).cast("decimal(17, 0)")
        for sum_ab, sum_a, sum_b in (
            (col("products"), sum_x, sum_y),
            (sum_xx, sum_x, sum_x),
            (sum_yy, sum_y, sum_y),
        )
    )
    is_correlated = (
        100 * covariance * covariance > MAX_R_SQUARED_PERCENT * x_variance * y_variance
    )
    return pair_sums.filter(is_correlated).select(*sides)

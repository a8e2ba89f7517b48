"""Partition LSH candidates into blocks of bounded size without enumerating candidate pairs.

Buckets are merged into *groups* so that any two texts sharing a bucket also share a group. Most
groups fit in one block. An *oversized* group is first split into overlapping blocks, which connects
most of a duplicate cluster in linear time. The remaining pairs are then covered by tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cohortqc.llm.expressions import indices
from cohortqc.llm.neardup.shingles import count_shared_shingles
from cohortqc.llm.neardup.similarity import SimilarityConfig
from cohortqc.operators.joins import join_lookup
from cohortqc.workspace import stored

BLOCK_TEXTS = 64
BLOCK_BYTES = 2**20
BLOCKS_PER_TILE_SIDE = 4
BLOCKS_PER_BUNDLE = 8
SHINGLES_PER_PARTITION = 2**20
BRIDGE_SAMPLE_INTERVAL = 4
SIZE_CLASS_RATIO = 1.04

# Join keys between the probe side (visitors) and the build side (hosts): the group, whether the
# probing text is in the group's largest component, and the size class of the build side.
_TILE_GROUP_KEYS = ["group", "for_inside", "size_class"]


def assign_candidate_groups(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that share a band, one row per set and ``group``, with its ``n_blocks``.

    Each bucket joins the group of the lowest node that shares a bucket with its own lowest node, so
    the many buckets of one cluster form a single group. Large buckets merge only with other large
    buckets; otherwise a passage common to all texts would pull every small cluster into one
    oversized group.
    """
    node_leaders = stored(_find_bucket_leaders(shingle_sets, similarity))
    min_leaders = node_leaders.groupBy("is_large", "node").agg(
        F.min("leader").alias("home")
    )
    members = (
        join_lookup(
            node_leaders,
            min_leaders.withColumnRenamed("node", "leader"),
            ["is_large", "leader"],
        )
        .select(xxhash64("is_large", "home").alias("group"), "node")
        .distinct()
    )
    node_attributes = shingle_sets.select(
        "node", "key", "n_shingles", "signature", _block_load().alias("load")
    )
    members = stored(members.join(node_attributes, "node"))
    block_counts = members.groupBy("group").agg(ceil(F.sum("load")).alias("n_blocks"))
    return join_lookup(members, block_counts, ["group"])


def assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks, copying some texts to a second block as bridges."""
    n_blocks = col("n_blocks")
    primary_part = pmod(xxhash64("group", "node"), n_blocks)
    bridge_part = pmod(xxhash64("node", "group"), n_blocks * BRIDGE_SAMPLE_INTERVAL)
    parts = array_distinct(
        array_compact(array(primary_part, when(bridge_part < n_blocks, bridge_part)))
    )
    return members.withColumn("part", explode(parts)).withColumns(
        {
            "block": xxhash64("group", "part"),
            "component": col("node"),
            "is_visitor": lit(True),
            "is_host": lit(True),
        }
    )


def remaining_tiles(
    crowd: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build blocks covering every pair in an oversized group that could still merge two components.

    ``crowd`` holds the members of the oversized groups. Each text probes only the size classes it
    could match. Texts in the group's largest component probe only texts outside that component.
    """
    candidates = stored(
        _prune_by_overlap_bound(
            _filter_multi_component_groups(crowd), texts, similarity
        )
    )
    size = col("n_shingles")
    component_sizes = candidates.groupBy("group", "component").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    is_in_largest = col("component") == col("largest.component")
    candidates = join_lookup(candidates, largest_components, ["group"])
    for_inside_flags = when(is_in_largest, lit([False])).otherwise(lit([False, True]))
    build_side = candidates.filter("reach >= n_shingles").withColumn(
        "for_inside", explode(for_inside_flags)
    )
    build_side = build_side.withColumns(
        {"size_class": _size_class(size), "is_host": lit(True)}
    )

    min_build_sizes = build_side.groupBy(*_TILE_GROUP_KEYS).agg(
        F.min(size).alias("smallest_host")
    )
    size_bounds = ceil(size * similarity.percent / 100), least("reach", size)
    probe_side = candidates.withColumns(
        {"for_inside": is_in_largest, "is_host": lit(False)}
    )
    probe_side = probe_side.withColumn(
        "size_class", explode(sequence(*map(_size_class, size_bounds)))
    )
    probe_side = join_lookup(probe_side, min_build_sizes, _TILE_GROUP_KEYS).filter(
        "reach >= smallest_host"
    )
    return _assign_tile_blocks(
        stored(build_side.unionByName(probe_side.drop("smallest_host")))
    )


def _block_load() -> Column:
    """Return the number of blocks a text occupies, capped at one full side of a tile."""
    load_by_bytes = least(col("n_bytes") / BLOCK_BYTES, lit(BLOCKS_PER_TILE_SIDE))
    return greatest(lit(1 / BLOCK_TEXTS), load_by_bytes)


def _find_bucket_leaders(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``node`` with the ``leader`` (lowest node) of every bucket it shares."""
    band_bytes = 4 * similarity.band_size
    band_hashes = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.n_bands)
    )
    node_buckets = shingle_sets.select(
        "node", explode(array(*band_hashes)).alias("bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
        .select("bucket", "leader", (col("size") > BLOCK_TEXTS).alias("is_large"))
    )
    return (
        join_lookup(node_buckets, shared_buckets, ["bucket"]).drop("bucket").distinct()
    )


def _filter_multi_component_groups(crowd: DataFrame) -> DataFrame:
    """Keep groups that still have multiple components; the rest are already connected."""
    has_multiple_components = (F.min("component") != F.max("component")).alias(
        "is_divided"
    )
    groups = (
        crowd.groupBy("group")
        .agg(has_multiple_components)
        .filter("is_divided")
        .select("group")
    )
    return stored(join_lookup(crowd, groups, ["group"], "left_semi"))


def _prune_by_overlap_bound(
    crowd: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop texts that provably cannot match a text in another component.

    A shingle unique to one component cannot appear in a cross-component intersection. This bounds a
    text's ``reach``, the size of the largest set it could match. Texts that only share a passage or
    a template are thus pruned in linear time, however many there are.
    """
    nodes = crowd.select("node", "component", "n_shingles", "load").distinct()
    n_bundles, n_partitions = nodes.agg(
        ceil(F.sum("load") / BLOCKS_PER_BUNDLE),
        ceil(F.sum("n_shingles") / SHINGLES_PER_PARTITION),
    ).first()
    bundle_id = pmod(xxhash64("node"), lit(n_bundles or 1))
    bundled_texts = nodes.join(texts, "node").withColumn("bundle", bundle_id)
    shared_counts = count_shared_shingles(
        bundled_texts, similarity.shingle_words, n_partitions or 1
    )

    size = col("n_shingles")
    n_shared = col("n_open")
    max_match_size = (
        floor(n_shared * (100 + similarity.percent) / similarity.percent) - size
    )
    return (
        join_lookup(crowd, shared_counts, ["node"])
        .filter(100 * n_shared >= similarity.percent * size)
        .withColumn("reach", max_match_size)
        .drop("n_open")
    )


def _size_class(size: Column) -> Column:
    return floor(log(SIZE_CLASS_RATIO, size))


def _assign_tile_blocks(candidates: DataFrame) -> DataFrame:
    """Partition the probe and build sides, and assign a ``block`` to each pair of partitions."""
    is_build_side = col("is_host")

    def count_partitions(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load"))) / BLOCKS_PER_TILE_SIDE)

    def select_by_side(build_col: str, probe_col: str) -> Column:
        return when(is_build_side, col(build_col)).otherwise(col(probe_col))

    partition_counts = candidates.groupBy(*_TILE_GROUP_KEYS).agg(
        count_partitions(is_build_side).alias("host_parts"),
        count_partitions(~is_build_side).alias("visitor_parts"),
    )
    return (
        join_lookup(candidates, partition_counts.dropna(), _TILE_GROUP_KEYS)
        .withColumn(
            "own", pmod(xxhash64("node"), select_by_side("host_parts", "visitor_parts"))
        )
        .withColumn(
            "met", explode(indices(select_by_side("visitor_parts", "host_parts")))
        )
        .withColumn(
            "block",
            xxhash64(
                *_TILE_GROUP_KEYS,
                select_by_side("own", "met"),
                select_by_side("met", "own")
            ),
        )
        .withColumn("is_visitor", ~is_build_side)
    )

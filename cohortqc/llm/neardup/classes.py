"""Cluster near-duplicate documents and keep one representative per cluster.

Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
yields a single shingle of all its words. A null or blank text has no shingles and matches nothing.
Texts are never truncated. Only ``doc_id`` and ``text`` are read.

Different texts with the same id are separate documents. Duplicate rows get the same cluster. A
document with a null id is matched like any other, but represents its cluster only if no member has
an id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from cohortqc.llm.corpus import (
    document_key,
    key_documents,
    join_texts,
    exclude_documents,
)
from cohortqc.llm.neardup.blocks import (
    assign_initial_blocks,
    assign_candidate_groups,
    remaining_tiles,
)
from cohortqc.llm.neardup.comparison import verify_candidate_edges, screen_candidates
from cohortqc.llm.neardup.components import find_integer_component_roots
from cohortqc.llm.neardup.shingles import sketch
from cohortqc.llm.neardup.similarity import DEFAULT_SIMILARITY_CONFIG, SimilarityConfig
from cohortqc.operators.joins import join_lookup, filter_by_keys
from cohortqc.workspace import stored


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the lowest id in the connected component, and that document is kept.
    """
    return _assign_clusters(docs, similarity).select(
        "key.doc_id",
        "n_shingles",
        col("least.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("least.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep each cluster's lowest-id row unchanged, exactly once even if it is duplicated."""
    is_representative = col("key") == col("least")
    key_counts = (
        _assign_clusters(docs, similarity)
        .groupBy("key", is_representative.alias("is_least"))
        .count()
    )
    duplicate_keys = stored(key_counts.filter(~col("is_least") | (col("count") > 1)))
    repeated_representatives = filter_by_keys(
        key_documents(docs), duplicate_keys.filter("is_least"), ["key"]
    )
    return exclude_documents(docs, duplicate_keys).union(
        repeated_representatives.dropDuplicates(["key"]).select("doc.*")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the lowest key in its cluster (``least``)."""
    sketches = stored(
        docs.select(
            document_key(),
            octet_length("text").alias("n_bytes"),
            sketch(similarity).alias("of"),
        ).select("key", "n_bytes", "of.*")
    )
    # Collapse all texts with identical shingle sets into a single node.
    shingle_sets = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min(struct("key", "n_bytes", "n_shingles", "signature")).alias("first"))
        .select("set_digest", "first.*", monotonically_increasing_id().alias("node"))
    )
    roots = _find_component_roots(docs, shingle_sets, similarity)
    labeled_sets = _with_component(
        shingle_sets.select("set_digest", "key", "node"), roots
    )
    representatives = labeled_sets.groupBy("component").agg(F.min("key").alias("least"))
    clusters = join_lookup(labeled_sets, representatives, ["component"]).select(
        "set_digest", "least"
    )
    return join_lookup(sketches, clusters, ["set_digest"], "left").select(
        "key", "n_shingles", coalesce("least", "key").alias("least")
    )


def _find_component_roots(
    docs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``root`` of every ``node`` that is connected to a lower node."""
    members = assign_candidate_groups(shingle_sets, similarity)
    candidates = stored(screen_candidates(assign_initial_blocks(members), similarity))
    oversized_groups = stored(members.filter("n_blocks > 1"))
    required_keys = candidates.select("key", "node").union(
        oversized_groups.select("key", "node")
    )
    texts = stored(join_texts(docs, stored(required_keys.distinct())).drop("key"))
    roots = find_integer_component_roots(
        verify_candidate_edges(candidates, texts, similarity)
    )
    if oversized_groups.isEmpty():
        return roots
    tiles = remaining_tiles(_with_component(oversized_groups, roots), texts, similarity)
    tile_edges = verify_candidate_edges(
        screen_candidates(tiles, similarity), texts, similarity
    )
    return find_integer_component_roots(tile_edges.union(roots.select("root", "node")))


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(nodes, roots, ["node"], "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")

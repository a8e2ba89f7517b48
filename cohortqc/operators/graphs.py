"""Graph operators over a table of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    struct,
    when,
)

from cohortqc.functions.indexing import ranges
from cohortqc.operators.joins import join_lookup
from cohortqc.workspace import IterationCheckpointer, stored

EDGES_PER_RANGE = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column table in both directions, as ``node`` and ``neighbour``."""
    src, dst = map(col, edges.columns)
    directed_edges = (
        struct(node.alias("node"), neighbour.alias("neighbour"))
        for node, neighbour in ((src, dst), (dst, src))
    )
    return edges.select(inline(array(*directed_edges)))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Edges run from ``low`` to ``high``. Roots themselves get no row. This is the alternating star
    contraction of Kiveris et al. (2014), which shortens paths geometrically. Neighbourhoods are
    aggregated to their minimum, never collected.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def find_greedy_excluded_nodes(
    edges: DataFrame, edges_per_range: int = EDGES_PER_RANGE
) -> DataFrame:
    """Return each ``node`` excluded from a greedy independent set by a selected lower neighbour.

    Nodes are integer ranks. Resolving one layer per job would take as many jobs as the longest
    path. Instead the edges are range-partitioned by ``high``, and each task resolves all nodes
    that do not depend on another partition. The lowest range is always fully resolved.
    """
    excluded = edges.select(col("high").alias("node")).limit(0)
    checkpointer = IterationCheckpointer(edges.sparkSession)
    while n_edges := edges.count():
        in_degrees = edges.groupBy(col("high").alias("low")).agg(
            count("*").alias("low_rivals")
        )
        partitioned = join_lookup(edges, in_degrees, ["low"], "left").fillna(0)
        partitioned = partitioned.repartitionByRange(
            n_edges // edges_per_range + 1, "high", "low"
        )
        newly_excluded = stored(
            partitioned.mapInArrow(_resolve_node_range, excluded.schema)
        )
        excluded = excluded.union(newly_excluded)
        for endpoint in ("low", "high"):
            edges = join_lookup(
                edges,
                newly_excluded.withColumnRenamed("node", endpoint),
                [endpoint],
                "left_anti",
            )
        edges = checkpointer.store(edges)
    return excluded.distinct()


def _resolve_node_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the nodes that can be excluded using only this partition's edges.

    A node is selected once all its lower neighbours are known to be excluded.
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches).sort_by("low")
    endpoints = np.stack([edges["low"].to_numpy(), edges["high"].to_numpy()])
    nodes, (low, high) = np.unique(endpoints, return_inverse=True)
    offsets = np.searchsorted(low, np.arange(len(nodes) + 1))
    in_degree = np.zeros(len(nodes), np.int64)
    is_excluded = np.zeros(len(nodes), bool)
    in_degree[low] = edges["low_rivals"].to_numpy()

    def get_higher_neighbours(indices: np.ndarray) -> np.ndarray:
        return high[ranges(offsets[indices], offsets[indices + 1] - offsets[indices])]

    selected = np.unique(low[in_degree[low] == 0])
    while len(selected):
        excluded = np.unique(get_higher_neighbours(selected))
        candidates, counts = np.unique(
            get_higher_neighbours(excluded[~is_excluded[excluded]]), return_counts=True
        )
        is_excluded[excluded] = True
        in_degree[candidates] -= counts
        selected = candidates[in_degree[candidates] == 0]
    yield pa.record_batch({"node": nodes[is_excluded]})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_lookup(
        edges, min_neighbours.withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.select(coalesce("least", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, min_neighbours, ["high"])
    return joined.select(col("least").alias("low"), new_high.alias("high")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    has_parent = bool_or(col("neighbour") < col("node"))
    nodes = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_parent & (count("*") > 1)).alias("is_open"))
    )
    return nodes.filter("is_open").isEmpty()

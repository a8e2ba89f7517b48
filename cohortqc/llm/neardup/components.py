"""Connected components for graphs with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortqc.operators.graphs import find_component_roots
from cohortqc.workspace import stored

EDGES_PER_TASK = 500_000


def find_integer_component_roots(edges: DataFrame) -> DataFrame:
    """Contract edges locally in bounded batches, then run ``find_component_roots``.

    Local contraction leaves fewer and shorter paths, which saves distributed iterations.
    """
    edges = stored(edges)
    coalesced_edges = edges.coalesce(edges.count() // EDGES_PER_TASK + 1)
    return find_component_roots(
        stored(coalesced_edges.mapInArrow(_contract_edges, "low bigint, high bigint"))
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= EDGES_PER_TASK:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite each component as a star, with every other node linked directly to the lowest."""
    endpoints = np.stack([edges["low"].to_numpy(), edges["high"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_child = nodes[parent] != nodes
    return pa.record_batch({"low": nodes[parent][is_child], "high": nodes[is_child]})

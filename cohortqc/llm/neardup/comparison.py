"""Compare the texts within each task-sized ``block``, first by signature and then exactly.

In each pair, the larger set is the probe side (``is_visitor``) and the smaller is the build side
(``is_host``). Each row records which sides its text is on and its currently known ``component``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortqc.llm.hashing import band_hashes
from cohortqc.llm.neardup.shingles import encode_shingle_sets
from cohortqc.llm.neardup.similarity import SequentialTest, SimilarityConfig
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.tasks import repartition_and_group

_PASSTHROUGH_COLUMNS = ["block", "node", "key", "component"]


def screen_candidates(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts in any pair that shares a band and passes the sequential test.

    Each text has one row per block, where ``hosts`` lists the nodes left to verify it against.
    """
    sequential_test = SequentialTest(similarity)
    schema = blocks.select(
        *_PASSTHROUGH_COLUMNS, lit(None).cast("array<bigint>").alias("hosts")
    ).schema
    rows = blocks.select(
        *_PASSTHROUGH_COLUMNS, "n_shingles", "signature", "is_visitor", "is_host"
    )
    return repartition_and_group(rows, ["block"]).applyInArrow(
        lambda block: _screen_block(block, similarity, sequential_test), schema
    )


def verify_candidate_edges(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``low``, ``high`` edges between components, verified on the full shingle sets.

    Already connected pairs are skipped, so a block emits fewer edges than it has texts.
    """
    rows = join_lookup(candidates.drop("key"), texts.select("node", "text"), ["node"])
    return repartition_and_group(rows, ["block"]).applyInArrow(
        lambda block: _verify_block(block, similarity), "low bigint, high bigint"
    )


def _screen_block(
    block: pa.Table, similarity: SimilarityConfig, sequential_test: SequentialTest
) -> pa.Table:
    block = block.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32)
    signatures = signatures.reshape(len(block), -1)
    row_pairs = sequential_test.survivors(
        signatures, _find_candidate_pairs(block, signatures, similarity)
    )
    # A text on both the probe and build sides has two rows; keep only one.
    node_pairs = block["node"].to_numpy()[row_pairs]
    node_pairs = node_pairs[np.argsort(node_pairs[:, 0], kind="stable")]
    unique_nodes, first_rows = np.unique(block["node"].to_numpy(), return_index=True)
    is_paired = np.isin(unique_nodes, node_pairs)
    offsets = np.append(
        np.searchsorted(node_pairs[:, 0], unique_nodes[is_paired]), len(node_pairs)
    )
    build_nodes = pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(node_pairs[:, 1])
    )
    return (
        block.select(_PASSTHROUGH_COLUMNS)
        .take(first_rows[is_paired])
        .append_column("hosts", build_nodes)
    )


def _find_candidate_pairs(
    block: pa.Table, signatures: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return (probe row, earlier build row) pairs that share a band and pass the size filter."""
    bands = band_hashes(signatures, similarity.band_size)
    sizes = block["n_shingles"].to_numpy()
    components = block["component"].to_numpy()
    is_candidate = (
        (bands[:, None] == bands).any(axis=2)
        & np.outer(block["is_visitor"].to_numpy(), block["is_host"].to_numpy())
        & (components[:, None] != components)
        & (similarity.percent * sizes[:, None] <= 100 * sizes)
    )
    return np.argwhere(np.tril(is_candidate, -1))


def _verify_block(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    shingle_sets, vocab_size = encode_shingle_sets(
        block["text"].combine_chunks(), similarity.shingle_words
    )
    row_by_node = {node: row for row, node in enumerate(block["node"].to_pylist())}
    old_labels = block["component"].to_numpy()
    labels = old_labels.copy()
    probe_mask = np.zeros(vocab_size, bool)
    for probe_row, build_nodes in enumerate(block["hosts"].to_numpy()):
        probe_mask[shingle_sets[probe_row]] = True
        for build_row in map(row_by_node.get, build_nodes.tolist()):
            if labels[build_row] != labels[probe_row]:
                n_shared = np.count_nonzero(probe_mask[shingle_sets[build_row]])
                if similarity.links(
                    n_shared, len(shingle_sets[probe_row]), len(shingle_sets[build_row])
                ):
                    low, high = sorted((labels[build_row], labels[probe_row]))
                    labels[labels == high] = low
        probe_mask[shingle_sets[probe_row]] = False
    return pa.table(
        {"low": labels[labels != old_labels], "high": old_labels[labels != old_labels]}
    )

"""Mine (anchor, positive, hard negative) triplets for contrastive training.

Anchors and candidates are split into blocks, and every pair of blocks is cogrouped. A task scores a
block pair tile by tile and keeps only small top-k heaps, which Spark then merges. Blocks are hash
partitioned by id, so frequent labels or vectors cause no skew. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from cohortqc.llm.negatives.heaps import Heaps
from cohortqc.llm.negatives.strassen import inner_products
from cohortqc.operators.tasks import get_shuffle_partitions, repartition_and_group
from cohortqc.workspace import stored

_BLOCK_PAIR_KEYS = ["anchor_block", "candidate_block"]
_MAX_SQUARED_NORM = 9e18


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive, inclusive.
    Easier negatives give little training signal, and harder ones are often mislabelled positives.
    ``block_values`` and ``tile`` (anchors by candidates) limit memory without affecting results.
    """

    n_positives: int = 5
    n_negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    block_values: int = 2**22
    tile: tuple[int, int] = (128, 1024)

    def window(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact lower and upper score bounds for negatives, avoiding overflow."""
        hundreds, remainder = np.divmod(scores, 100)
        low = self.low_percent * hundreds - (-self.low_percent * remainder // 100)
        return low, self.high_percent * hundreds + self.high_percent * remainder // 100


DEFAULT_MINING_CONFIG = MiningConfig()


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = DEFAULT_MINING_CONFIG,
) -> DataFrame:
    """Return each anchor's top triplets from rows of ``vec_id``, ``label`` and ``embedding``.

    Each component x is quantized to floor(scale * x), and the score is the integer inner product
    with the anchor. Candidates are ranked by descending score, then ascending id. An anchor's
    positives are the top other rows with the same label. Each positive's negatives are the top rows
    with a different label that fall within the score bounds. The output has ``anchor_id``,
    ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores.

    Rows are dropped if the id, label or vector is null, or a component is null or non-finite.
    Duplicate ids are resolved by keeping the smallest (label, vector). Shorter vectors are
    zero-padded, and a ``ValueError`` is raised if scores could overflow 64 bits. Other columns are
    only used to evaluate ``is_anchor``. The result is empty if there are no rows or no anchors.
    """
    vectors = stored(_quantize_embeddings(embeddings, is_anchor, mining.scale))
    grid = _Grid.of(vectors, mining)
    anchors = vectors.filter("is_anchor")
    heap_entries = grid.search(
        anchors, partial(_find_top_positives, mining=mining), "anchor_id bigint"
    )
    positives = (
        _merge_heaps(heap_entries, ["anchor_id"], mining.n_positives)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(struct("id", "score")).alias("positives"))
    )
    heap_entries = grid.search(
        stored(anchors.join(positives, "vec_id")),
        partial(_find_top_negatives, mining=mining),
        "anchor_id bigint, positive_id bigint, positive_score bigint",
    )
    return _merge_heaps(
        heap_entries, ["anchor_id", "positive_id"], mining.n_negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda value: F.abs(value) < math.inf)
    vector = transform(components, lambda value: floor(value * scale)).alias("vector")
    return (
        embeddings.filter(isnotnull("vec_id") & isnotnull("label") & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(struct("label", vector)).alias("row"),
            bool_or(is_anchor).alias("is_anchor"),
        )
        .select("vec_id", "row.*", "is_anchor")
    )


@dataclass(frozen=True)
class _Grid:
    candidates: DataFrame
    n_blocks: dict[str, int]

    @classmethod
    def of(cls, vectors: DataFrame, mining: MiningConfig) -> "_Grid":
        """Build a grid with the largest blocks that fit in memory and leave no partitions idle."""
        sum_of_squares = aggregate("vector", lit(0.0), lambda acc, x: acc + x**2)
        n_rows, n_anchors, n_dims, max_squared_norm = vectors.agg(
            count("*"),
            count_if("is_anchor"),
            F.max(F.size("vector")),
            F.max(sum_of_squares),
        ).first()
        if (max_squared_norm or 0) > _MAX_SQUARED_NORM:
            raise ValueError(
                f"At a scale of {mining.scale}, scores would not fit 64 bits"
            )
        block_rows = max(mining.block_values // (n_dims or 1), 1)
        n_anchor_blocks = n_anchors // block_rows + 1
        min_candidate_blocks = min(
            math.ceil(get_shuffle_partitions(vectors) / n_anchor_blocks),
            n_rows // mining.tile[0],
        )
        return cls(
            vectors,
            dict(
                zip(
                    _BLOCK_PAIR_KEYS,
                    (
                        n_anchor_blocks,
                        max(n_rows // block_rows + 1, min_candidate_blocks),
                    ),
                )
            ),
        )

    def search(
        self,
        anchors: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        key_schema: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to each block pair and return its heap entries, key columns first."""

        def group_by_block_pair(df: DataFrame, block_col: str, other_block_col: str):
            block = pmod(xxhash64("vec_id"), lit(self.n_blocks[block_col])).cast("int")
            other_blocks = explode(
                sequence(lit(0), lit(self.n_blocks[other_block_col] - 1))
            )
            replicated = (
                df.drop("is_anchor")
                .withColumn(block_col, block)
                .withColumn(other_block_col, other_blocks)
            )
            return repartition_and_group(replicated, _BLOCK_PAIR_KEYS)

        block_pairs = group_by_block_pair(anchors, *_BLOCK_PAIR_KEYS).cogroup(
            group_by_block_pair(self.candidates, *reversed(_BLOCK_PAIR_KEYS))
        )
        schema = f"{key_schema}, id bigint, score bigint"
        return block_pairs.applyInArrow(
            lambda left, right: search_fn(left, right), schema
        )


def _merge_heaps(entries: DataFrame, key_cols: list[str], k: int) -> DataFrame:
    """Keep the top ``k`` heap entries per key. Spark also applies this limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(desc("score"), "id"))
    return entries.withColumn("rank", rank).filter(col("rank") <= k)


def _find_top_positives(
    anchors: pa.Table, candidates: pa.Table, mining: MiningConfig
) -> pa.Table:
    heaps = Heaps(len(anchors), mining.n_positives)
    anchor_ids = anchors["vec_id"].to_numpy()
    for rows, ids, scores, label_mask in _iter_score_tiles(
        anchors, candidates, np.equal, mining
    ):
        heaps.offer(rows, scores, ids, label_mask & (anchor_ids[rows, None] != ids))
    return heaps.entries(pa.table({"anchor_id": anchors["vec_id"]}))


def _find_top_negatives(
    anchors: pa.Table, candidates: pa.Table, mining: MiningConfig
) -> pa.Table:
    positives = anchors["positives"].combine_chunks()
    positive_counts = pc.list_value_length(positives).to_numpy()
    heap_offsets = np.cumsum(positive_counts) - positive_counts
    positive_ids, positive_scores = positives.flatten().flatten()
    low, high = mining.window(positive_scores.to_numpy())
    heaps = Heaps(len(low), mining.n_negatives)
    for rows, ids, scores, label_mask in _iter_score_tiles(
        anchors, candidates, np.not_equal, mining
    ):
        for positive_idx in range(mining.n_positives):
            has_positive = positive_counts[rows] > positive_idx
            heap_indices = heap_offsets[rows[has_positive]] + positive_idx
            row_scores = scores[has_positive]
            is_eligible = (
                label_mask[has_positive]
                & (row_scores >= low[heap_indices, None])
                & (row_scores <= high[heap_indices, None])
            )
            heaps.offer(heap_indices, row_scores, ids, is_eligible)
    key_arrays = [
        np.repeat(anchors["vec_id"].to_numpy(), positive_counts),
        positive_ids,
        positive_scores,
    ]
    return heaps.entries(
        pa.table(key_arrays, ["anchor_id", "positive_id", "positive_score"])
    )


def _iter_score_tiles(
    anchors: pa.Table,
    candidates: pa.Table,
    label_predicate: np.ufunc,
    mining: MiningConfig,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's anchor row indices, ascending candidate ids, scores and label mask.

    Both sides are sorted by label before tiling, so a search for equal labels can skip most tiles.
    """
    combined = pa.concat_tables(
        table.select(["vec_id", "label", "vector"]) for table in (anchors, candidates)
    )
    ids = combined["vec_id"].to_numpy()
    vectors = _as_matrix(combined["vector"])
    labels = pc.rank(combined["label"], tiebreaker="dense").to_numpy()
    label_order = np.argsort(labels, kind="stable")
    indices_by_side = (
        label_order[label_order < len(anchors)],
        label_order[label_order >= len(anchors)],
    )
    anchor_tiles, candidate_tiles = (
        [indices[start : start + size] for start in range(0, len(indices), size)]
        for indices, size in zip(indices_by_side, mining.tile)
    )
    for columns in candidate_tiles:
        columns = columns[np.argsort(ids[columns])]
        for rows in anchor_tiles:
            if (
                label_mask := label_predicate(labels[rows, None], labels[columns])
            ).any():
                yield rows, ids[columns], inner_products(
                    vectors[rows], vectors[columns]
                ), label_mask


def _as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix

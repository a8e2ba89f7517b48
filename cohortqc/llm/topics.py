"""Approximate topic labels and token counts, for mixing a corpus that has neither."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from cohortqc.llm.words import apply_text_udf, tokenize_on_whitespace
from cohortqc.operators.joins import attach_measured
from cohortqc.workspace import checkpoint_eagerly, stored

_N_FEATURES = 512
_MIN_WORD_BYTES = 5
_MAX_ITERATIONS = 100
_TEXTS_PER_BLOCK = 128
_SUM_MERGE_BATCH_SIZE = 256


def with_topic_and_tokens(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add or replace ``topic``, a zero-based cluster ID, and ``n_tokens``, the word count.

    Topics are spherical k-means clusters over the hashed counts of longer words in all texts. The
    component along the mean vector of each ``lang`` is removed so that topics span languages.
    Fitting stops when the centroids converge, or after 100 iterations.

    A null or empty text has zero tokens and gets topic 0. A text that is the only one in its
    language also gets topic 0. Ties go to the lowest topic ID.
    """
    features = apply_text_udf(
        _hash_term_counts, "struct<counts: binary, n_tokens: bigint>"
    )
    features_df = docs.select(
        struct("*").alias("doc"),
        xxhash64("lang").alias("language"),
        pmod(xxhash64("doc_id", "text"), lit(n_topics)).alias("start"),
        features.alias("found"),
    )
    features_df = stored(features_df.select("doc", "language", "start", "found.*"))
    features_df = attach_measured(
        features_df, stored(_sum_vectors_by_language(features_df)), ["language"], "left"
    )
    centres = _fit_centroids(features_df, n_topics)

    def assign_topics(
        languages: pa.Array, counts: pa.Array, language_sums: pa.Array
    ) -> pa.Array:
        topics = np.zeros(len(counts), np.int64)
        for indices, block in _iter_language_blocks(languages, counts):
            vectors = _l2_normalize(
                _remove_common_component(
                    _sqrt_scale(block), language_sums[indices[0]].values.to_numpy()
                )
            )
            topics[indices] = (vectors @ centres.T).argmax(axis=1)
        return pa.array(topics)

    topic = arrow_udf(assign_topics, "bigint").asNondeterministic()(
        "language", "counts", "common"
    )
    doc = (
        col("doc")
        .withField("topic", col("topic"))
        .withField("n_tokens", col("n_tokens"))
    )
    return (
        features_df.withColumn("topic", topic).select(doc.alias("doc")).select("doc.*")
    )


def _hash_term_counts(texts: pa.Array) -> pa.Array:
    """Return each text's hashed term counts (longer words only) and its total word count."""
    words = tokenize_on_whitespace(texts)
    is_long = (pc.binary_length(words.vocabulary).to_numpy() >= _MIN_WORD_BYTES)[
        words.ids
    ]
    flat_indices = words.owners * _N_FEATURES + (words.hashes() % _N_FEATURES).astype(
        np.int64
    )
    counts = np.bincount(flat_indices[is_long], minlength=words.n_texts * _N_FEATURES)
    packed = pa.array(map(_pack_counts, counts.reshape(-1, _N_FEATURES)), pa.binary())
    return pa.StructArray.from_arrays(
        [packed, np.diff(words.offsets())], ["counts", "n_tokens"]
    )


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts with the smallest dtype that fits, since every iteration rereads them."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _unpack_counts(packed: bytes, n_texts: int = 1) -> np.ndarray:
    itemsize = len(packed) // (n_texts * _N_FEATURES)
    return np.frombuffer(packed, f"u{itemsize}").reshape(n_texts, _N_FEATURES)


def _iter_language_blocks(
    languages: pa.Array, counts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a batch into small single-language blocks, yielding their row indices and counts."""
    order = np.argsort(languages.to_numpy(), kind="stable")
    packed = counts.to_pylist()
    for language_indices in np.split(
        order, np.flatnonzero(np.diff(languages.to_numpy()[order])) + 1
    ):
        for start in range(0, len(language_indices), _TEXTS_PER_BLOCK):
            indices = language_indices[start : start + _TEXTS_PER_BLOCK]
            yield indices, np.concatenate([_unpack_counts(packed[i]) for i in indices])


def _sqrt_scale(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts, dtype=np.float32).astype(float)


def _center_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors - vectors.mean(axis=1, keepdims=True)


def _remove_common_component(vectors: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Center the vectors and subtract their projection onto the language's ``common`` direction."""
    vectors = _center_rows(vectors)
    direction = _l2_normalize(common[None])
    return vectors - (vectors @ direction.T) * direction


def _inverse_norms(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(1, norms, out=np.zeros_like(norms), where=norms > 1e-9)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors * _inverse_norms(vectors)


def _sum_vectors_by_language(features_df: DataFrame) -> DataFrame:
    """Sum the unit vectors of each ``language``'s texts into the ``common`` column."""

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block_indices, blocks = zip(
                *_iter_language_blocks(batch["language"], batch["counts"])
            )
            sums = [
                _l2_normalize(_center_rows(_sqrt_scale(block))).sum(axis=0)
                for block in blocks
            ]
            languages = batch["language"].take(
                [indices[0] for indices in block_indices]
            )
            yield pa.record_batch({"language": languages, "sums": sums})

    return (
        features_df.select("language", "counts")
        .mapInArrow(sum_blocks, "language bigint, sums array<double>")
        .select("language", posexplode("sums"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("language")
        .agg(sort_array(collect_list(struct("pos", "total"))).total.alias("common"))
    )


def _fit_centroids(features_df: DataFrame, n_topics: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm over all rows. Tasks return only per-topic sums."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, block in _iter_language_blocks(
                batch["language"], batch["counts"]
            ):
                common = batch["common"][indices[0]].values.to_numpy()
                fields = {
                    "counts": _pack_counts(block),
                    "common": common.tobytes(),
                    "scales": _inverse_norms(
                        _remove_common_component(_sqrt_scale(block), common)
                    ).tobytes(),
                    "starts": batch["start"].to_numpy()[indices].tobytes(),
                }
                yield pa.RecordBatch.from_pylist([fields])

    schema = "counts binary, common binary, scales binary, starts binary"
    packed = checkpoint_eagerly(
        features_df.drop("doc", "n_tokens").mapInArrow(pack_blocks, schema)
    )
    n_tasks = features_df.sparkSession.sparkContext.defaultParallelism
    blocks = packed.coalesce(n_tasks).rdd
    depth = 1 + int(math.log(n_tasks, _SUM_MERGE_BATCH_SIZE))

    def update_centroids(centres: np.ndarray | None) -> np.ndarray:
        sums = blocks.map(
            partial(_sum_vectors_by_topic, centres=centres, n_topics=n_topics)
        )
        return _l2_normalize(
            sums.treeAggregate(np.zeros((n_topics, _N_FEATURES)), np.add, np.add, depth)
        )

    blocks.persist(StorageLevel.DISK_ONLY)
    centres = update_centroids(None)
    for _ in range(_MAX_ITERATIONS - 1):
        centres, previous_centres = update_centroids(centres), centres
        if np.allclose(centres, previous_centres, rtol=0, atol=1e-12):
            break
    blocks.unpersist()
    return centres


def _sum_vectors_by_topic(
    block: Row, centres: np.ndarray | None, n_topics: int
) -> np.ndarray:
    """Sum a block's unit vectors by nearest centroid, or by initial topic if ``centres`` is None.

    ``_remove_common_component`` is a linear projection, so it is applied to the few centroids and
    sums rather than to every text.
    """
    scales = np.frombuffer(block.scales)
    common = np.frombuffer(block.common)
    sqrt_counts = _sqrt_scale(_unpack_counts(block.counts, len(scales)))
    if centres is None:
        topics = np.frombuffer(block.starts, np.int64)
    else:
        topics = (sqrt_counts @ _remove_common_component(centres, common).T).argmax(
            axis=1
        )
    return _remove_common_component(
        (np.eye(n_topics)[topics].T * scales) @ sqrt_counts, common
    )

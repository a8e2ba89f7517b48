"""Train the segment model on labelled texts.

Each task maximises the conditional likelihood of one shard of the examples, and the per-shard
weights are then averaged (Mann et al., 2009), so training scales to any number of examples.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, pmod, transform

from cohortqc.functions.indexing import ranges
from cohortqc.llm.pii.crf import SegmentModel, forward_backward
from cohortqc.llm.pii.segments import SegmentFeaturizer, Tokens
from cohortqc.llm.words import iter_text_slices

SHARD_CHARS = 150_000
_EPOCHS = 3
_SEQUENCES_PER_BATCH = 32
_LEARNING_RATE = 0.7
_MIN_WEIGHT = 0.01


def fit_segment_model(examples_df: DataFrame, kinds: Sequence[str]) -> SegmentModel:
    """Fit a model on rows of ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    The model retains every feature that has a weight. Examples are deduplicated. Spans that are
    not of one of ``kinds``, or are not valid segments, are treated as unlabelled. Spans must not
    overlap and do not need a cue. Empty input yields a model that detects nothing.
    """
    examples_df = examples_df.select("text", "spans").dropna(subset=["text"]).distinct()
    n_shards = (
        examples_df.agg(F.sum(length("text"))).first()[0] or 0
    ) // SHARD_CHARS + 1
    sharded_df = examples_df.withColumn("shard", pmod(F.hash("text"), lit(n_shards)))
    uncued_df = examples_df.mapInArrow(
        lambda batches: _extract_uncued_shapes(batches, kinds),
        "n_tokens bigint, outline bigint",
    )
    outlines = tuple(sorted(map(tuple, uncued_df.distinct().collect())))
    mean_weights = array(
        *(F.sum(col("weights")[i]) / n_shards for i in range(len(kinds)))
    )
    weight_table = (
        sharded_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(shard, kinds, outlines),
            "is_transition boolean, feature bigint, weights array<double>",
        )
        .groupBy("is_transition", "feature")
        .agg(transform(mean_weights, lambda mean: F.round(mean, 6)).alias("weights"))
        .toArrow()
        .sort_by("feature")
    )
    weights = (
        weight_table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(kinds))
    )
    is_transition = weight_table["is_transition"].to_numpy()
    features = weight_table["feature"].to_numpy()
    transitions = np.zeros((len(kinds), len(kinds)))
    transitions[features[is_transition]] = weights[is_transition]
    features = features[~is_transition]
    weights = weights[~is_transition]
    return SegmentModel(tuple(kinds), features, weights, transitions, outlines)


def _extract_uncued_shapes(
    batches: Iterator[pa.RecordBatch], kinds: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the token count and outline of each valid labelled span that has no cue."""
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        tokens = Tokens.of(examples["text"].to_pylist())
        token_by_start, token_by_end = (
            {
                key: i
                for i, key in enumerate(zip(tokens.owners.tolist(), offsets.tolist()))
            }
            for offsets in (tokens.starts, tokens.ends)
        )
        bounds = [
            (
                token_by_start.get((text_id, span["start"]), -1),
                token_by_end.get((text_id, span["end"]), -1) + 1,
            )
            for text_id, spans in enumerate(examples["spans"].to_pylist())
            for span in spans or ()
            if span["kind"] in kinds
        ]
        starts, ends = (
            np.array([pair for pair in bounds if 0 <= pair[0] < pair[1]], int)
            .reshape(-1, 2)
            .T
        )
        featurizer = SegmentFeaturizer(tokens)
        columns = {
            "n_tokens": ends - starts,
            "outline": featurizer.outlines(starts, ends),
        }
        is_uncued = featurizer.is_possible(starts, ends) & ~featurizer.has_cue(
            starts, ends
        )
        yield pa.record_batch(columns).filter(is_uncued)


class _AdaGrad:
    """A weight matrix updated by gradient ascent with AdaGrad step sizes."""

    def __init__(self, n_rows: int, n_kinds: int):
        self.values = np.zeros((n_rows, n_kinds))
        self._squares = np.ones((n_rows, n_kinds))

    def climb(self, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        self._squares[rows] += gradient**2
        self.values[rows] += _LEARNING_RATE * gradient / np.sqrt(self._squares[rows])


def _fit_shard(
    shard: pa.Table, kinds: Sequence[str], outlines: Sequence[tuple[int, int]]
) -> pa.Table:
    shard = shard.sort_by("text")
    tokens = Tokens.of(shard["text"].to_pylist())
    featurizer = SegmentFeaturizer(tokens)
    starts, ends = featurizer.candidates(0, len(tokens.starts), outlines)
    features, feature_rows = np.unique(
        featurizer.features(starts, ends), return_inverse=True
    )
    labels = _build_label_matrix(
        shard["spans"].to_pylist(), tokens, starts, ends, kinds
    )
    weights = _AdaGrad(len(features), len(kinds))
    transitions = _AdaGrad(len(kinds), len(kinds))
    for segment_ids, positions in _iter_minibatches(starts, ends):
        scores = weights.values[feature_rows[segment_ids]].sum(axis=1)
        marginals, expected_transitions = forward_backward(
            positions, scores, transitions.values
        )
        active_rows, inverse = np.unique(
            feature_rows[segment_ids].ravel(), return_inverse=True
        )
        errors = np.repeat(
            (labels[segment_ids] - marginals).T, feature_rows.shape[1], axis=1
        )
        weights.climb(
            active_rows,
            np.stack([np.bincount(inverse, error) for error in errors], axis=1),
        )
        gold_ids = segment_ids[labels[segment_ids].any(axis=1)]
        observed_transitions = (
            labels[gold_ids].T
            @ (ends[gold_ids, None] == starts[gold_ids])
            @ labels[gold_ids]
        )
        transitions.climb(slice(None), observed_transitions - expected_transitions)
    keep_mask = np.abs(weights.values).max(axis=1) >= _MIN_WEIGHT
    return pa.table(
        {
            "is_transition": np.arange(len(kinds) + keep_mask.sum()) < len(kinds),
            "feature": np.append(np.arange(len(kinds)), features[keep_mask]),
            "weights": [*transitions.values, *weights.values[keep_mask]],
        }
    )


def _build_label_matrix(
    spans_per_text: list,
    tokens: Tokens,
    starts: np.ndarray,
    ends: np.ndarray,
    kinds: Sequence[str],
) -> np.ndarray:
    """Return a one-hot segment-by-kind label matrix. Unlabelled segments have all-zero rows."""
    kind_by_span = {
        (text_id, span["start"], span["end"]): span["kind"]
        for text_id, spans in enumerate(spans_per_text)
        for span in spans or ()
    }
    span_keys = np.stack(
        [tokens.owners[starts], tokens.starts[starts], tokens.ends[ends - 1]], axis=1
    )
    segment_kinds = np.array(
        [kind_by_span.get(tuple(key)) for key in span_keys.tolist()], object
    )
    return (segment_kinds[:, None] == np.array(kinds, object)).astype(float)


def _iter_minibatches(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, tuple]]:
    """Yield shuffled minibatches of sequences as segment indices and segment positions.

    Sequences are split at tokens that no segment covers, since the labels on either side of such
    a token are independent.
    """
    max_prev_end = np.maximum.accumulate(np.append(-1, ends))[:-1]
    sequence_starts = np.flatnonzero(starts > max_prev_end)
    sizes = np.diff(sequence_starts, append=len(starts))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(sequence_starts))
        for start, stop in pairwise(
            [*range(0, len(order), _SEQUENCES_PER_BATCH), len(order)]
        ):
            batch = order[start:stop]
            segment_ids = ranges(sequence_starts[batch], sizes[batch])
            sequence_ids = np.repeat(np.arange(len(batch)), sizes[batch])
            offsets = starts[sequence_starts[batch]][sequence_ids]
            yield segment_ids, (
                sequence_ids,
                starts[segment_ids] - offsets,
                ends[segment_ids] - starts[segment_ids],
            )

"""Detect PII in documents. Each text is scanned within its input partition, without a shuffle."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortqc.llm.pii.crf import SegmentModel
from cohortqc.llm.pii.examples import ENTITY_KINDS, generate_synthetic_examples
from cohortqc.llm.pii.patterns import pattern_spans
from cohortqc.llm.pii.segments import CONTEXT_TOKENS, SegmentFeaturizer, Tokens
from cohortqc.llm.pii.training import fit_segment_model
from cohortqc.llm.spans import Span, scan_spans, with_additions

PIECE_CHARS = 2**20

_SCORING_BATCH_TOKENS = 8192


def standard_model(spark: SparkSession) -> SegmentModel:
    """Train a model on the built-in synthetic examples."""
    return fit_segment_model(generate_synthetic_examples(spark), ENTITY_KINDS)


def with_pii_spans(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Add or replace ``spans`` with all regex matches plus any additional spans the model predicts.

    Each row is scanned independently and in full, so duplicate rows get the same spans and other
    columns have no effect. Null or empty text has no spans. Ties between labellings are resolved in
    favour of the earlier one. Empty input gives an empty result.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def scan(texts: list[str]) -> Iterator[list[Span]]:
        predicted_spans = predict_spans(texts, SegmentModel(**broadcast_params.value))
        return map(with_additions, map(pattern_spans, texts), predicted_spans)

    return docs.withColumn("spans", scan_spans(scan, telltale=r"\S"))


def predict_spans(texts: list[str], model: SegmentModel) -> list[list[Span]]:
    """Return the entity spans of the most probable labelling of each text.

    Entities never cross a line break, so long texts are processed in chunks of whole lines, and
    memory use depends on the longest lines. Each chunk includes its surrounding context tokens, so
    chunking does not affect the result.
    """
    needs_chunking = [len(text) > PIECE_CHARS for text in texts]
    spans = _decode_best_spans(
        ["" if is_long else text for text, is_long in zip(texts, needs_chunking)], model
    )
    for idx in np.flatnonzero(needs_chunking):
        spans[idx] = list(_predict_spans_chunked(texts[idx], model))
    return spans


def _predict_spans_chunked(text: str, model: SegmentModel) -> Iterator[Span]:
    start = 0
    while start < len(text):
        end = text.find("\n", start + PIECE_CHARS) + 1 or len(text)
        context_start, context_end = start, end
        # Every line has at least one token (its line break), so this many lines is enough context.
        for _ in range(CONTEXT_TOKENS):
            context_start = text.rfind("\n", 0, max(context_start - 1, 0)) + 1
            context_end = text.find("\n", context_end) + 1 or len(text)
        for span in _decode_best_spans([text[context_start:context_end]], model)[0]:
            if start <= context_start + span.start < end:
                yield span._replace(
                    start=context_start + span.start, end=context_start + span.end
                )
        start = end


def _decode_best_spans(texts: list[str], model: SegmentModel) -> list[list[Span]]:
    tokens = Tokens.of(texts)
    featurizer = SegmentFeaturizer(tokens)
    entities = []
    for batch_start in range(0, len(tokens.starts), _SCORING_BATCH_TOKENS):
        starts, ends = featurizer.candidates(
            batch_start, batch_start + _SCORING_BATCH_TOKENS, model.outlines
        )
        scores = model.scores(featurizer.features(starts, ends))
        rows, kinds = np.nonzero(model.can_win(scores))
        columns = starts[rows], ends[rows], kinds, scores[rows, kinds]
        entities.extend(zip(*(column.tolist() for column in columns)))
    spans = [[] for _ in texts]
    for start, end, kind, score in (entities[idx] for idx in model.best_path(entities)):
        span = Span(
            model.kinds[kind],
            int(tokens.starts[start]),
            int(tokens.ends[end - 1]),
            score,
        )
        spans[tokens.owners[start]].append(span)
    return spans

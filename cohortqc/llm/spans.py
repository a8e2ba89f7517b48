"""Text spans flagged by a scanner. Offsets are in code points and the end is exclusive."""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    concat_ws,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
)

from cohortqc.llm.words import apply_text_udf

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_SPAN_ARROW_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
}


class Span(NamedTuple):
    """A flagged span. ``score`` is the model's score, or ``None`` for a fixed-pattern match."""

    kind: str
    start: int
    end: int
    score: float | None = None


def scan_spans(
    scanner: Callable[[list[str]], Iterable[list[Span]]], telltale: str
) -> Column:
    """Return the spans that ``scanner`` finds in the ``text`` column.

    ``telltale`` is a prefilter regex. Texts that do not match it are skipped, so it must match
    every text in which the scanner could find a span.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, telltale))
        spans_by_row = dict(
            zip(
                candidate_rows.tolist(),
                scanner(texts.take(candidate_rows).to_pylist()),
                strict=True,
            )
        )
        spans = [spans_by_row.get(row, ()) for row in range(len(texts))]
        return pa.array(spans, pa.list_(pa.struct(_SPAN_ARROW_FIELDS)))

    return apply_text_udf(scan_batch, _SPANS_SCHEMA)


def with_additions(certain: list[Span], proposed: Iterable[Span]) -> list[Span]:
    """Return all ``certain`` spans plus the ``proposed`` spans not contained in one, sorted by start."""
    certain = sorted(certain, key=lambda span: span.start)
    starts = [span.start for span in certain]
    running_max_end = [0, *accumulate((span.end for span in certain), max)]
    added = [
        span
        for span in proposed
        if span.end > running_max_end[bisect_right(starts, span.start)]
    ]
    return sorted(certain + added, key=lambda span: span.start)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans share one placeholder."""

    def redact(text: str | None, spans: list[dict] | None) -> str | None:
        parts, offset = [], 0
        for span in spans or ():
            if span["start"] >= offset:
                parts += text[offset : span["start"]], f"[{span['kind'].upper()}]"
            offset = max(offset, span["end"])
        return "".join([*parts, text[offset:]]) if parts else text

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        redacted = (
            redact(row_text.as_py(), row_spans.as_py())
            for row_text, row_spans in zip(texts, span_lists)
        )
        return pa.array(redacted, pa.string())

    return arrow_udf(redact_batch, "string")(make_valid_utf8(text), spans)


def filter_pattern_spans(spans: Column) -> Column:
    """Keep only the spans matched by fixed patterns, which have no score."""
    return F.filter(spans, lambda span: span.score.isNull())


def count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column, kinds: Sequence[str], kind_first: bool) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start and by index in ``kinds``."""

    def to_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span.kind)
        major, minor = (rank, span.start) if kind_first else (span.start, rank)
        label = concat_ws(":", span.kind, span.start, span.end)
        return struct(major.alias("major"), minor.alias("minor"), label.alias("label"))

    return array_join(sort_array(transform(spans, to_sort_key)).label, ",")

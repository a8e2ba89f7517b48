"""Detect license text in documents. The scan runs within each partition and needs no shuffle."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortqc.llm.licenses.index import SHINGLE_WORDS, MatchConfig, TemplateIndex
from cohortqc.llm.licenses.templates import DEFAULT_TEMPLATES, LicenseTemplate
from cohortqc.llm.words import apply_text_udf, tokenize_normalized

STANDARD_MATCH_CONFIG = MatchConfig()

_LICENSES_SCHEMA = (
    "array<struct<license: string, form: string, containment: double,"
    " first_word: bigint, n_words: bigint>>"
)
_LICENSE_FIELDS = {
    "license": pa.string(),
    "form": pa.string(),
    "containment": pa.float64(),
    "first_word": pa.int64(),
    "n_words": pa.int64(),
}


class _Match(NamedTuple):
    """A template match that sorts best first. ``shortfall`` is missing minus matched shingles."""

    shortfall: int
    template: int
    n_spanned: int
    first: int
    containment: float


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    config: MatchConfig = STANDARD_MATCH_CONFIG,
) -> DataFrame:
    """Add or replace ``licenses`` with the template matches in ``text``, ordered by position.

    Each match has its ``license``, ``form``, exact ``containment``, zero-based ``first_word`` and
    ``n_words``. Case, punctuation and line breaks are ignored. When matches overlap, as they do for
    related licenses, the best one is reported, with ties broken by template order.

    Each row is scanned independently and in full, so duplicate rows get the same result and other
    columns are unconstrained. A null or empty text has no licenses.
    """
    index = TemplateIndex(templates, config)

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        starts, codes = index.shingles(words)
        word_offsets = words.offsets()
        licenses_by_row = [[] for _ in texts]
        matches = _verify_candidates(index, codes, words.offsets(starts), config)
        for match in sorted(
            _suppress_overlapping_matches(matches, len(codes)),
            key=lambda match: match.first,
        ):
            template = templates[match.template]
            row_index = words.owners[starts[match.first]]
            word_span = (
                starts[match.first] - word_offsets[row_index],
                match.n_spanned + SHINGLE_WORDS - 1,
            )
            licenses_by_row[row_index].append(
                (template.license, template.form, match.containment, *word_span)
            )
        return pa.array(licenses_by_row, pa.list_(pa.struct(_LICENSE_FIELDS)))

    return docs.withColumn("licenses", apply_text_udf(scan_batch, _LICENSES_SCHEMA))


def _verify_candidates(
    index: TemplateIndex, codes: np.ndarray, offsets: np.ndarray, config: MatchConfig
) -> Iterator[_Match]:
    for window_start, window_end, template_id in index.candidates(codes, offsets):
        template_codes = index.sets[template_id]
        window_codes = codes[window_start:window_end]
        in_template = (
            template_codes[np.searchsorted(template_codes[:-1], window_codes)]
            == window_codes
        )
        shared_codes = window_codes[in_template].tolist()
        if (n_shared := len(set(shared_codes))) >= config.shingles_needed(
            len(template_codes)
        ):
            start, n_spanned = _find_shortest_covering_span(
                np.flatnonzero(in_template).tolist(), shared_codes, n_shared
            )
            shortfall = len(template_codes) - 2 * n_shared
            yield _Match(
                shortfall,
                template_id,
                n_spanned,
                window_start + start,
                n_shared / len(template_codes),
            )


def _find_shortest_covering_span(
    positions: list[int], codes: list[int], n_distinct: int
) -> tuple[int, int]:
    """Return the start and length of the shortest span that contains every distinct code."""
    last_seen, spans = {}, []
    for position, code in zip(positions, codes):
        last_seen.pop(code, None)
        last_seen[code] = position
        if len(last_seen) == n_distinct:
            start = next(iter(last_seen.values()))
            spans.append((start, position - start + 1))
    return min(spans, key=lambda span: span[1])


def _suppress_overlapping_matches(
    matches: Iterator[_Match], n_shingles: int
) -> Iterator[_Match]:
    """Yield matches best first, skipping any that are at least half covered by those already kept."""
    is_covered = np.zeros(n_shingles, bool)
    for match in sorted(set(matches)):
        span_mask = is_covered[match.first : match.first + match.n_spanned]
        if 2 * np.count_nonzero(span_mask) < len(span_mask):
            span_mask[:] = True
            yield match

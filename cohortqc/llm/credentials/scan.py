"""Detect secrets in documents. The scan runs within each partition and needs no shuffle."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cohortqc.llm.credentials.examples import generate_synthetic_credentials
from cohortqc.llm.credentials.formats import CredentialFormats, fit_formats
from cohortqc.llm.credentials.search import Search
from cohortqc.llm.spans import Span, scan_spans, with_additions

_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = (
    rf"""(?:{_KEYWORD_PATTERN})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
)

# Fixed regexes by kind, each with the minimum length of the secret in its capture group.
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

# A text must match this prefilter for any of the fixed regexes to match.
_PREFILTER_PATTERN = f"(?i:{_KEYWORD_PATTERN})|AKIA|[0-9a-f]{{24}}"


def standard_formats(spark: SparkSession) -> CredentialFormats:
    """Fit credential formats to the built-in synthetic examples."""
    return fit_formats(generate_synthetic_credentials(spark))


def with_secrets(
    docs: DataFrame, formats: CredentialFormats, min_bits: float = 16
) -> DataFrame:
    """Add or replace ``spans`` with all fixed regex matches plus extra matches from ``formats``.

    A candidate is added if it is at least 2 ** ``min_bits`` times more likely under a format than
    under the background model. Among overlapping candidates the highest score wins, with ties
    broken by start position, then by kind name. Each row is scanned independently and in full, so
    duplicate rows get the same spans and other columns are unconstrained. A null or empty text has
    no spans, and empty input gives empty output.
    """
    search = Search.of(formats, min_bits)
    search_broadcast = docs.sparkSession.sparkContext.broadcast(vars(search))

    def scan_batch(texts: list[str]) -> Iterator[list[Span]]:
        candidate_spans = map(Search(**search_broadcast.value).spans, texts)
        return map(with_additions, map(pattern_spans, texts), candidate_spans)

    return docs.withColumn(
        "spans",
        scan_spans(scan_batch, f"{_PREFILTER_PATTERN}|{search.any_run.pattern}"),
    )


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding secrets that are too short.

    An assignment's span starts at its keyword.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]

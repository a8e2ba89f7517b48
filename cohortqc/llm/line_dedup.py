"""Deduplicate repeated line sequences across a corpus using content-defined chunking.

Chunk boundaries depend only on nearby lines, so a passage is chunked the same way wherever it
appears. Only short lines between its edges and its outermost boundaries are missed, and a single
line forms a chunk only if it is paragraph-length. Uses only built-in Spark functions.

The first occurrence of a line is always kept: the earliest one in the lowest ``doc_id`` (nulls
last, with different texts under one id ordered by hash). Rows with the same id and text count as
one document and get the same result. Null and empty texts are unchanged, and long texts are not
truncated. Other columns pass through, regardless of name. Empty input produces empty output.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from cohortqc.functions.arrays import evaluate_once
from cohortqc.llm.corpus import document_key, key_documents
from cohortqc.llm.expressions import indices, let
from cohortqc.operators.joins import join_lookup, attach_measured
from cohortqc.workspace import stored


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A rolling hash over ``window`` lines selects ``cut_percent`` percent of lines as boundaries.
    A chunk runs from one boundary to the next that is at least ``min_lines`` away. Every boundary
    starts a chunk, even inside another chunk; skipping it would make chunks depend on all preceding
    text. Chunks with fewer than ``min_chars`` non-whitespace characters, such as closing braces,
    are never removed.

    A passage of a few long lines may not contain two boundaries, so chunks are also defined by
    size: any ``min_lines`` consecutive lines totalling more than ``full_words`` words, and any
    single line with more than ``paragraph_words`` words.

    Boundaries can be far apart, especially in repetitive text with few distinct hashes. Any
    ``min_lines`` consecutive lines therefore also form a chunk if they fall inside a chunk longer
    than ``max_lines`` lines, or occur more than once in the same text.
    """

    window: int = 2
    cut_percent: int = 75
    min_lines: int = 2
    min_chars: int = 16
    full_words: int = 25
    paragraph_words: int = 50
    max_lines: int = 12


DEFAULT_CHUNKING_CONFIG = ChunkingConfig()


def split_into_chunks(
    docs: DataFrame, config: ChunkingConfig = DEFAULT_CHUNKING_CONFIG
) -> DataFrame:
    """Return removable chunks: document ``key``, 0-based ``first_line``, ``n_lines``, ``body``."""
    chunks = let(split("text", "\n"), lambda lines: _build_chunks(lines, config))
    texts = docs.select(evaluate_once(document_key()).alias("key"), "text")
    has_content = col("body").rlike(rf"^(?:\s*+\S){{{config.min_chars}}}")
    return texts.select("key", inline(chunks)).filter(has_content)


def find_duplicate_chunks(
    docs: DataFrame, config: ChunkingConfig = DEFAULT_CHUNKING_CONFIG
) -> DataFrame:
    """Return the chunks that are byte-for-byte duplicates of an earlier chunk.

    Chunks overlap, so together they are several times the size of the text. Only their positions
    and hashes are materialized and counted; bodies are re-extracted and grouped by content just for
    the candidate duplicates.
    """
    chunks = split_into_chunks(docs, config).withColumn("chunk_hash", xxhash64("body"))
    chunk_index = stored(chunks.drop("body"))
    duplicate_hashes = stored(
        chunk_index.groupBy("chunk_hash").count().filter("count > 1").drop("count")
    )
    candidates = attach_measured(
        chunk_index, duplicate_hashes, ["chunk_hash"], "left_semi"
    )
    candidates = stored(
        _with_chunk_bodies(candidates, docs).withColumn("chunk_hash", xxhash64("body"))
    )
    position = struct("key", "first_line")
    first_occurrences = candidates.groupBy("chunk_hash", "body").agg(
        F.min(position).alias("original")
    )
    joined = join_lookup(candidates, first_occurrences, ["chunk_hash", "body"])
    return joined.filter(position != col("original")).drop("chunk_hash")


def remove_duplicate_lines(
    docs: DataFrame, config: ChunkingConfig = DEFAULT_CHUNKING_CONFIG
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines_removed``, keeping every row.

    An existing ``n_lines_removed`` column is overwritten. A numeric ``n_chars`` column is
    recomputed for texts that change.
    """
    cleaned = remove_chunks(docs, find_duplicate_chunks(docs, config))
    doc = col("doc").withField("n_lines_removed", col("n_lines_removed"))
    return cleaned.select(doc.alias("doc")).select("doc.*")


def deduplicate_lines(
    docs: DataFrame, config: ChunkingConfig = DEFAULT_CHUNKING_CONFIG
) -> DataFrame:
    """Like ``remove_duplicate_lines``, but add no column and drop rows that become blank."""
    has_content = (col("n_lines_removed") == 0) | col("doc.text").rlike(r"\S")
    return (
        remove_chunks(docs, find_duplicate_chunks(docs, config))
        .filter(has_content)
        .select("doc.*")
    )


def remove_chunks(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Remove the lines in ``chunks``, returning a ``doc`` struct and ``n_lines_removed``."""
    line_numbers = sequence("first_line", col("first_line") + col("n_lines") - 1)
    removed_lines = array_distinct(flatten(collect_set(line_numbers)))
    removals = stored(chunks.groupBy("key").agg(removed_lines.alias("removed")))

    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(indices(size(lines)), "removed")
        return array_join(transform(remaining, lambda i: lines[i]), "\n")

    def with_text(text: Column) -> Column:
        doc = col("doc").withField("text", text)
        if "n_chars" in docs.columns and isinstance(
            docs.schema["n_chars"].dataType, NumericType
        ):
            return doc.withField(
                "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
            )
        return doc

    updated_doc = let(let(split("doc.text", "\n"), join_remaining_lines), with_text)
    return attach_measured(key_documents(docs), removals, ["key"], "left").select(
        when(isnull("removed"), col("doc")).otherwise(updated_doc).alias("doc"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_lines_removed"),
    )


def _with_chunk_bodies(chunks: DataFrame, docs: DataFrame) -> DataFrame:
    line_ranges = collect_set(struct("first_line", "n_lines")).alias("extents")
    texts = docs.select(document_key(), "text")
    matched_texts = attach_measured(
        texts, stored(chunks.groupBy("key").agg(line_ranges)), ["key"]
    )
    bodies = let(
        split("text", "\n"), lambda lines: _slice_chunks(lines, col("extents"))
    )
    return matched_texts.select("key", inline(bodies))


def _slice_chunks(lines: Column, line_ranges: Column) -> Column:
    def with_body(line_range: Column) -> Column:
        chunk_lines = F.slice(lines, line_range.first_line + 1, line_range.n_lines)
        return line_range.withField("body", array_join(chunk_lines, "\n"))

    return transform(line_ranges, with_body)


def _build_chunks(lines: Column, config: ChunkingConfig) -> Column:
    def deduplicate_sorted(ranges: Column) -> Column:
        return F.filter(
            ranges, lambda line_range, i: ~line_range.eqNullSafe(get(ranges, i - 1))
        )

    # Deduplicate by sorting, because ``array_union`` compares every pair of structs.
    line_ranges = concat(
        _line_ranges_by_hash(lines, config), _line_ranges_by_size(lines, config)
    )
    return _slice_chunks(lines, let(sort_array(line_ranges), deduplicate_sorted))


def _line_range(first_line: Column, n_lines: Column | int) -> Column:
    return struct(first_line.alias("first_line"), lit(n_lines).alias("n_lines"))


def _line_ranges_by_hash(lines: Column, config: ChunkingConfig) -> Column:
    def build_range(boundaries: Column, start: Column, i: Column) -> Column:
        next_boundaries = F.slice(boundaries, i + 2, config.min_lines)
        ends = F.filter(
            next_boundaries, lambda boundary: boundary >= start + config.min_lines
        )
        return _line_range(start, coalesce(get(ends, 0), size(lines)) - start)

    def with_windows(line_range: Column) -> Column:
        n_windows = when(
            line_range.n_lines > config.max_lines,
            line_range.n_lines - config.min_lines + 1,
        )
        windows = transform(
            indices(n_windows),
            lambda i: _line_range(line_range.first_line + i, config.min_lines),
        )
        return concat(array(line_range), windows)

    def build_ranges(line_hashes: Column) -> Column:
        rolling_hashes = _rolling_hashes(line_hashes, config.window)
        start_lines = let(
            rolling_hashes, lambda hashes: _chunk_start_lines(hashes, config)
        )
        ranges = let(
            start_lines,
            lambda starts: transform(
                starts, lambda start, i: build_range(starts, start, i)
            ),
        )
        ranges = F.filter(
            ranges, lambda line_range: line_range.n_lines >= config.min_lines
        )
        repeated_windows = _find_repeated_windows(line_hashes, config.min_lines)
        return concat(flatten(transform(ranges, with_windows)), repeated_windows)

    return let(transform(lines, lambda line: xxhash64(line)), build_ranges)


def _find_repeated_windows(line_hashes: Column, n_lines: int) -> Column:
    def hash_window(start: Column) -> Column:
        digest = xxhash64(*(line_hashes[start + offset] for offset in range(n_lines)))
        return struct(digest.alias("digest"), start.alias("first_line"))

    def find_duplicates(sorted_windows: Column) -> Column:
        def has_duplicate(current: Column, i: Column) -> Column:
            return current.digest.isin(
                get(sorted_windows, i - 1).digest, get(sorted_windows, i + 1).digest
            )

        return transform(
            F.filter(sorted_windows, has_duplicate),
            lambda w: _line_range(w.first_line, n_lines),
        )

    windows = transform(indices(size(line_hashes) - n_lines + 1), hash_window)
    return let(sort_array(windows), find_duplicates)


def _line_ranges_by_size(lines: Column, config: ChunkingConfig) -> Column:
    def find_long_windows(
        word_counts: Column, n_lines: int, word_threshold: int
    ) -> Column:
        def exceeds_threshold(start: Column) -> Column:
            return (
                sum(word_counts[start + offset] for offset in range(n_lines))
                > word_threshold
            )

        starts = F.filter(indices(size(word_counts) - n_lines + 1), exceeds_threshold)
        return transform(starts, lambda start: _line_range(start, n_lines))

    def build_ranges(word_counts: Column) -> Column:
        paragraphs = find_long_windows(word_counts, 1, config.paragraph_words)
        return concat(
            paragraphs,
            find_long_windows(word_counts, config.min_lines, config.full_words),
        )

    # Blank lines get a null count; otherwise a blank line and one adjacent line could form a chunk.
    word_counts = transform(lines, lambda line: regexp_count(line, lit(r"\S+")))
    return let(
        transform(word_counts, lambda n_words: when(n_words > 0, n_words)), build_ranges
    )


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (buzhash) of the ``window`` lines ending at each line."""

    def rotate_lagged_hash(i: Column, lag: int) -> Column:
        value = coalesce(get(line_hashes, i - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(line_hash: Column, i: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(i, lag)),
            range(1, window),
            line_hash,
        )

    return transform(line_hashes, hash_window)


def _chunk_start_lines(rolling_hashes: Column, config: ChunkingConfig) -> Column:
    """Return line 0 and every boundary line with at least ``min_lines`` lines remaining."""

    def is_chunk_start(i: Column) -> Column:
        is_boundary = pmod(rolling_hashes[i], lit(100)) < config.cut_percent
        return (i == 0) | is_boundary & (i <= size(rolling_hashes) - config.min_lines)

    return F.filter(indices(size(rolling_hashes)), is_chunk_start)

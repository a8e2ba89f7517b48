"""Find benchmark items in documents, even if their sentences were reordered or edited.

Documents and items are joined on *seeds*, token n-grams of the minimum tile length. Pairs whose
seeds could cover enough of the item are then verified with greedy string tiling. Pruning causes no
false negatives, because every step before tiling uses an upper bound on coverage.

Tokens are words, ignoring case and punctuation, and texts are never truncated. Null and empty texts
match nothing, and empty input gives empty output. Items shorter than the minimum tile length would
match by chance throughout a corpus, so they are skipped with a warning and listed by
``find_unchecked_items``. Rows are deduplicated on id and text, a null id is treated like any other
id, and only the id and ``text`` columns are read.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
)

from cohortqc.functions.arrays import evaluate_once
from cohortqc.llm.corpus import document_key, join_texts, exclude_documents
from cohortqc.llm.expressions import covered_length, total
from cohortqc.llm.sieve import BloomFilter
from cohortqc.llm.stock_phrases import select_join_seeds, with_item_classes
from cohortqc.llm.tiling import Tile, GreedyStringTiler
from cohortqc.llm.words import apply_text_udf, tokenize_normalized, iter_text_slices
from cohortqc.operators.joins import join_lookup, attach_measured
from cohortqc.operators.tasks import spread
from cohortqc.workspace import stored

ITEMS_PER_ROW = 256

_TILES_TYPE = pa.list_(
    pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
)


@dataclass(frozen=True)
class LeakRule:
    """An item has leaked if tiles of at least ``min_match`` tokens cover ``percent`` of it.

    To avoid false positives from coincidental phrases, the tiles must also cover at least
    ``min_tokens`` tokens, or the whole item if it is shorter.
    """

    min_match: int = 4
    percent: int = 50
    min_tokens: int = 10

    def tokens_needed(self, n_tokens: Column) -> Column:
        percent_threshold = ceil(n_tokens.cast("long") * self.percent / 100)
        return greatest(percent_threshold, least(n_tokens, lit(self.min_tokens)))


STANDARD_RULE = LeakRule()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = STANDARD_RULE
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with its ``coverage`` and ``tiles``.

    Each tile has its zero-based token offsets in the item and in the text, and its length.
    If a common phrase alone flags many items, ``find_leak_classes`` returns far fewer rows.
    """
    items = _build_search_items(benchmark, rule)
    pairs = _find_candidate_pairs(docs, items, rule)
    leaks = stored(_detect_leaks(docs, items, pairs, rule))
    class_leaks = leaks.filter(isnotnull("phrase_class")).drop("item_id")
    member_leaks = join_lookup(class_leaks, _get_class_members(items), ["phrase_class"])
    columns = ("key.doc_id", "item_id", "coverage", "tiles")
    class_only_leaks = join_lookup(
        member_leaks, pairs, ["key", "item"], "left_anti"
    ).select(*columns)
    return leaks.filter(isnull("phrase_class")).select(*columns).union(class_only_leaks)


def find_leak_classes(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = STANDARD_RULE
) -> DataFrame:
    """Like ``find_leaks``, but group items flagged by the same common phrases into one row per document.

    That row has the ``phrase_class``, the minimum ``item_id`` and the item count, ``n_items``;
    ``build_phrase_classes`` lists the members. An item that matches the document beyond those
    phrases also gets its own row.
    """
    items = _build_search_items(benchmark, rule)
    leaks = _detect_leaks(docs, items, _find_candidate_pairs(docs, items, rule), rule)
    return leaks.select(
        "key.doc_id", "item_id", "coverage", "tiles", "phrase_class", "n_items"
    )


def build_phrase_classes(
    benchmark: DataFrame, rule: LeakRule = STANDARD_RULE
) -> DataFrame:
    """Return one row per ``phrase_class`` and member ``item_id``."""
    return _get_class_members(_build_search_items(benchmark, rule)).drop("item")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = STANDARD_RULE
) -> DataFrame:
    """Drop documents that contain a leaked item, leaving the remaining rows unchanged."""
    items = _build_search_items(benchmark, rule)
    leaks = _detect_leaks(docs, items, _find_candidate_pairs(docs, items, rule), rule)
    return exclude_documents(docs, stored(leaks.select("key").distinct()))


def find_unchecked_items(
    benchmark: DataFrame, rule: LeakRule = STANDARD_RULE
) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items that have tokens, but fewer than ``min_match``."""
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("tokens", _token_hashes())
    )
    return items.filter(_is_too_short(rule)).drop("tokens")


def _is_too_short(rule: LeakRule) -> Column:
    return size("tokens").between(1, rule.min_match - 1)


def _build_search_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Build the search targets: the benchmark items and their phrase classes."""
    items = stored(
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            _token_hashes().alias("tokens"),
            _seed_hashes(rule).alias("seeds"),
        )
        .withColumn("item", monotonically_increasing_id())
    )
    if n_short := items.filter(_is_too_short(rule)).count():
        warnings.warn(
            f"{n_short} benchmark item(s) are too short to be looked for", stacklevel=3
        )
    n_needed = rule.tokens_needed(size("tokens"))
    return with_item_classes(items.withColumn("n_needed", n_needed), rule.min_match)


def _get_class_members(items: DataFrame) -> DataFrame:
    is_member = isnotnull("phrase_class") & ~col("is_class")
    return items.filter(is_member).select("phrase_class", "item_id", "item")


def _detect_leaks(
    docs: DataFrame, items: DataFrame, pairs: DataFrame, rule: LeakRule
) -> DataFrame:
    n_tokens = size("item.tokens")
    n_covered = total(col("tiles.length"))
    return (
        _compute_tiles(docs, items, pairs, rule)
        .filter(n_covered >= rule.tokens_needed(n_tokens))
        .select("key", "item.*", (n_covered / n_tokens).alias("coverage"), "tiles")
        .drop("tokens")
    )


def _token_hashes() -> Column:
    def hash_tokens(texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        return pa.ListArray.from_arrays(words.offsets(), words.hashes().view(np.int64))

    return apply_text_udf(hash_tokens, "array<bigint>")


def _seed_hashes(rule: LeakRule, bloom_filter: BloomFilter | None = None) -> Column:
    """Return the seed hashes of ``text`` in order, keeping only ``bloom_filter`` hits if given."""

    def hash_seeds(texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        starts, hashes = words.shingles(rule.min_match)
        selection = bloom_filter.passes(hashes) if bloom_filter else slice(None)
        seeds = hashes[selection].view(np.int64)
        return pa.ListArray.from_arrays(words.offsets(starts[selection]), seeds)

    return apply_text_udf(hash_seeds, "array<bigint>")


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return the document ``key`` and ``item`` pairs whose shared seeds cover enough of the item."""
    item_seeds = stored(select_join_seeds(items))
    filtered_seeds = _seed_hashes(rule, BloomFilter(item_seeds, "seed"))
    doc_seeds = (
        docs.select("doc_id", "text", filtered_seeds.alias("seeds"))
        .select(evaluate_once(document_key()).alias("key"), "seeds")
        .select("key", explode(array_distinct("seeds")).alias("seed"))
    )
    return stored(
        attach_measured(doc_seeds, item_seeds, ["seed"])
        .groupBy("key", "item", "must_cover")
        .agg(covered_length(collect_set("place"), rule.min_match).alias("n_covered"))
        .filter("n_covered >= must_cover")
        .select("key", "item")
    )


def _compute_tiles(
    docs: DataFrame, items: DataFrame, pairs: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return ``key``, ``item`` and ``tiles`` for each pair. Each text is shuffled once per item batch."""
    batch_id = floor(
        row_number().over(Window.partitionBy("key").orderBy("item")) / ITEMS_PER_ROW
    )
    phrase_class = when(col("is_class"), col("phrase_class")).alias("phrase_class")
    item_struct = struct("item_id", phrase_class, "n_items", "tokens").alias(
        "described"
    )
    item_batches = (
        join_lookup(pairs, items.select("item", item_struct), ["item"])
        .withColumn("pack", batch_id)
        .groupBy("key", "pack")
        .agg(collect_list("described").alias("item"))
    )
    texts = join_texts(docs, stored(pairs.select("key").distinct()))
    batches_with_text = spread(
        join_lookup(item_batches, texts, ["key"]), ["key", "pack"]
    )

    # Tokenize inside this UDF, since a second UDF would need a second Python worker per task.
    @arrow_udf(
        "array<array<struct<item_start: bigint, text_start: bigint, length: bigint>>>"
    )
    def tiles_udf(item_tokens: pa.Array, text: pa.Array) -> pa.Array:
        return pa.array(
            _tile_item_batches(item_tokens, text, rule.min_match), _TILES_TYPE
        )

    batches_with_text = batches_with_text.withColumn(
        "tiles", tiles_udf("item.tokens", make_valid_utf8("text"))
    )
    return batches_with_text.select("key", inline(arrays_zip("item", "tiles")))


def _tile_item_batches(
    item_batches: pa.Array, texts: pa.Array, min_match: int
) -> Iterator[list[list[Tile]]]:
    for chunk in iter_text_slices(texts):
        words = tokenize_normalized(texts[chunk])
        for batch, tokens in zip(
            item_batches[chunk], np.split(words.hashes(), words.offsets()[1:-1])
        ):
            tiler = GreedyStringTiler(tokens.view(np.int64), min_match)
            yield [tiler.tiles(item.values.to_numpy()) for item in batch]

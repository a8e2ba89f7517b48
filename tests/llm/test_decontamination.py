import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortqc.llm import decontamination
from cohortqc.llm.corpus import read_corpus_table
from cohortqc.llm.decontamination import (
    drop_contaminated,
    find_leak_classes,
    find_leaks,
    build_phrase_classes,
    find_unchecked_items,
)
from cohortqc.llm.hashing import combine_hashes
from cohortqc.llm.queries import benchmark_leaks
from cohortqc.llm.tiling import GreedyStringTiler
from tests.comparison import assert_rows_equal
from tests.llm.corpora import collect_by_doc_id, documents, make_prose, table, words

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        best_length, starts = 0, None
        for i, j in np.ndindex(len(item), len(text)):
            pairs = enumerate(zip([*item[i:], None], [*text[j:], None]))
            length = next(
                k for k, (left, right) in pairs if left is None or left != right
            )
            best_length, starts = (
                (length, (i, j)) if length > best_length else (best_length, starts)
            )
        if best_length < min_match:
            return tiles
        tiles.append((*starts, best_length))
        for tokens, start in zip((item, text), starts):
            tokens[start : start + best_length] = [None] * best_length


@settings(max_examples=500, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_tiling_matches_naive_greedy_reference(item, text, min_match):
    item_tokens, text_tokens = (
        combine_hashes(np.array(tokens, int)) for tokens in (item, text)
    )
    assert GreedyStringTiler(text_tokens, min_match).tiles(
        item_tokens
    ) == reference_tiles(item, text, min_match)


def test_seed_join_finds_all_leaks_despite_frequent_phrases(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(decontamination, "ITEMS_PER_ROW", 2)
    rng = Random(1)
    phrases = [words(5, seed) for seed in range(14)]
    weights = [9, 9, 5, *[1] * 11]
    items, texts = (
        [
            sum(rng.choices(phrases, weights, k=rng.randint(1, max_phrases)), [])
            for _ in range(count)
        ]
        for max_phrases, count in ((5, 24), (6, 20))
    )
    expected = []
    for doc_id, item_id in np.ndindex(len(texts), len(items)):
        n_tokens = len(items[item_id])
        n_covered = sum(
            tile[2] for tile in reference_tiles(items[item_id], texts[doc_id], 4)
        )
        if 2 * n_covered >= n_tokens and n_covered >= min(n_tokens, 10):
            expected.append((doc_id, item_id, n_covered / n_tokens))
    leaks = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    assert 20 < len(expected) < 300
    assert_rows_equal(leaks.drop("tiles"), expected)


def test_shared_question_stem_yields_one_row_per_document_not_per_pair(spark):
    stem = " ".join(words(11, 0))
    items = [(i, f"{stem} item{i} {make_prose(6, i + 1)}") for i in range(1000)]
    benchmark = table(
        spark, [*items, (1000, f"{stem} {make_prose(30, 5000)}")], ITEMS_SCHEMA
    )
    texts = [(i, f"{make_prose(9, 2000 + i)} {stem} text{i}") for i in range(1000)]
    docs = documents(spark, [*texts, (1000, items[7][1]), (1001, make_prose(30, 6000))])
    members = build_phrase_classes(benchmark).collect()
    (phrase_class,) = {row.phrase_class for row in members}
    assert sorted(row.item_id for row in members) == list(range(1000))
    expected = [
        *((i, 0, 11 / 18, phrase_class, 1000) for i in range(1001)),
        (1000, 7, 1.0, None, 1),
    ]
    assert_rows_equal(find_leak_classes(docs, benchmark).drop("tiles"), expected)
    assert_rows_equal(drop_contaminated(docs, benchmark).select("doc_id"), [(1001,)])
    item_leaks = find_leaks(docs.filter("doc_id = 1000"), benchmark).select(
        "item_id", "coverage"
    )
    assert_rows_equal(
        item_leaks, [(i, 1.0 if i == 7 else 11 / 18) for i in range(1000)]
    )


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    first, second, third, fourth = sentences = [
        make_prose(10, seed) for seed in range(4)
    ]
    item = " ".join(sentences)
    contaminated_rows = [
        (1, f"{fourth} {make_prose(3, 9)} {second}\n{first} {third}"),
        (2, item.upper().replace(" ", " -- ")),
        (3, f"{make_prose(200_000, 8)} {item}"),
        (4, f"{third} {first}"),
        (4, f"{third} {first}"),
        (None, item),
    ]
    clean_rows = [
        (4, make_prose(30, 7)),
        (5, f"{first} {first} {first}"),
        (6, None),
        (7, ""),
        (8, "a b c"),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    benchmark = table(
        spark, [(1, item), (1, item), (2, None), (None, ""), (3, "a b c")], ITEMS_SCHEMA
    )
    with pytest.warns(UserWarning, match="1 benchmark item"):
        leaks = find_leaks(docs, benchmark).collect()
        clean_df = drop_contaminated(docs, benchmark)
    assert_rows_equal(find_unchecked_items(benchmark), [(3, "a b c")])
    assert len(leaks) == 5
    assert {row.doc_id: row.coverage for row in leaks} == {
        1: 1,
        2: 1,
        3: 1,
        4: 0.5,
        None: 1,
    }
    reordered_tiles = next(row.tiles for row in leaks if row.doc_id == 1)
    assert reordered_tiles == [(0, 23, 10), (10, 13, 10), (20, 33, 10), (30, 0, 10)]
    assert_rows_equal(clean_df, documents(spark, clean_rows))


def test_finds_every_item_in_document_containing_entire_benchmark(spark):
    items = [make_prose(60, seed) for seed in range(3000)]
    docs = documents(spark, [(1, " ".join(items))])
    leaks = find_leaks(docs, table(spark, enumerate(items), ITEMS_SCHEMA))[
        "item_id", "tiles"
    ].collect()
    assert dict(leaks) == {item_id: [(0, 60 * item_id, 60)] for item_id in range(3000)}


def test_handles_empty_tables(spark):
    rows = [(1, make_prose(20, 1))]
    docs = documents(spark, rows)
    benchmark = table(spark, rows, ITEMS_SCHEMA)
    assert find_leaks(documents(spark, []), benchmark).isEmpty()
    assert_rows_equal(drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA)), docs)


def test_corpus_leaks_match_normalized_substring_search(spark, study_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    texts = collect_by_doc_id(read_corpus_table(spark, study_dir, "documents"), "text")
    texts = {doc_id: normalize(text) for doc_id, text in texts.items()}
    benchmark = read_corpus_table(spark, study_dir, "benchmark").collect()
    items = [(item_id, normalize(item)) for item_id, item in benchmark]
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id, item in items
        if item in texts[doc_id]
    ]
    assert expected
    assert_rows_equal(
        benchmark_leaks(spark, study_dir).select("doc_id", "item_id"), expected
    )

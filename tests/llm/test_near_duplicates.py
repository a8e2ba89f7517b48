import math
import re
from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql.functions import col

from cohortqc.equivalent_sql import load_equivalent_sql
from cohortqc.llm.neardup import blocks, classes, components
from cohortqc.llm.neardup.classes import drop_near_duplicates, cluster_near_duplicates
from cohortqc.llm.neardup.similarity import (
    SequentialTest,
    SimilarityConfig,
    posterior_above,
)
from cohortqc.llm.queries import near_duplicates
from tests.comparison import assert_rows_equal
from tests.llm.corpora import run_corpus_sql, documents, make_prose, words


def shingles(text: str) -> set[tuple]:
    tokens = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def brute_force_near_duplicates(texts: list[str]) -> list[tuple]:
    shingle_sets = [shingles(text) for text in texts]
    component_ids = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted(component_ids[[i, j]])
            component_ids[component_ids == high] = low
    return [
        (i, len(shingle_set), component_ids[i], component_ids[i] == i)
        for i, shingle_set in enumerate(shingle_sets)
    ]


def apply_random_edits(original: list[str], n_edits: int, rng: Random) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"w{rng.random()}"
    return edited


def test_corpus_matches_all_pairs_sql(spark, study_dir):
    expected = run_corpus_sql(load_equivalent_sql("near_duplicates"), study_dir)
    assert_rows_equal(near_duplicates(spark, study_dir), expected)


def test_oversized_blocks_match_brute_force(spark, many_partitions, monkeypatch):
    """Use a tiny block size so that most edges can only be found by the tiled comparison."""
    monkeypatch.setattr(blocks, "BLOCK_TEXTS", 2)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    rng = Random(2)
    base = words(120, 1)
    chain_words = words(900, 2)
    passage_words = words(160, 3)
    variants = [apply_random_edits(base, rng.randint(1, 7), rng) for _ in range(120)]
    variants += [
        apply_random_edits(variant, 1, rng)[: rng.randint(100, 120)]
        for variant in variants[:40]
    ]
    chain = [chain_words[start : start + 74] for start in range(0, 800, 10)]
    composites = [
        words(50, 4)
        + [
            word
            for i in rng.sample(range(8), 3)
            for word in passage_words[20 * i :][:20]
        ]
        for _ in range(60)
    ]
    texts = [" ".join(doc_words) for doc_words in variants + chain + composites]
    rng.shuffle(texts)
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, enumerate(texts))),
        brute_force_near_duplicates(texts),
    )


def test_templated_pages_variants_and_near_misses_need_no_tiles(spark, monkeypatch):
    tile_counts = []

    def spy_remaining_tiles(*args):
        tiles = blocks.remaining_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(classes, "remaining_tiles", spy_remaining_tiles)
    rng = Random(3)
    pages = [words(80, 1) + words(25, 100 + i) for i in range(1500)]
    page_duplicates = [page + ["again"] for page in pages[:300]]
    variants = [apply_random_edits(words(200, 2), 1, rng) for _ in range(1500)]
    near_misses = [words(200, 2)[:165] + words(35, 5000 + i) for i in range(500)]
    texts = map(" ".join, pages + page_duplicates + variants + near_misses)
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)))
    expected = [*range(1500), *range(300), *[1800] * 1500, *range(3300, 3800)]
    assert_rows_equal(clusters.select("doc_id", "component_id"), enumerate(expected))
    assert tile_counts == [0]


def test_edge_case_rows_and_threshold_boundary(spark):
    boundary_words = words(74, 1)
    long_words = words(200_000, 2)
    rows = [
        (1, " ".join(boundary_words[:64]), 60, 1),
        (2, " ".join(boundary_words[:49]), 45, 1),
        (3, " ".join(boundary_words[10:]), 60, 3),
        (4, None, 0, 4),
        (5, "", 0, 5),
        (6, " \n", 0, 6),
        (7, "Few  WORDS", 1, 7),
        (7, "Few  WORDS", 1, 7),
        (8, "few\twords", 1, 7),
        (None, "few words", 1, 7),
        (None, "nobody's", 1, None),
        (9, "É", 1, 9),
        (10, "é", 1, 10),
        (10, make_prose(30, 3), 26, 10),
        (11, " ".join(long_words), 199_996, 11),
        (12, " ".join(long_words[40_000:]), 159_996, 11),
    ]
    docs = documents(spark, [row[:2] for row in rows])
    expected = [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, _, n_shingles, component_id in rows
    ]
    assert_rows_equal(cluster_near_duplicates(docs), expected)
    is_kept = col("doc_id").isin(1, 3, 4, 5, 6, 7, 9, 10, 11) | (
        col("text") == "nobody's"
    )
    assert_rows_equal(drop_near_duplicates(docs), docs.filter(is_kept).distinct())


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_posterior_matches_numerical_integration():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (10, 20, 24, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        expected = density[grid >= 0.75].sum() / density.sum()
        assert math.isclose(posterior_above(0.75, 32)[matches], expected, rel_tol=1e-6)


def test_sequential_test_respects_miss_probability_and_prunes_dissimilar_pairs():
    sequential_test = SequentialTest(SimilarityConfig(miss_probability=0.02))
    rng = np.random.default_rng(0)
    pairs = np.stack([np.arange(1, 20_001), np.zeros(20_000, int)], axis=1)

    def compute_pass_rate(similarity: float) -> float:
        signatures = (rng.random((20_001, 128)) > similarity).astype(np.uint32)
        signatures[0] = 0
        return len(sequential_test.survivors(signatures, pairs)) / len(pairs)

    assert 0.98 <= compute_pass_rate(0.75) < 1
    assert compute_pass_rate(0.45) < 0.001

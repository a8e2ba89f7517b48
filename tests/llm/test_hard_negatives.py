import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cohortqc.llm.negatives import strassen
from cohortqc.llm.negatives.heaps import Heaps
from cohortqc.llm.negatives.mining import (
    DEFAULT_MINING_CONFIG,
    MiningConfig,
    mine_hard_negatives,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, get_physical_plan, table

SCHEMA = "vec_id bigint, label int, embedding array<double>"


def reference_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    vectors = {vec_id: rest for vec_id, *rest in sorted(valid_rows, reverse=True)}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_stride == 0):
        label, anchor_vector = vectors[anchor]
        scores = {
            other: sum(map(int.__mul__, anchor_vector, vectors[other][1]))
            for other in vectors
        }
        ranked = sorted(
            set(vectors) - {anchor}, key=lambda other: (-scores[other], other)
        )
        positives = [other for other in ranked if vectors[other][0] == label]
        negatives = [other for other in ranked if vectors[other][0] != label]
        for positive in positives[:5]:
            pos_score = scores[positive]
            in_window = [
                other
                for other in negatives
                if 50 * pos_score <= 100 * scores[other] <= 95 * pos_score
            ]
            for rank, negative in enumerate(in_window[:3], 1):
                triplets.append(
                    (anchor, positive, rank, negative, pos_score, scores[negative])
                )
    return triplets


@settings(deadline=None, max_examples=50)
@given(
    st.tuples(*[st.integers(0, 21)] * 3), st.integers(2, 5), st.sampled_from([9, 2**62])
)
def test_strassen_matches_numpy_for_any_shape_even_on_overflow(shape, leaf_size, bound):
    rng, (m, n, dim) = np.random.default_rng(sum(shape)), shape
    left, right = (rng.integers(-bound, bound, (size, dim)) for size in (m, n))
    assert np.array_equal(
        strassen.inner_products(left, right, leaf_size), left @ right.T
    )


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    depths, original_product = [], strassen._product

    def product_spy(a, b, depth):
        depths.append(depth)
        return original_product(a, b, depth)

    monkeypatch.setattr(strassen, "_product", product_spy)
    strassen.inner_products(np.ones((127, 64), np.int64), np.ones((1001, 64), np.int64))
    assert [depths.count(depth) for depth in (2, 1, 0)] == [1, 7, 49]


@given(st.lists(st.integers(-3, 3), min_size=2, max_size=30), st.randoms())
def test_merging_partial_heaps_yields_global_top_k(scores, rng):
    ids = rng.sample(range(len(scores)), len(scores))
    split = rng.randrange(1, len(ids))
    heap_indices = np.array([0])
    left, right = Heaps(1, 4), Heaps(1, 4)
    for heaps, part in ((left, np.sort(ids[:split])), (right, np.sort(ids[split:]))):
        heaps.offer(
            heap_indices,
            np.array([scores])[:, part],
            part,
            np.ones((1, len(part)), bool),
        )
    left.merge(heap_indices, right)
    top_k = sorted(ids, key=lambda i: (-scores[i], i))[:4]
    assert left.ids[0, : len(top_k)].tolist() == top_k


@given(st.integers(-(2**63) + 200, 2**63 - 1) | st.integers(-300, 300))
def test_window_bounds_are_exact_for_any_score(score):
    low, high = DEFAULT_MINING_CONFIG.window(np.array([score]))
    assert (low[0], high[0]) == (-(-50 * score // 100), 95 * score // 100)


@pytest.mark.parametrize(
    "mining", [DEFAULT_MINING_CONFIG, MiningConfig(block_values=1200, tile=(7, 11))]
)
def test_triplets_match_brute_force_regardless_of_block_size(spark, mining):
    rng = Random(5)

    def random_vector(dim: int = 40) -> list[float]:
        return [rng.choice([-0.004, 0.001, 0.005, 0.009]) for _ in range(dim)]

    shared = random_vector()
    rows = [
        (
            vec_id,
            rng.choice([0, 0, 1, 2, -3]),
            shared if vec_id % 3 == 0 else random_vector(),
        )
        for vec_id in range(-20, 300)
    ]
    edge_cases = [
        None,
        [],
        random_vector(3),
        random_vector(50),
        [0.0] * 40,
        [-1.0] * 40,
    ]
    edge_cases += [
        [*random_vector(39), invalid]
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [(400 + 5 * i, 1, vector) for i, vector in enumerate(edge_cases)]
    rows += [
        (None, 1, shared),
        (500, None, shared),
        (505, 9, shared),
        (5, -7, shared),
        *rows[:30],
    ]
    conflicting_cols = (
        *CONFLICTING_COLUMN_NAMES,
        "vector",
        "is_anchor",
        "id",
        "score",
        "rank",
        "anchor_block",
    )
    embeddings = table(spark, rows, SCHEMA).repartition(3)
    embeddings = embeddings.select(
        "*", *(lit(name).alias(name) for name in conflicting_cols)
    )
    result = mine_hard_negatives(embeddings, col("vec_id") % 5 == 0, mining)
    expected = reference_triplets(rows, 5)
    assert len(expected) > 700
    assert_rows_equal(result, expected)
    assert "Partial" in get_physical_plan(
        result
    ) and "Broadcast" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 0, [1.0]), (2, 1, [1.0])],
        [(0, 0, [1.0]), (1, 0, [1.0])],
        [(0, 0, []), (1, 1, [])],
    ],
    ids=["no rows", "no anchor", "one label", "no positive"],
)
def test_returns_no_rows_when_no_triplets_exist(spark, rows):
    assert (
        mine_hard_negatives(table(spark, rows, SCHEMA), col("vec_id") == 0).collect()
        == []
    )


def test_rejects_embeddings_whose_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(table(spark, [(0, 0, [1e30])], SCHEMA), lit(True))

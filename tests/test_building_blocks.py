"""Check that the skew-handling operators match their naive, single-task equivalents."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from cohortqc.operators.distribution import (
    value_distribution,
    mean,
    quantile,
    standard_deviation,
)
from cohortqc.operators.graphs import find_component_roots, find_greedy_excluded_nodes
from cohortqc.operators.joins import join_lookup, attach_measured
from cohortqc.operators.pairs import generate_pairs_by_key
from cohortqc.operators.running import (
    value_bucket,
    with_row_number,
    with_running_aggregates,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal


def test_running_aggregates_match_window_functions(spark):
    rng = random.Random(1)
    keys = ["a", "a", "b", None]
    rows = [(rng.choice(keys), n, rng.choice([None, 1, n])) for n in range(300)]
    df = make_df(spark, rows, "key string, no bigint, value bigint")
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["no"],
        shiftright("no", 3),
        before={"sum": (F.sum, "value"), "max": (F.max, "value")},
        overall={"total": (F.sum, "value")},
    )
    sum_value = F.sum("value")
    max_value = F.max("value")
    expected_df = df.select(
        "*",
        sum_value.over(preceding_window),
        max_value.over(preceding_window),
        sum_value.over(key_window),
    )
    assert_rows_equal(result_df, expected_df)


def test_row_numbers_follow_code_point_order_across_partitions(spark, many_partitions):
    names = [f"Cohort_{n}" for n in range(200)] + ["", "é", "𝔘", "\uffff"]
    numbered_df = with_row_number(
        make_df(spark, zip(names), "name string"), "no", [], ["name"]
    )
    assert_rows_equal(
        numbered_df, [(name, row_no) for row_no, name in enumerate(sorted(names), 1)]
    )


def test_value_buckets_preserve_order_across_double_range(spark):
    magnitudes = [5e-324, 1e-300, 0.5, 1.0, 1.5, 1e9, 1.7e308]
    values_df = make_df(
        spark,
        zip([*magnitudes, 0.0, *(-magnitude for magnitude in magnitudes)]),
        "value double",
    )
    buckets = [
        row[0]
        for row in values_df.orderBy("value").select(value_bucket("value")).collect()
    ]
    assert buckets == sorted(set(buckets))


def test_quantiles_and_moments_are_exact(spark):
    rng = np.random.default_rng(2)
    groups = {
        "wide": rng.standard_cauchy(500),
        "tied": rng.integers(-2, 3, 101).astype(float),
        "far from zero": 1e9 + rng.integers(0, 9, 50),
        "constant": np.full(7, 0.1),
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    distribution_df = value_distribution(
        make_df(spark, rows, "key string, value double"), ["key"]
    )
    result_df = distribution_df.groupBy("key").agg(
        mean(), standard_deviation(), *map(quantile, probabilities)
    )
    expected = [
        (k, v.mean(), v.std(ddof=1), *np.quantile(v, probabilities))
        for k, v in groups.items()
    ]
    assert_rows_equal(result_df, expected)


def test_lookup_join_is_null_safe(spark):
    df = make_df(spark, zip([None, "", "a"]), "key string")
    lookup_df = make_df(spark, [(None, 1), ("a", 2)], "key string, value int")
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key"], "left"), [(None, 1), ("", None), ("a", 2)]
    )


@pytest.mark.parametrize("limit_bytes", [0, 10**6])
def test_lookup_join_result_is_independent_of_broadcast_threshold(spark, limit_bytes):
    df = make_df(spark, zip("aab"), "key string")
    lookup_df = make_df(spark, [("a", 1), ("c", 2)], "key string, value int")
    assert_rows_equal(
        attach_measured(df, lookup_df, ["key"], limit_bytes=limit_bytes), [("a", 1)] * 2
    )


def test_tiling_generates_each_pair_exactly_once(spark):
    groups = {"large": range(40), "pair": range(40, 42), "single": range(42, 43)}
    rows = [(key, member) for key, members in groups.items() for member in members]
    pairs_df = generate_pairs_by_key(
        make_df(spark, rows, "key string, member int"), ["key"], tile_size=6
    )
    assert_rows_equal(
        pairs_df,
        [pair for members in groups.values() for pair in combinations(members, 2)],
    )


@pytest.fixture(scope="module")
def edges():
    """Return the edges of an ordered path, a shuffled path, a star and a random graph."""
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(200, 300), 100)
    pairs = [*zip(range(150), range(1, 151)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    pairs += [(leaf, 399) for leaf in range(300, 390)]
    pairs += [rng.sample(range(400, 500), 2) for _ in range(90)]
    return sorted({tuple(sorted(pair)) for pair in pairs})


def test_connected_components_handle_long_paths(spark, edges, many_partitions):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[low] != roots[high] for low, high in edges):
        for low, high in edges:
            roots[low] = roots[high] = min(roots[low], roots[high])
    result_df = find_component_roots(make_df(spark, edges, "low int, high int"))
    assert_rows_equal(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("edges_per_range", [60, 1000])
def test_greedy_exclusion_matches_sequential_algorithm(spark, edges, edges_per_range):
    excluded = set()
    for low, high in sorted(edges, key=lambda edge: edge[1]):
        if low not in excluded:
            excluded.add(high)
    result_df = find_greedy_excluded_nodes(
        make_df(spark, edges, "low int, high int"), edges_per_range
    )
    assert_rows_equal(result_df, zip(excluded))


def test_greedy_exclusion_handles_long_path(spark):
    edges_df = spark.range(20_000).selectExpr("id AS low", "id + 1 AS high")
    assert_rows_equal(find_greedy_excluded_nodes(edges_df), zip(range(1, 20_001, 2)))

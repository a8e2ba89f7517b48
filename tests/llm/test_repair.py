"""Tests for conversation repair. All chat turns are synthetic."""

from collections import Counter
from itertools import pairwise, product
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cohortqc.llm.repair import transfer
from cohortqc.llm.repair.conversations import (
    TURN_OVERHEAD_BYTES,
    repair_conversations,
    build_repair_report,
)
from cohortqc.llm.repair.grammar import re_pair
from tests.comparison import assert_rows_equal
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, get_physical_plan, table
from tests.llm.plain_repair import reference_reports, brute_force_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
TEXTS = ["Hi.", "Why?\r\n", "So! \t", "cut off", "é. ", "", " \x0b\n", None]


def make_random_turns(seed: int, n_conversations: int, max_turns: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            conv_id or None,
            rng.choice([turn] * 6 + [None, 2 * turn, -1]),
            rng.choice(ROLES),
            rng.choice(TEXTS) if rng.random() < 0.4 else f"Turn {turn}.",
        )
        for conv_id in range(n_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6))
def test_grammar_expands_to_input_and_has_no_repeated_pairs(sequences):
    grammar = re_pair(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in grammar.rules:
        expansions.append(expansions[left] + expansions[right])
    for compressed, sequence in zip(grammar.sequences, sequences, strict=True):
        assert [
            terminal for symbol in compressed for terminal in expansions[symbol]
        ] == sequence
    pair_counts = Counter(
        pair for compressed in grammar.sequences for pair in pairwise(compressed)
    )
    assert set(pair_counts.values()) <= {1}


def test_most_frequent_pair_is_merged_first_and_repetitive_input_needs_few_rules():
    assert re_pair([[0, 1, 2], [0, 1, 2], [1, 2]], 3) == (
        [(1, 2), (0, 3)],
        [[4], [4], [3]],
    )
    assert len(re_pair([[0, 1] * 2**12, [2, *[0, 1] * 1000]], 3).rules) <= 13


def test_all_short_conversations_match_brute_force_repair():
    sequences = [
        sequence
        for n in (1, 2, 3)
        for sequence in product(range(len(transfer.TERMINALS)), repeat=n)
    ]
    valid_symbols = [
        symbol for symbol, (_, fault) in enumerate(transfer.TERMINALS) if fault is None
    ]
    for sequence, factors in transfer.build_matrix_factors(
        [*sequences, *product(valid_symbols, repeat=5)]
    ).items():
        role_initials, faults = zip(
            *(transfer.TERMINALS[symbol] for symbol in sequence)
        )
        cost, edits = transfer.find_min_cost_path(
            factors, transfer.START, transfer.CLOSED
        )
        expected = brute_force_repair(
            [(initial, "") for initial in role_initials], faults
        )
        assert (cost, "".join(edits)) == expected[:2]


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hello, how can I"),
        (5, "assistant", None),
        (6, "user", "Thanks!"),
    ]
    turns_df = table(spark, [*((7, *turn) for turn in turns), (8, *turns[1])], SCHEMA)
    repaired, unanswered = sorted(repair_conversations(turns_df).collect())
    # KKDRDKI also costs 11, but ties are broken by ASCII order.
    assert repaired[:-1] == (7, None, 2, 1, 1, 1, 2, 11, "KKDDDR")
    assert list(map(tuple, repaired.turns)) == [*turns[:2], (6, "assistant", "Thanks!")]
    assert list(map(tuple, unanswered.turns)) == [turns[1], (None, "assistant", "")]


def test_edge_case_conversations_match_brute_force_repair(spark):
    long_text = "word " * 400_000
    rows = make_random_turns(1, 400, 9)
    rows += [
        *rows[:20],
        *((-1, turn, "user", long_text + suffix) for turn, suffix in enumerate(".!.")),
    ]
    conflicting_names = (
        *CONFLICTING_COLUMN_NAMES,
        "segment",
        "turns",
        "cost",
        "states",
        "weight",
    )
    turns_df = table(spark, rows, SCHEMA).repartition(3)
    turns_df = turns_df.select(
        "*", *(lit(name).alias(name) for name in conflicting_names)
    )
    assert_rows_equal(
        build_repair_report(repair_conversations(turns_df)), reference_reports(rows)
    )


def test_segmented_repair_of_long_conversations_matches_reference(
    spark, many_partitions
):
    rows = make_random_turns(2, 12, 80)
    rows += [(-1, None, "user", "Again.")] * 40 + [
        (-2, turn, "user", "") for turn in range(20)
    ]
    turns_df = table(spark, rows, SCHEMA).repartition(3)
    repaired = repair_conversations(
        turns_df, segment_bytes=4 * TURN_OVERHEAD_BYTES, fan_in=5
    )
    audits = [row.audit for row in repaired.select("audit").collect()]
    assert max(len(audit.replace("I", "")) for audit in audits) == 4
    assert_rows_equal(build_repair_report(repaired), reference_reports(rows))


def test_short_conversations_use_one_shuffle_and_one_python_udf(spark):
    plan = get_physical_plan(
        repair_conversations(table(spark, make_random_turns(3, 5, 5), SCHEMA))
    )
    assert plan.count("Exchange hashpartitioning") == plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(repair_conversations(table(spark, [], SCHEMA))).collect()
        == []
    )

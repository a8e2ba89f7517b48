"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cohortqc.llm import queries
from cohortqc.llm.corpus import read_corpus_table
from cohortqc.llm.pii import scan
from cohortqc.llm.pii.crf import SegmentModel, forward_backward
from cohortqc.llm.pii.examples import generate_synthetic_examples
from cohortqc.llm.pii.patterns import pattern_spans
from cohortqc.llm.pii.scan import predict_spans, standard_model, with_pii_spans
from cohortqc.llm.pii.segments import Tokens
from cohortqc.llm.pii.training import fit_segment_model
from tests.llm.corpora import collect_by_doc_id, documents, make_prose, table


def is_valid_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: is_valid_card_number([*map(int, re.findall(r"\d", value))]),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> SegmentModel:
    return standard_model(spark)


TEXT_FRAGMENTS = [
    *"a@._+- (é1٣",
    "b@c.d",
    "0255.",
    "256",
    "1.2.3",
    "4111 1111 ",
    "11111111",
    "+12345678",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_matchers_agree_with_reference_patterns(text):
    assert [span[:3] for span in pattern_spans(text)] == reference_spans(text)


@pytest.mark.parametrize("seed", range(20))
def test_forward_backward_and_best_path_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts, ends = np.array(
        [(a, b) for a, b in combinations(range(5), 2) if b - a <= 2]
    ).T
    scores = rng.normal(size=(len(starts), 2))
    transitions = 2 * rng.normal(size=(2, 2))
    candidates = list(np.ndindex(scores.shape))
    total_scores, label_pairs = {}, {}
    for labelling in (
        subset for size in range(5) for subset in combinations(candidates, size)
    ):
        if all(ends[a] <= starts[b] for (a, _), (b, _) in pairwise(labelling)):
            label_pairs[labelling] = [
                (i, j) for (a, i), (b, j) in pairwise(labelling) if ends[a] == starts[b]
            ]
            total_scores[labelling] = sum(map(scores.item, labelling)) + sum(
                map(transitions.item, label_pairs[labelling])
            )
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    weights = np.exp(list(total_scores.values()))
    for labelling, probability in zip(total_scores, weights / weights.sum()):
        for accumulator, indices in (
            (marginals, labelling),
            (transition_counts, label_pairs[labelling]),
        ):
            for index in indices:
                accumulator[index] += probability
    actual = forward_backward(
        (np.zeros_like(starts), starts, ends - starts), scores, transitions
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )

    crf = SegmentModel(("x", "y"), np.empty(0), np.empty((0, 2)), transitions)
    viable = [candidate for candidate in candidates if crf.can_win(scores)[candidate]]
    path = crf.best_path(
        [(starts[i], ends[i], kind, scores[i, kind]) for i, kind in viable]
    )
    assert tuple(viable[i] for i in path) == max(total_scores, key=total_scores.get)


def test_exact_match_precision_and_recall_on_held_out_examples(spark, model):
    texts, labels = zip(*generate_synthetic_examples(spark, 2000, seed=99).collect())
    expected = {(i, *span) for i, spans in enumerate(labels) for span in spans}
    predicted = {
        (i, *span[:3])
        for i, spans in enumerate(predict_spans(texts, model))
        for span in spans
    }
    assert len(predicted & expected) >= 0.97 * len(predicted)
    assert len(predicted & expected) >= 0.95 * len(expected)


@pytest.mark.parametrize(
    ("before", "kind", "entity", "after"),
    [
        ("You can write to ", "email", "jane.roe [at] example [dot] org", " any day."),
        ("The shop's number is ", "phone", "(212) 555-0147", ", I think."),
        ("Payment with ", "card", "3782 822463 10005", " was declined."),
        ("It came from ", "ip", "2001:db8:85a3:0:0:8a2e:370:7334", " last night."),
        ("The form lists ", "ssn", "000-12-3456", " twice."),
        ("Transfer it to ", "iban", "DE00 1234 5678 9012 3456 78", " today."),
        ("We then met Dr. ", "name", "Alex Example", " in the hall."),
        ("Hi ", "name", "Alex Example", ", how are you?"),
        ("NAME: ", "name", "Alex Example", ", as signed."),
        ("You can write to ", "email", "jane [AT] host.com", " any day."),
        ("They moved to ", "address", "12 Sample Hill Road", " in spring."),
        ("The patient was born on ", "birthdate", "1984-03-09", " in town."),
    ],
)
def test_model_detects_entities_missed_by_patterns(model, before, kind, entity, after):
    (spans,) = predict_spans([before + entity + after], model)
    assert [span[:3] for span in spans] == [(kind, len(before), len(before + entity))]


def test_model_learns_labelled_spans_without_context_cues(spark):
    def make_example(seed: int) -> tuple[str, list[tuple]]:
        prefix = make_prose(20, 3 * seed)[:-1]
        name = make_prose(2, 3 * seed + 1)[:-1].title()
        span = ("name", len(prefix) + 1, len(prefix) + 1 + len(name))
        return f"{prefix} {name} {make_prose(20, 3 * seed + 2)}", [span]

    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    name_model = fit_segment_model(
        table(spark, map(make_example, range(300)), schema), ["name"]
    )
    text, spans = make_example(1000)
    predicted = collect_by_doc_id(
        with_pii_spans(documents(spark, [(1, text)]), name_model), "spans"
    )
    assert [span[:3] for span in predicted[1]] == spans


def test_non_pii_capitalized_words_are_not_flagged(model):
    assert predict_spans(
        ["The Old Bridge is far from New York. In May it rains."], model
    ) == [[]]


def test_non_pii_numbers_are_not_flagged(model):
    text = (
        "Version 2.0 shipped on 2021-06-14 at 10:45 and cost $1,250.00, up 3.5% from 2019-2020. "
        "See pages 12-19, ISBN 978-0-00-000000-3, order 1234567812345678, or the name of Figure 4."
    )
    assert predict_spans([text], model) == [[]]


def test_handles_edge_case_rows(spark, model):
    long_text = f"😀 {make_prose(150_000, 1)} {'x' * 300_000} {'7' * 300_000} {'1 ' * 5000}; a@example.org"
    phone_and_card = "+1 (212) 555-0147 4111111111111111"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, phone_and_card),
        (None, phone_and_card),
    ]
    docs = documents(spark, rows).withColumn("spans", lit("stale"))
    result = with_pii_spans(docs, model)
    assert result.columns == docs.columns and result.count() == 5
    assert {
        doc_id: [span[:3] for span in spans]
        for doc_id, spans in collect_by_doc_id(result, "spans").items()
    } == {
        1: [],
        2: [],
        3: [("email", len(long_text) - 13, len(long_text))],
        None: [("phone", 0, 17), ("card", 18, 34)],
    }
    assert with_pii_spans(documents(spark, []), model).isEmpty()


def test_model_without_usable_examples_predicts_no_spans(spark):
    no_cue_examples = generate_synthetic_examples(spark, 1).withColumn(
        "text", lit("no cue")
    )
    for examples in (no_cue_examples, no_cue_examples.limit(0)):
        assert predict_spans(
            ["call 212-555-0147"], fit_segment_model(examples, ["phone"])
        ) == [[]]


def test_corpus_report_matches_reference_patterns(spark, study_dir, model, monkeypatch):
    monkeypatch.setattr(queries, "standard_model", lambda spark: model)
    texts = collect_by_doc_id(read_corpus_table(spark, study_dir, "documents"), "text")
    report = queries.personal_data(spark, study_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        labels = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9]{3}|@", texts[row.doc_id]) or labels


@given(st.lists(st.text("a1_ .\n\t\x1c\x85é²😀") | st.text(), max_size=4))
def test_token_offsets_match_reference_regex(texts):
    tokens = Tokens.of(texts)
    actual = zip(tokens.owners, tokens.starts, tokens.ends, tokens.spellings)
    assert [token for token in actual if token[0] >= 0] == [
        (text_index, *match.span(), match[0])
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"[^\W_]+|\S|\n", text)
    ]


def test_chunking_long_text_does_not_change_spans(spark, model, monkeypatch):
    examples = [
        row.text for row in generate_synthetic_examples(spark, 150, seed=5).collect()
    ]
    texts = ["", "\n".join(examples), "\n\n".join(examples[:30]).replace(" ", "\n")]
    expected = predict_spans(texts, model)
    monkeypatch.setattr(scan, "PIECE_CHARS", 40)
    assert len(expected[1]) > 50 and predict_spans(texts, model) == expected

"""All credentials in these tests are synthetic: they are randomly generated and grant no access."""

import hashlib
import math
import re
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, lit

from cohortqc.llm import queries
from cohortqc.llm.corpus import read_corpus_table
from cohortqc.llm.credentials.automata import cost_in_bits, infer_automaton
from cohortqc.llm.credentials.examples import generate_synthetic_credentials
from cohortqc.llm.credentials.formats import CredentialFormats, fit_formats
from cohortqc.llm.credentials.scan import pattern_spans, standard_formats, with_secrets
from cohortqc.llm.credentials.search import Search
from cohortqc.llm.invented import fill_template
from cohortqc.llm.spans import redact_spans
from tests.llm.corpora import collect_by_doc_id, documents, make_prose, table

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
TEXT_FRAGMENTS = [
    *" :=\"'\nxſ",
    "Token",
    "apikey",
    "ecret",
    "abc",
    "0123456789ab",
    "AKIA",
    "ZZZZZZZZ",
]


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


def generate_from_template(template: str, count: int = 1, seed: int = 7) -> list[str]:
    rng = Random(seed)
    return [fill_template(template, rng, {}) for _ in range(count)]


@pytest.fixture(scope="module")
def formats(spark) -> CredentialFormats:
    return standard_formats(spark)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [span[:3] for span in pattern_spans(text)] == reference_spans(text)


def test_automaton_merges_only_compatible_states():
    automaton = infer_automaton(
        generate_from_template("k-<digit 3>", 600)
        + generate_from_template("t-<upper 2>", 600)
    )
    assert len({state for state, _ in automaton}) == 10
    assert cost_in_bits(automaton, "k-907") == pytest.approx(math.log2(2000), abs=1)
    for invalid in ("k-AB", "t-907", "k-90", "k-9071", "x-907", ""):
        assert cost_in_bits(automaton, invalid) == math.inf


def test_automaton_probabilities_sum_to_one():
    automaton = infer_automaton(generate_from_template("<digit 1-3>", 40))
    strings = (
        "".join(digits)
        for length in range(4)
        for digits in product("0123456789", repeat=length)
    )
    assert sum(
        2 ** -cost_in_bits(automaton, string) for string in strings
    ) == pytest.approx(1)


def test_classifies_held_out_credentials_and_rejects_ordinary_strings(spark, formats):
    held_out = generate_synthetic_credentials(spark, 200, seed=99).groupBy("kind")
    for kind, values in held_out.agg(collect_list("value")).collect():
        predictions = [
            best_kind if bits >= 16 else None
            for best_kind, bits in map(formats.best_fit, values)
        ]
        assert predictions.count(kind) >= (0.9 if kind else 1) * len(values), kind


def test_detects_secrets_in_context_and_ignores_identifiers(spark, formats):
    (token,), (key,) = generate_from_template("ghp_<alnum 36>"), generate_from_template(
        "AIza<base64url 34>x"
    )
    text = (
        f"Clone https://example.org/{token}/repo.git, then set MAPS={key}. Call "
        "AbstractSingletonProxyFactoryBean or XMLHttpRequestUploadEventHandler2 in "
        "org.example.tools.internal_helpers_module, item 123e4567-e89b-12d3-a456-426614174000, "
        "Donaudampfschifffahrtsgesellschaftskapitaen and /usr/lib/x86_64-linux-gnu/libexample.so.6"
    )
    (spans,) = collect_by_doc_id(
        with_secrets(documents(spark, [(1, text)]), formats), "spans"
    ).values()
    actual = [(span.kind, text[span.start : span.end]) for span in spans]
    assert actual == [("github", token), ("google", key)]


def test_learns_custom_format_from_bounded_sample(spark):
    rows = [
        ("ticket", value)
        for value in generate_from_template("tkt.<upper 6>.<digit 12>", 3000)
    ]
    examples_df = table(
        spark, [*rows, ("ticket", None), (None, "é")], "kind string, value string"
    )
    kind, bits = fit_formats(examples_df, 500).best_fit(
        *generate_from_template("tkt.<upper 6>.<digit 12>", seed=1)
    )
    assert kind == "ticket" and bits > 16
    assert fit_formats(examples_df.limit(0)).best_fit("anything") == (None, -math.inf)


def test_detects_learned_formats_of_any_length_and_character_set(spark):
    templates = {
        "short": "Qz_<upper 3><digit 6>",
        "long": "<alnum 100>-v2-<hex 16>",
        "very long": "<alnum 1200>==",
        "colon": "bot<digit 9>:AA<alnum 12>",
        "signs": "$2b^é]<alnum 14>",
    }
    rows = [
        (kind, value)
        for kind, template in templates.items()
        for value in generate_from_template(template, 400)
    ]
    rows += [("twin of short", value) for kind, value in rows if kind == "short"]
    learned_formats = fit_formats(table(spark, rows, "kind string, value string"))
    held_out = [
        (kind, value)
        for kind, template in templates.items()
        for value in generate_from_template(template, 20, 1)
    ]
    docs_df = documents(
        spark, enumerate(f"See path/to:{value}: thanks." for _, value in held_out)
    )
    spans_by_doc_id = collect_by_doc_id(with_secrets(docs_df, learned_formats), "spans")
    for doc_id, (kind, value) in enumerate(held_out):
        assert [span[:3] for span in spans_by_doc_id[doc_id]] == [
            (kind, 12, 12 + len(value))
        ]
    assert (
        learned_formats.best_fit(*generate_from_template("<alnum 100>-2v-<hex 16>"))[0]
        is None
    )


def test_search_matches_brute_force_scoring(spark, formats):
    rng, search = Random(4), Search.of(formats, 16)
    values = [
        row.value for row in generate_synthetic_credentials(spark, 5, seed=3).collect()
    ]
    for _ in range(40):
        text = "".join(
            rng.choice(values) + rng.choice(["", *" /.-="]) for _ in range(4)
        )
        boundaries = [
            match.start() for match in re.finditer(r"(?<![^\W_])|(?![^\W_])", text)
        ]
        candidates = [
            (*formats.best_fit(text[a:b]), a, b) for a, b in combinations(boundaries, 2)
        ]
        expected = []
        for kind, bits, start, end in sorted(
            candidates, key=lambda candidate: -candidate[1]
        ):
            if bits >= 16 and all(
                end <= other[1] or other[2] <= start for other in expected
            ):
                expected.append((kind, start, end))
        assert sorted(span[:3] for span in search.spans(text)) == sorted(expected)


def test_with_secrets_handles_edge_case_rows(spark, formats):
    long_text = f"😀 {make_prose(150_000, 1)} {'x-/.' * 100_000} {'.' * 300_000} passwd: 'hunter22'"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "secret=short"),
        (4, "token=" + "a1" * 12),
    ]
    docs_df = documents(spark, [*rows, rows[-1]]).withColumn("spans", lit("stale"))
    result_df = with_secrets(docs_df, formats)
    assert result_df.columns == docs_df.columns and result_df.count() == 6
    assert {
        doc_id: [span[:3] for span in spans]
        for doc_id, spans in collect_by_doc_id(result_df, "spans").items()
    } == {
        1: [],
        2: [],
        3: [("assign", len(long_text) - 18, len(long_text) - 1)],
        None: [],
        4: [("assign", 0, 30), ("hex", 6, 30)],
    }
    assert with_secrets(documents(spark, []), formats).isEmpty()


def test_redacts_overlapping_spans_once(spark, formats):
    rows = [(1, f"😀 token={'a1' * 12} and {'b2' * 12}."), (2, None), (3, "clean")]
    scanned_df = with_secrets(documents(spark, rows), formats)
    redacted_df = scanned_df.withColumn("text", redact_spans(col("text"), col("spans")))
    assert collect_by_doc_id(redacted_df, "text") == {
        1: "😀 [ASSIGN] and [HEX].",
        2: None,
        3: "clean",
    }


def test_secret_scan_report_matches_reference_regexes(
    spark, study_dir, formats, monkeypatch
):
    monkeypatch.setattr(queries, "standard_formats", lambda spark: formats)
    texts = collect_by_doc_id(read_corpus_table(spark, study_dir, "documents"), "text")
    report = queries.secret_scan(spark, study_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

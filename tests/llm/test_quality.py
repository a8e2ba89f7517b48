import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from cohortqc.llm import quality
from cohortqc.llm.corpus import read_corpus_table
from cohortqc.llm.queries import quality_verdicts
from cohortqc.workspace import stored
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    get_physical_plan,
    make_prose,
    table,
    words,
)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts, keyed by expected rejection reason.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(19, 1),
    "repeated_windows": make_prose(20, 2) + " " + make_prose(20, 2),
    "symbol_heavy": "## ".join(words(40, 3)),
    "letterless_words": " ".join(f"{word} {i}" for i, word in enumerate(words(40, 4))),
    "odd_word_length": " ".join(word * 5 for word in words(40, 5)),
    "shouting": make_prose(40, 6).upper(),
    "duplicate_lines": "\n".join([make_prose(60, 7), *["Home", "Away"] * 3]),
    "garbled": "\ufffd ".join(words(40, 8)),
    "stuttering": " ".join(f"{word} {word}" for word in words(40, 9)),
    "unpunctuated_lines": "\n".join(
        f"- {' '.join(words(9, seed))}" for seed in range(5)
    ),
}


def measured(text: str | None) -> tuple:
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_texts(spark):
    rng = Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "😀",
        "<",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n ",
        "x " * 8,
        "x " * 9,
        make_prose(150_000, 1) + " " + make_prose(30, 1),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    metrics = quality.compute_quality_metrics(documents(spark, rows))
    assert_rows_equal(
        metrics.select("doc_id", *MEASURES),
        [(doc_id, *measured(text)) for doc_id, text in rows],
    )


def test_corpus_metrics_match_brute_force_and_verdicts_match_labels(spark, study_dir):
    verdicts = stored(quality_verdicts(spark, study_dir))
    texts = collect_by_doc_id(read_corpus_table(spark, study_dir, "documents"), "text")
    expected = {doc_id: measured(text) for doc_id, text in texts.items()}
    assert_rows_equal(
        verdicts.select("doc_id", *MEASURES, "base_failed"),
        [
            (doc_id, *metrics, metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0])
            for doc_id, metrics in expected.items()
        ],
    )
    labelled = verdicts.join(read_corpus_table(spark, study_dir, "labels"), "doc_id")
    assert labelled.filter("kept != (quality = 1 AND NOT base_failed)").isEmpty()


def test_each_rule_rejects_its_example_and_base_policy_applies_only_base_rules(spark):
    metrics = stored(
        quality.compute_quality_metrics(
            documents(
                spark, enumerate([*LOW_QUALITY_TEXTS.values(), make_prose(20, 0)])
            )
        )
    )
    current_verdicts = quality.apply_policy(metrics)
    assert collect_by_doc_id(current_verdicts, "reason") == dict(
        enumerate([*LOW_QUALITY_TEXTS, None])
    )
    base_verdicts = quality.apply_policy(current_verdicts, quality.BASE_POLICY)
    assert_rows_equal(
        base_verdicts.filter("NOT kept").select("doc_id", "policy_version"),
        [(0, 1), (1, 1)],
    )


def test_ablations_count_rejections_attributable_to_each_rule(spark):
    policy = quality.QualityPolicy(
        7, ("too_short",), ("repeated_windows", "symbol_heavy"), tolerated=1
    )
    metrics = table(
        spark, zip([0b000, 0b001, 0b001, 0b010, 0b110, 0b111]), "failed_bits bigint"
    )
    assert_rows_equal(
        quality.compute_rule_ablations(metrics, policy).filter("n_failed > 0"),
        [
            ("too_short", 3, 2, 0b110, 0b000),
            ("repeated_windows", 3, 1, 0b101, 0b000),
            ("symbol_heavy", 2, 1, 0b011, 0b010),
        ],
    )
    assert quality.compute_rule_ablations(
        quality.compute_quality_metrics(documents(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError):
        quality.rule_bitmask(["no_such_rule"])


def test_filter_preserves_rows_and_computes_metrics_once_in_jvm(spark):
    valid_text = make_prose(30, 0)
    docs = documents(
        spark,
        [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "short")],
    )
    docs = stored(docs.withColumns({"measured": lit(1), "failed_bits": lit(-1)}))
    filtered = quality.drop_rejected(docs)
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered, docs.filter(col("text") == valid_text))
    assert get_physical_plan(filtered).count("array_remove(split(") == 1
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered))

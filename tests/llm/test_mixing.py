from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cohortqc.llm import queries, raking
from cohortqc.llm.corpus import read_corpus_table
from cohortqc.llm.mixing import (
    calibrate,
    draw_sample,
    sample_with_temperature,
    compute_temperature_targets,
    count_tokens_by,
)
from cohortqc.llm.topics import with_topic_and_tokens
from cohortqc.workspace import IterationCheckpointer, stored
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_prose, table, words

COUNTS_SCHEMA = "source string, lang string, n_tokens bigint"
NESTED_COUNTS = [("a", "x", 900), ("b", "x", 400), ("c", "y", 700)]
UNIFORM_WEIGHTS = {"source": {"a": 1, "b": 1, "c": 1}, "lang": {"x": 1, "y": 1}}


def test_calibration_matches_hand_computed_probabilities(spark):
    """Raking preserves the odds ratio of 4, so uniform marginals need cells of 40, 20, 20 and 40."""
    cells = [("a", "x", 800), ("a", "y", 200), ("b", "x", 100), ("b", "y", 100)]
    counts = table(spark, cells, COUNTS_SCHEMA)
    calibration = calibrate(
        counts, {"source": {"a": 1, "b": 1}, "lang": {"x": 3, "y": 3}}, 0.1
    )
    actual = calibration.probabilities.orderBy("cell").select("probability").collect()
    assert [row[0] for row in actual] == pytest.approx([0.05, 0.1, 0.2, 0.4], abs=1e-6)


def test_sample_matches_target_marginals_regardless_of_partitioning(spark):
    id_col = col("id")
    docs = spark.range(200_000).select(
        id_col.alias("doc_id"),
        lit("same").alias("text"),
        when(id_col % 3 == 0, "hot")
        .otherwise((id_col % 50).cast("string"))
        .alias("source"),
        when((id_col % 6 == 0) | (id_col % 7 < 4), "en")
        .when(id_col % 7 < 6, "de")
        .alias("lang"),
        (id_col % 11 % 3).alias("topic"),
        (id_col % 97 + 1).alias("n_tokens"),
    )
    targets = {
        "source": {"hot": 0.1, "7": 0.02, None: 0.88},
        "lang": {"en": 0.45, "de": 0.55},
        "topic": {"0": 0.5, "1": 0.3, "2": 0.2},
    }
    calibration = calibrate(count_tokens_by(docs, list(targets)), targets, 0.3)
    sample = stored(draw_sample(docs, calibration))
    assert sample.agg(F.max("probability")).first()[0] == 1
    token_budget = 0.3 * docs.agg(F.sum("n_tokens")).first()[0]
    for column, shares in targets.items():
        sampled_tokens = dict(
            sample.groupBy(col(column).cast("string")).sum("n_tokens").collect()
        )
        assert None not in sampled_tokens
        for value in shares.keys() - {None}:
            assert sampled_tokens[value] / token_budget == pytest.approx(
                shares[value], abs=0.008
            )
    assert_rows_equal(
        draw_sample(docs.repartition(5), calibration).select("doc_id"),
        sample.select("doc_id"),
    )
    assert not sample.subtract(draw_sample(docs, calibration, seed=1)).isEmpty()


def test_per_source_sampling_rates_with_high_cardinality(spark):
    sizes = [1_000_000] * 200 + [900_000] * 200 + [10_000] * 600
    rows = [(i, "same", f"site {i}", size) for i, size in enumerate(sizes)]
    docs = table(
        spark, rows, "doc_id bigint, text string, source string, n_tokens bigint"
    )
    rate = (sum(sizes) / 2 - 600 * 7500) / (200 * 1000 + 200 * 900_000**0.5)
    expected = {1_000_000: rate / 1000, 900_000: rate / 900_000**0.5, 10_000: 0.75}
    sample = sample_with_temperature(docs, ["source"]).collect()
    assert {row.n_tokens for row in sample} == expected.keys()
    assert all(
        row.probability == pytest.approx(expected[row.n_tokens]) for row in sample
    )


def test_distributed_raking_matches_single_task_raking(spark, monkeypatch):
    cells = [
        ("a", "x", 800),
        ("a", None, 700),
        ("b", "x", 200),
        ("b", "y", 200),
        (None, "x", 9),
    ]
    counts = table(spark, cells, COUNTS_SCHEMA)
    targets = {"source": {"a": 1, "b": 1}, "lang": {"x": 3, None: 2}}
    single_task_rows = (
        calibrate(counts, targets, 0.2).probabilities.orderBy("cell").collect()
    )
    monkeypatch.setattr(raking, "CELLS_PER_TASK", 0)
    distributed = calibrate(counts, targets, 0.2)
    assert distributed.largest_gap <= raking.TOLERANCE
    expected = [
        (cell, pytest.approx(probability, abs=1e-12))
        for cell, probability in single_task_rows
    ]
    assert distributed.probabilities.orderBy("cell").collect() == expected


@pytest.mark.parametrize("cells_per_task", [3, 0])
def test_raking_stops_early_on_conflicting_targets(spark, monkeypatch, cells_per_task):
    store_calls = []
    original_store = IterationCheckpointer.store
    monkeypatch.setattr(
        IterationCheckpointer,
        "store",
        lambda *args: store_calls.append(args) or original_store(*args),
    )
    monkeypatch.setattr(raking, "CELLS_PER_TASK", cells_per_task)
    with pytest.warns(UserWarning, match="misses a target by 16.67%"):
        calibration = calibrate(
            table(spark, NESTED_COUNTS, COUNTS_SCHEMA), UNIFORM_WEIGHTS, 0.2
        )
    actual = [row[1] for row in sorted(calibration.probabilities.collect())]
    assert actual == pytest.approx([100 / 900, 100 / 400, 200 / 700])
    assert len(store_calls) <= 2 * (raking.PATIENCE + 1)


@pytest.mark.filterwarnings("error:The corpus misses")
def test_reconcile_averages_targets_of_sources_nested_in_languages(spark):
    """Source c is all of language y, so it gets the mean of their shares (1/3, 1/2) of 400 tokens."""
    calibration = calibrate(
        table(spark, NESTED_COUNTS, COUNTS_SCHEMA), UNIFORM_WEIGHTS, 0.2, reconcile=True
    )
    assert calibration.largest_gap <= raking.TOLERANCE
    assert dict(calibration.targets["lang"].collect()) == pytest.approx(
        {"x": 7 / 12, "y": 5 / 12}
    )
    actual = [row[1] / 400 for row in sorted(calibration.probabilities.collect())]
    assert actual == pytest.approx([7 / 24 / 900, 7 / 24 / 400, 5 / 12 / 700])


def test_corpus_probabilities_match_reference_raking(spark, study_dir, monkeypatch):
    docs = stored(
        with_topic_and_tokens(read_corpus_table(spark, study_dir, "documents"))
    )
    monkeypatch.setattr(queries, "with_topic_and_tokens", lambda _: docs)
    columns = ["source", "lang", "topic"]
    pdf = docs.drop("text").toPandas()
    counts, pdf["factor"] = count_tokens_by(docs, columns), 1.0
    targets = {
        column: dict(compute_temperature_targets(counts, column, 0.5, 0.5).collect())
        for column in columns
    }
    for column in columns * 500:
        marginals = (
            (pdf.n_tokens * pdf.factor.clip(upper=1))
            .groupby(pdf[column])
            .transform("sum")
        )
        pdf["factor"] *= pdf[column].astype(str).map(targets[column]) / marginals
    expected = dict(zip(pdf.doc_id, pdf.factor.clip(upper=1)))
    sample = queries.source_mix(spark, study_dir).collect()
    assert all(
        row.probability == pytest.approx(expected[row.doc_id], abs=1e-4)
        for row in sample
    )
    assert sum(row.n_tokens for row in sample) == pytest.approx(
        pdf.n_tokens.sum() / 2, rel=0.15
    )


def test_temperature_targets_are_capped_by_available_tokens_and_cover_all_values(spark):
    counts = table(
        spark,
        [("a", "", 900), ("b", "", 100), ("c", "", 4), (None, "", 4)],
        COUNTS_SCHEMA,
    )
    assert dict(
        compute_temperature_targets(counts, "source", 0.01, 0.5).collect()
    ) == pytest.approx(
        {
            "a": 10.08 * 30 / 44,
            "b": 10.08 * 10 / 44,
            "c": 10.08 * 2 / 44,
            None: 10.08 * 2 / 44,
        }
    )
    capped_targets = dict(
        compute_temperature_targets(counts, "source", 0.5, 0).collect()
    )
    assert capped_targets == pytest.approx({"a": 423, "b": 75, "c": 3, None: 3})


def test_infeasible_targets_are_reported(spark):
    counts = table(spark, [("a", "x", 990), ("b", "x", 10)], COUNTS_SCHEMA)
    with pytest.warns(UserWarning, match="misses a target"):
        calibration = calibrate(counts, {"source": {"a": 1, "b": 1}}, 0.5)
    assert calibration.largest_gap == pytest.approx(0.48)
    with pytest.raises(ValueError):
        calibrate(counts, {"source": {"a": 1}}, 1.5)


def test_topics_cluster_by_subject_not_language(spark):
    rng = Random(0)
    vocabularies = [words(40, i % 2) + words(20, 10 + i % 3) for i in range(6)]
    rows = [
        (i, " ".join(rng.choices(vocabularies[i % 6], k=150)), f"{i % 2}")
        for i in range(300)
    ]
    docs = table(spark, rows, "doc_id bigint, text string, lang string")
    result = with_topic_and_tokens(docs, n_topics=3)
    pairs = result.select(col("doc_id") % 3, "topic", "n_tokens").distinct().collect()
    assert len(pairs) == len({row.topic for row in pairs}) == 3
    assert {row.n_tokens for row in pairs} == {150}


def test_topics_are_fitted_when_most_texts_are_null(spark):
    texts = lit([" ".join(words(40, seed)) for seed in range(2)])
    id_col = col("id")
    text = when(id_col < 6, texts[(id_col % 2).cast("int")])
    docs = spark.range(60_000).select(id_col.alias("doc_id"), text.alias("text"))
    result = with_topic_and_tokens(docs.withColumn("lang", lit("en"))).filter(
        "doc_id < 6"
    )
    pairs = result.select(col("doc_id") % 2, "topic").distinct().collect()
    assert len(pairs) == len({row.topic for row in pairs}) == 2


def test_topics_are_shared_across_hundreds_of_languages(spark):
    word_lists = [words(60, 10 + i // 2) * 9 + words(10, i % 2) for i in range(1200)]
    rows = [
        (i, " ".join(doc_words), f"{i // 2}") for i, doc_words in enumerate(word_lists)
    ]
    result = with_topic_and_tokens(
        table(spark, rows, "doc_id bigint, text string, lang string"), 2
    )
    pairs = result.select(col("doc_id") % 2, "topic").distinct().collect()
    assert len(pairs) == len({row.topic for row in pairs}) == 2


def test_full_token_share_keeps_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b c"),
        (3, "a b c"),
        (4, make_prose(200_000, 1)),
    ]
    null_string = lit(None).cast("string")
    stale_columns = dict.fromkeys(
        ["source", "lang", "topic", "n_tokens", "probability"], null_string
    )
    docs = documents(spark, rows).withColumns(stale_columns)
    sample = sample_with_temperature(with_topic_and_tokens(docs), token_share=1)
    assert sample.columns == docs.columns
    expected = [(1, 0), (2, 0), (None, 2), (3, 3), (3, 3), (4, 200_000)]
    assert_rows_equal(sample.select("doc_id", "n_tokens"), expected)
    assert sample_with_temperature(with_topic_and_tokens(docs.limit(0))).isEmpty()

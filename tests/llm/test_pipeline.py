from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from cohortqc.llm.quality import drop_rejected
from cohortqc.workspace import get_scratch_dir, stored
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_prose, table

BENCHMARK_ITEM = make_prose(30, 900)
FOOTER = "\n".join(make_prose(6, seed) for seed in range(800, 830))
CLEAN_DOCS = {doc_id: make_prose(60, doc_id) for doc_id in range(100, 300)}
ROWS = [
    *CLEAN_DOCS.items(),
    (100, CLEAN_DOCS[100]),
    (None, make_prose(60, 0)),
    (1, None),
    (2, "too short"),
    (3, f"{make_prose(40, 3)}\n{FOOTER}"),
    (4, f"{make_prose(40, 4)}\n{FOOTER}"),
    (5, f"{make_prose(40, 3)}\n{FOOTER}"),
    (6, f"{make_prose(100_000, 6)} {BENCHMARK_ITEM}"),
    (400, f"{CLEAN_DOCS[101]} And more."),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, ROWS).withColumns(
        {
            "lang": when(col("doc_id") % 2 == 0, "en"),
            "source": when(col("doc_id") % 5 == 0, "rare").otherwise("hot"),
            "n_chars": length("text").cast("long"),
        }
    )
    pq.write_table(docs.toArrow(), directory / "documents.parquet")
    benchmark = table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    pq.write_table(benchmark.toArrow(), directory / "benchmark.parquet")
    return str(directory)


def test_chained_stages_drop_expected_documents(spark, corpus_dir):
    docs = original = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input = docs
        docs = stored(stage(spark, docs, corpus_dir))
        assert docs.dtypes == original.dtypes
        dropped_rows = (
            stage_input.select("doc_id").exceptAll(docs.select("doc_id")).collect()
        )
        dropped_by_stage[name] = sorted(row.doc_id for row in dropped_rows)
    assert dropped_by_stage == {
        "quality_rules": [1, 2],
        "line_dedup": [5],
        "near_dedup": [100, 400],
        "decontamination": [6],
    }
    (changed_row,) = docs.exceptAll(original).collect()
    assert changed_row.doc_id == 4 and changed_row.n_chars == len(
        changed_row.text
    ) < len(FOOTER)


def test_pipeline_samples_rare_source_at_higher_rate(spark, corpus_dir):
    existing_markers = set(Path(get_scratch_dir(spark)).rglob("_SUCCESS"))
    mix = corpus_pipeline.run(spark, corpus_dir)
    assert (
        len(set(Path(get_scratch_dir(spark)).rglob("_SUCCESS")) - existing_markers) == 1
    )
    assert drop_rejected(mix).count() == mix.count()
    assert 75 < mix.count() == mix.select("doc_id").distinct().count() < 125
    sampling_rates = dict(mix.groupBy("source").avg("probability").collect())
    assert sampling_rates["rare"] > 1.3 * sampling_rates["hot"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, name, stage):
    docs = stored(spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0))
    assert stage(spark, docs, corpus_dir).count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:-1])
def test_downstream_filters_preserve_null_and_empty_texts(
    spark, corpus_dir, name, stage
):
    docs = documents(spark, [(1, None), (2, ""), (None, " "), (3, CLEAN_DOCS[100])])
    assert_rows_equal(stage(spark, docs, corpus_dir), docs)

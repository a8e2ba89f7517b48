"""Build a training mix from raw documents: filter, deduplicate, decontaminate and sample.

Each stage takes the session, the previous stage's output and the corpus table directory. Its result
is written as Parquet to the scratch directory and read back for the next stage, so losing an
executor recomputes only part of one stage. The stage's input and intermediate tables are then
deleted, so the scratch directory never holds more than one stage's data.

Null and empty texts are dropped in the first stage, and duplicate rows in the third. Other nulls
and extra columns pass through, except that the last stage sets ``topic``, ``n_tokens`` and
``probability``. Every stage can also run standalone, processes texts without truncation and returns
an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.llm.corpus import read_corpus_table
from cohortqc.llm.decontamination import drop_contaminated
from cohortqc.llm.mixing import sample_with_temperature
from cohortqc.llm.neardup.classes import drop_near_duplicates
from cohortqc.llm.quality import drop_rejected
from cohortqc.llm.remnants import deduplicate_lines_and_drop_remnants
from cohortqc.llm.topics import with_topic_and_tokens
from cohortqc.workspace import IterationCheckpointer, temporary_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects, such as null or empty texts."""
    return drop_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line spans also found in a lower-ID document, and drop documents left as remnants."""
    return deduplicate_lines_and_drop_remnants(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words form singleton clusters."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting underrepresented sources, languages and topics."""
    return sample_with_temperature(with_topic_and_tokens(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with temporary_tables():
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs

"""Read corpus tables and join per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct, xxhash64

from cohortqc.operators.joins import attach_measured


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Build a join ``key`` that identifies documents even when ``doc_id`` is null or not unique.

    Keys sort by ``doc_id``, nulls last. Rows with the same id and text have the same key.
    """
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ).alias("key")


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and its columns nested in a ``doc`` struct to avoid name clashes."""
    return docs.select(document_key(), struct("*").alias("doc"))


def join_texts(docs: DataFrame, keyed_rows: DataFrame) -> DataFrame:
    """Join each document's ``text`` to ``keyed_rows`` on ``key`` and deduplicate the result."""
    return attach_measured(
        docs.select(document_key(), "text"), keyed_rows, ["key"]
    ).distinct()


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``exclusions``."""
    remaining_docs = attach_measured(
        key_documents(docs), exclusions.select("key"), ["key"], "left_anti"
    )
    return remaining_docs.select("doc.*")

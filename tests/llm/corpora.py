"""Small synthetic corpora and the edge cases that every operator must handle."""

import string
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortqc.workspace import create_small_table

TABLES = ("documents", "pages", "benchmark", "labels", "conversations", "embeddings")

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "doc",
    "row",
    "count",
    "node",
    "cell",
    "draw",
    "removed",
    "found",
    "a.b",
)


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def make_prose(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed)) + "."


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    columns = list(zip(*rows))
    return (
        create_small_table(spark, schema, columns)
        if columns
        else spark.createDataFrame([], schema)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding all conflicting columns."""
    docs_df = table(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            if name in statement:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(connection.sql(statement))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

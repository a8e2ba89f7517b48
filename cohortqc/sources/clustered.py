"""Store the published people as a single Parquet table, clustered for data skipping.

Partitioning by cohort only speeds up queries by cohort. This table is Z-ordered across all cohorts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortqc.columns import COLUMN_HEADERS, PUBLISHED_COLUMNS
from cohortqc.sources.saved import read_cohort_folder
from cohortqc.sources.skipping import (
    ROWS_PER_GROUP,
    sort_by_z_order,
    data_skipping_options,
)
from cohortqc.sources.storage import literal_path, require_path

CLUSTERED_PEOPLE = "people.parquet"


def write_clustered_people(
    people: DataFrame, path: str, rows_per_group: int = ROWS_PER_GROUP
) -> None:
    """Overwrite the table at ``path`` with the six published columns, using their header names."""
    sort_by_z_order(people).write.options(
        **data_skipping_options(rows_per_group)
    ).parquet(path, "overwrite")


def find_people(
    spark: SparkSession,
    path: str,
    sample_ids: Sequence[str] | None = None,
    **ranges: tuple[float, float],
) -> DataFrame:
    """Return the people who match all range filters and, if given, one of the ``sample_ids``.

    Each range is inclusive and keyed by its measure, as in ``age=(30, 39)``. ``path`` is either a
    single table or the folder of all cohort tables.
    """
    table = spark.read.parquet(literal_path(require_path(spark, path, "Table")))
    people = table.select(
        *(col(COLUMN_HEADERS[name]).alias(name) for name in PUBLISHED_COLUMNS)
    )
    for measure, (low, high) in ranges.items():
        people = people.filter(col(measure).between(low, high))
    return (
        people
        if sample_ids is None
        else people.filter(people.sample_id.isin(list(sample_ids)))
    )


def cluster_folder(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Rewrite a folder of cohort Parquet files as one table for fast lookups by range or ID."""
    people = read_cohort_folder(spark, tables_dir).people
    write_clustered_people(people, f"{output_dir}/{CLUSTERED_PEOPLE}")

"""Step 4: check the per-cohort counts files and publish each as a typed six-column table."""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.functions.names import parse_counts_dataset
from cohortqc.operators.counts import read_cohort_counts
from cohortqc.operators.named_cells import ParsedDocuments, raise_if_rejected
from cohortqc.sources.saved import read_cohort_tables, read_counts_folder
from cohortqc.sources.sinks import (
    COHORT_TABLES_DIR,
    write_cohort_tables,
    write_empty_cohort_tables,
    write_table,
)
from cohortqc.workspace import checkpoint_eagerly, run_concurrently

REJECTED_COUNTS_FILES = "refused_counts_files"


def publish(
    counts: ParsedDocuments, output_dir: str, clustered: bool = False
) -> DataFrame:
    """Overwrite the tables for the accepted files, and write the list of rejected files.

    Other tables in the output folder are left unchanged. Returns all rows published there.
    """
    people = checkpoint_eagerly(counts.rows)
    datasets = counts.accepted.select(
        parse_counts_dataset("file_name").alias("dataset")
    )
    _, _, empty_datasets = run_concurrently(
        people.sparkSession,
        lambda: write_cohort_tables(
            people, output_dir, "dataset", keep_others=True, clustered=clustered
        ),
        lambda: write_table(counts.refused, f"{output_dir}/{REJECTED_COUNTS_FILES}"),
        lambda: checkpoint_eagerly(
            datasets.subtract(people.select("dataset").distinct())
        ),
    )
    if not empty_datasets.isEmpty():
        write_empty_cohort_tables(people, empty_datasets, output_dir)
    return read_cohort_tables(people.sparkSession, f"{output_dir}/{COHORT_TABLES_DIR}")


def publish_folder(
    spark: SparkSession, counts_dir: str, output_dir: str, clustered: bool = False
) -> DataFrame:
    """Publish a folder's per-cohort counts files as Parquet.

    Finding none is an error. So is any refused file, once the others have been published.
    """
    counts = read_cohort_counts(read_counts_folder(spark, counts_dir))
    published = publish(counts, output_dir, clustered)
    raise_if_rejected(counts.refused, "file_name")
    return published

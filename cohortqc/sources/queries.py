"""Export individual outputs from a folder of study tables.

Each function writes to ``output_dir``, then reads the output back and returns it. ``output_dir``
defaults to a new folder in the cluster's shared scratch directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortqc.columns import COUNTS_COLUMNS
from cohortqc.functions.names import FILTERED_FOLDER, filtered_file_name
from cohortqc.operators import counts, queries
from cohortqc.operators.funnel import kept_lines
from cohortqc.operators.records import distinct_files
from cohortqc.sources import saved, sinks
from cohortqc.sources.clustered import (
    CLUSTERED_PEOPLE,
    find_people,
    write_clustered_people,
)
from cohortqc.sources.region_store import look_up_regions, write_region_store
from cohortqc.sources.storage import literal_path
from cohortqc.sources.tables import read_lines, read_people, read_study
from cohortqc.workspace import checkpoint_eagerly, new_scratch_path, run_concurrently

# Default regions for the indexed lookup.
STANDARD_REGIONS = (
    "chr1:1-60000000",
    "chr1:50000000-130000000",
    "chr2:100000001-101000000",
    "chr7:20000001-120000000",
    "chrX:1-75000000",
    "chrY:1-60000000",
    "1:1-60000000",
)


def filtered_gvcf_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter every file and write it as gzip text, whether or not a sheet row references it."""
    folder = output_dir or new_scratch_path(spark, "filtered")
    lines = read_lines(spark, data_dir)
    name_column = {"filtered_gz_file": filtered_file_name("file_name")}
    filtered = kept_lines(lines).withColumns(name_column)
    files = distinct_files(lines).withColumns(name_column)
    sinks.write_filtered_files(filtered, files, folder, mode="append")
    return saved.read_filtered_files(spark, f"{folder}/{FILTERED_FOLDER}")


def indexed_region_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regions: Sequence[str] = STANDARD_REGIONS,
) -> DataFrame:
    """Filter, sort and index every file, then return all samples' calls in ``regions``."""
    folder = f"{output_dir or new_scratch_path(spark, 'regions')}/region_store"
    write_region_store(read_lines(spark, data_dir), folder)
    return look_up_regions(spark, folder, regions)


def manifest_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the manifest as TSV."""
    folder = output_dir or new_scratch_path(spark, "manifest")
    sinks.write_manifest(_build_manifest(spark, data_dir), folder)
    return saved.read_manifest(spark, f"{folder}/{sinks.MANIFEST_FILE}")


def work_list_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the work list: the path of every sheet row's file."""
    folder = output_dir or new_scratch_path(spark, "work-list")
    sinks.write_work_list(_build_manifest(spark, data_dir), folder)
    work_list = spark.read.text(literal_path(f"{folder}/{sinks.WORK_LIST_FILE}"))
    return work_list.select(col("value").alias("gz_file"))


def counts_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the progressive counts of all cohorts as one TSV."""
    folder = output_dir or new_scratch_path(spark, "counts")
    sinks.write_all_counts(_counts(spark, data_dir), folder)
    return saved.read_counts(spark, f"{folder}/{sinks.ALL_COUNTS_FILE}")


def cohort_counts_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the progressive counts as one TSV per cohort."""
    folder = output_dir or new_scratch_path(spark, "counts")
    sinks.write_cohort_counts(_counts(spark, data_dir), folder)
    return saved.read_counts(spark, f"{folder}/{sinks.COHORT_COUNTS_DIR}").select(
        *COUNTS_COLUMNS
    )


def cohort_parquet_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six published columns as one Parquet table per cohort, clustered for lookups."""
    folder = output_dir or new_scratch_path(spark, "cohort-table")
    people = counts.cohort_table(*read_study(spark, data_dir))
    sinks.write_cohort_tables(people, folder, clustered=True)
    return saved.read_cohort_tables(spark, f"{folder}/{sinks.COHORT_TABLES_DIR}")


def clustered_people_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all published people in Z-order with Bloom filters, for range and ID lookups."""
    path = f"{output_dir or new_scratch_path(spark, 'clustered')}/{CLUSTERED_PEOPLE}"
    write_clustered_people(read_people(spark, data_dir), path)
    return find_people(spark, path)


def ordered_run_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the manifest, work list and counts in cohort and sheet order, so runs can be diffed."""
    folder = output_dir or new_scratch_path(spark, "exports")
    manifest = _build_manifest(spark, data_dir)
    study_counts = _counts(spark, data_dir)
    run_concurrently(
        spark,
        lambda: sinks.write_manifest(manifest, folder),
        lambda: sinks.write_work_list(manifest, folder),
        lambda: sinks.write_all_counts(study_counts, folder),
        lambda: sinks.write_cohort_counts(study_counts, folder),
    )
    return saved.read_exports(spark, folder)


def _build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_eagerly(queries.sample_manifest(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_eagerly(counts.study_counts(*read_study(spark, data_dir)))

"""Read the study's Parquet tables from a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.operators.matching import file_owners
from cohortqc.operators.summary import coerce_numeric

_LINES_SCHEMA = "cohort string, file_name string, line_no bigint, line string"
_SHEET_CELLS_SCHEMA = "sample_id string, age string, ancestry string, iq string"

SCHEMAS = {
    "gvcf_lines": _LINES_SCHEMA,
    "dense_lines": _LINES_SCHEMA,
    "samples": f"cohort string, row_no bigint, {_SHEET_CELLS_SCHEMA}",
    "input_files": (
        "cohort string, file_name string, size_bytes bigint, "
        "modified_at timestamp, delivered_at timestamp"
    ),
    "sheet_uploads": "cohort string, uploaded_at timestamp, line_no bigint, line string",
    "saved_manifests": (
        f"run_id bigint, {_SHEET_CELLS_SCHEMA}, cohort string, gz_file string, line_count string, "
        "note string, filtered_gz_file string"
    ),
    "run_logs": "run_id bigint, line_no bigint, line string",
    "counts_lines": "file_name string, line_no bigint, line string",
    "published_rows": f"source_file string, {_SHEET_CELLS_SCHEMA}, cohort string, het_count string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all variant files."""
    return read_table(spark, data_dir, "gvcf_lines")


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the sample sheet rows and the input file listing."""
    return read_table(spark, data_dir, "samples"), read_table(
        spark, data_dir, "input_files"
    )


def read_study(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the sample sheet rows, the input file listing and the variant file lines."""
    return *read_deliveries(spark, data_dir), read_lines(spark, data_dir)


def read_file_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched file with the first sample sheet row that matches it."""
    return file_owners(*read_deliveries(spark, data_dir))


def read_saved_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the manifests and logs of previous runs."""
    return read_table(spark, data_dir, "saved_manifests"), read_table(
        spark, data_dir, "run_logs"
    )


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published rows, casting the measure columns to numeric types."""
    return coerce_numeric(read_table(spark, data_dir, "published_rows"))

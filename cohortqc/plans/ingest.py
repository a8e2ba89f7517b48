"""Ingest variant files into splittable tables, so they are decompressed and decoded only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortqc.columns import FILE_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.functions.names import is_gzip_file
from cohortqc.operators.funnel import line_counts
from cohortqc.operators.joins import join_file_counts
from cohortqc.operators.records import decode, is_header
from cohortqc.sources.sinks import repartition_by_cohort, read_back_table, write_table
from cohortqc.sources.study import (
    list_cohort_files,
    read_variant_lines,
    load_study_from_folder,
)

LINES_TABLE = "gvcf_lines.parquet"
LOADED_FILES_TABLE = "loaded_files.parquet"
DECODED_DIR = "decoded"
CALL_COLUMNS = ["chrom", "pos", "block_end", "ref", "alt", "gt", "dp", "gq"]


def ingest_study(spark: SparkSession, input_dir: str, tables_dir: str) -> None:
    """Load a directory of cohort folders into the samples, files and lines tables.

    The file system does not record delivery times, so the modification time is used instead.
    """
    study = load_study_from_folder(spark, input_dir)
    input_files = study.files.drop("path").withColumn(
        "delivered_at", col("modified_at")
    )
    write_table(study.samples, f"{tables_dir}/samples.parquet")
    write_table(input_files, f"{tables_dir}/input_files.parquet")
    _ingest_files(study.files, tables_dir)


def ingest_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load every gzip file in the cohort folders into a lines table partitioned by cohort.

    Files need not match a sample, and no sample sheet is read. The list of loaded files, including
    empty ones, is written alongside the table. Returns the stored lines.
    """
    return _ingest_files(list_cohort_files(spark, input_dir), output_dir)


def _ingest_files(input_files: DataFrame, output_dir: str) -> DataFrame:
    gzip_files = input_files.filter(is_gzip_file())
    lines = read_variant_lines(gzip_files)
    write_table(lines, f"{output_dir}/{LINES_TABLE}", by=["cohort"])
    stored_lines = read_back_table(lines, f"{output_dir}/{LINES_TABLE}")
    write_table(
        join_file_counts(gzip_files, line_counts(stored_lines)),
        f"{output_dir}/{LOADED_FILES_TABLE}",
    )
    return stored_lines


def store_calls(
    lines: DataFrame, output_dir: str, rule: CallFilter = STANDARD_FILTER
) -> tuple[DataFrame, DataFrame]:
    """Write each record as a call with its ``outcome``, and quarantine the short lines.

    A single pass writes ``kind=calls`` and ``kind=short_lines``, each partitioned by cohort.
    Returns both stored tables. ``lines`` is counted first, so it should also be a stored table.
    """
    is_record = col("is_record")
    decoded = decode(lines.filter(~is_header())).select(
        when(is_record, "calls").otherwise("short_lines").alias("kind"),
        *FILE_KEY,
        "line_no",
        *CALL_COLUMNS,
        when(is_record, rule.outcome()).alias("outcome"),
        when(~is_record, col("line")).alias("line"),
    )
    write_table(
        repartition_by_cohort(decoded, lines),
        f"{output_dir}/{DECODED_DIR}",
        by=["kind", "cohort"],
    )
    stored_rows = read_back_table(decoded, f"{output_dir}/{DECODED_DIR}")
    calls = stored_rows.filter(col("kind") == "calls").drop("kind", "line")
    return calls, stored_rows.filter(col("kind") == "short_lines").select(
        *FILE_KEY, "line_no", "line"
    )

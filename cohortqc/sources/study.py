"""Load a study's current input from a directory tree or from ingested tables.

The layout is ``<root>/Cohort_*/``, each folder containing ``metadata.tsv`` and gzip variant files.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, pmod, xxhash64

from cohortqc.columns import FILE_KEY, SHEET_COLUMNS
from cohortqc.functions.names import SAMPLE_SHEET_NAME, in_cohort_folder
from cohortqc.operators.joins import join_lookup, filter_by_keys
from cohortqc.operators.named_cells import raise_if_rejected, parse_by_header
from cohortqc.operators.tasks import get_shuffle_partitions
from cohortqc.sources.files import list_folder, list_folders, read_sheet_records
from cohortqc.sources.split_gzip import read_numbered_lines, read_ordered_lines
from cohortqc.sources.tables import read_study
from cohortqc.workspace import checkpoint_eagerly

BUNDLES_PER_TASK = 4
MIN_BUNDLE_BYTES = 2**20


@dataclass(frozen=True)
class Study:
    """Sample sheet rows, a file listing with ``path``, and a reader for a subset of the files.

    ``lines_of`` takes rows of ``files``, preferably checkpointed, and returns those files' lines.
    """

    samples: DataFrame
    files: DataFrame
    lines_of: Callable[[DataFrame], DataFrame]


def with_relative_path(files: DataFrame) -> DataFrame:
    """Add a ``path`` column of the form ``<cohort>/<file_name>`` to a table-backed file listing."""
    return files.withColumn("path", concat_ws("/", *FILE_KEY))


def build_study(samples: DataFrame, files: DataFrame, lines: DataFrame) -> Study:
    return Study(
        samples,
        with_relative_path(files),
        lambda selected_files: filter_by_keys(lines, selected_files),
    )


def load_study_from_tables(spark: SparkSession, data_dir: str) -> Study:
    return build_study(*read_study(spark, data_dir))


def load_study_from_folder(
    spark: SparkSession, root: str, strict_quotes: bool = False
) -> Study:
    """Load a study from its directory tree. Variant files are opened lazily."""
    files = list_cohort_files(spark, root)
    return Study(read_sample_sheets(files, strict_quotes), files, scan_variant_lines)


def list_cohort_files(spark: SparkSession, root: str) -> DataFrame:
    return list_files_by_folder(spark, root, in_cohort_folder())


def list_files_by_folder(
    spark: SparkSession, root: str, is_wanted: Column
) -> DataFrame:
    """Snapshot the files directly inside the matching ``cohort`` folders, including empty files."""
    folders = list_folder(spark, root, "Input folder").withColumnRenamed(
        "name", "cohort"
    )
    entries = list_folders(folders.filter(col("is_folder") & is_wanted), ["cohort"])
    files = entries.filter(~col("is_folder")).withColumnRenamed("name", "file_name")
    return checkpoint_eagerly(
        files.select(*FILE_KEY, "path", "size_bytes", "modified_at")
    )


def read_sample_sheets(files: DataFrame, strict_quotes: bool = False) -> DataFrame:
    """Parse every listed sample sheet by header name. Raise if a sheet has no SampleID column.

    Use ``strict_quotes`` for machine-generated sheets, where paired quotes are always intentional.
    """
    sheets = files.filter(col("file_name") == SAMPLE_SHEET_NAME)
    sheets = sheets.withColumn("strict_quotes", lit(strict_quotes))
    records = checkpoint_eagerly(read_sheet_records(sheets, ["cohort", "path"]))
    parsed = parse_by_header(
        records, ["cohort", "path"], SHEET_COLUMNS, required=["sample_id"]
    )
    raise_if_rejected(parsed.refused, "path")
    return parsed.rows.select(
        "cohort", (col("line_no") - 1).alias("row_no"), *SHEET_COLUMNS
    )


def read_variant_lines(files: DataFrame) -> DataFrame:
    """Read the lines of the listed files, numbered consecutively from 1.

    Tasks read bundles of files from a single cohort, so a write partitioned by cohort produces one
    part file per bundle rather than one per cohort per task.
    """
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    bundle_bytes = max(
        total_bytes // (BUNDLES_PER_TASK * get_shuffle_partitions(files)),
        MIN_BUNDLE_BYTES,
    )
    n_bundles = (floor(F.sum("size_bytes") / bundle_bytes) + 1).alias("n_bundles")
    with_bundle_counts = join_lookup(
        files, files.groupBy("cohort").agg(n_bundles), ["cohort"]
    )
    bundled_files = with_bundle_counts.withColumn(
        "bundle", pmod(xxhash64("file_name"), "n_bundles")
    )
    return read_numbered_lines(bundled_files, FILE_KEY, by=["cohort", "bundle"])


def scan_variant_lines(files: DataFrame) -> DataFrame:
    """Read the listed files in one pass, with line numbers that are ordered but may have gaps."""
    return read_ordered_lines(files, FILE_KEY)

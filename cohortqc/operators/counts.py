"""Join samples to their per-file counters and build the six published columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from cohortqc.columns import (
    COUNTER_COLUMNS,
    COUNTS_COLUMNS,
    FILE_KEY,
    NORMAL,
    PERSON_KEY,
    PUBLISHED_COLUMNS,
    SHEET_COLUMNS,
)
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.functions.names import (
    FILTERED_FOLDER,
    base_name,
    parse_counts_dataset,
    filtered_file_name,
    parent_folder_name,
)
from cohortqc.functions.text import as_number, as_whole_number, null_if_missing
from cohortqc.operators.assignment import assign_files
from cohortqc.operators.funnel import filter_funnel, het_counts
from cohortqc.operators.joins import join_lookup, join_file_counts
from cohortqc.operators.logs import RUN_KEY, get_latest_entries, parse_log_entries
from cohortqc.operators.matching import match_samples, with_file_values
from cohortqc.operators.named_cells import ParsedDocuments, parse_by_header


def normalize_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value markers in string columns with null; add absent columns as null."""
    null_string = lit(None).cast("string")
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: null_if_missing(name) if name in existing_columns else null_string
            for name in columns
        }
    )


def cohort_table(
    samples: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    call_filter: CallFilter = STANDARD_FILTER,
) -> DataFrame:
    """Return typed sample sheet rows with ``het_count``, null unless exactly one file matches."""
    sample_counts = with_file_values(
        match_samples(samples, files), het_counts(lines, call_filter)
    )
    return cast_published_columns(sample_counts).select(*PUBLISHED_COLUMNS, "row_no")


def build_resolved_cohort_table(
    samples: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    call_filter: CallFilter = STANDARD_FILTER,
) -> DataFrame:
    """Build ``cohort_table`` from unambiguous file assignments only, adding each ID's ``status``.

    This resolves ``S1`` and ``S10`` if each has a file. If they share a single candidate file,
    neither gets a count.
    """
    assignments = assign_files(samples, files).withColumn(
        "file_name", col("forced_file")
    )
    sample_counts = with_file_values(
        join_lookup(samples, assignments, PERSON_KEY), het_counts(lines, call_filter)
    )
    return cast_published_columns(sample_counts).select(
        *PUBLISHED_COLUMNS, "row_no", "status"
    )


def cast_published_columns(df: DataFrame) -> DataFrame:
    """Cast sample sheet columns to a common schema. IDs stay strings to keep leading zeros."""
    return df.withColumns(
        {
            "sample_id": null_if_missing("sample_id"),
            "age": as_number("age"),
            "ancestry": null_if_missing("ancestry"),
            "iq": as_number("iq"),
        }
    )


def progressive_counts(matched: DataFrame, funnel: DataFrame) -> DataFrame:
    """Join each sample sheet row to its file's counters, keyed by both cohort and file name."""
    sample_counts = with_file_values(
        matched, funnel.select(*FILE_KEY, "filtered_gz_file", *COUNTER_COLUMNS)
    )
    renamed = sample_counts.withColumnRenamed("file_name", "gz_file")
    return normalize_missing(renamed, SHEET_COLUMNS).select(*COUNTS_COLUMNS, "row_no")


def study_counts(samples: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``progressive_counts`` from a study's tables without writing filtered files."""
    output_names = files.select(
        *FILE_KEY, filtered_file_name("file_name").alias("filtered_gz_file")
    )
    funnel = join_file_counts(output_names, filter_funnel(lines))
    return progressive_counts(match_samples(samples, files), funnel)


def join_latest_log_entries(
    manifest: DataFrame, log: DataFrame, run: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Join each saved manifest row to the latest log entry for its file's base name.

    Logs do not record the cohort, so files with the same base name in a run share an entry. The
    entry's output file name is returned as ``logged_gz_file``.
    """
    text_columns = [*SHEET_COLUMNS, "cohort", "gz_file", "filtered_gz_file"]
    normalized = normalize_missing(manifest, text_columns).withColumn(
        "gz_file", base_name("gz_file")
    )
    latest_entries = get_latest_entries(parse_log_entries(log), run)
    log_lookup = latest_entries.withColumnRenamed("filtered_gz_file", "logged_gz_file")
    return join_lookup(normalized, log_lookup, [*run, "gz_file"], "left")


def merge_counts(
    manifest: DataFrame, log: DataFrame, run: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return saved runs' progressive counts. A manual filtered name overrides the logged one."""
    joined = join_latest_log_entries(manifest, log, run)
    merged = joined.withColumn(
        "filtered_gz_file", coalesce("filtered_gz_file", "logged_gz_file")
    )
    return merged.select(
        *run, *COUNTS_COLUMNS, *{"row_no"}.intersection(manifest.columns)
    )


def filter_processable_rows(manifest: DataFrame) -> DataFrame:
    """Return the manifest rows to process: those marked ``NORMAL`` with a non-empty path."""
    return manifest.filter((col("note") == NORMAL) & (col("gz_file") != ""))


def with_lineage(
    paths: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Derive ``cohort``, ``file_name`` and ``output_path`` from the path in ``gz_file``."""
    cohort = parent_folder_name("gz_file")
    file_name = base_name("gz_file")
    output_path = concat_ws(
        "/", lit(FILTERED_FOLDER), cohort, filtered_file_name(file_name, call_filter)
    )
    return paths.withColumns(
        {"cohort": cohort, "file_name": file_name, "output_path": output_path}
    )


def get_work_status(manifests: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each saved run's work list, with ``done`` true for files that have a log entry."""
    logged_files = (
        parse_log_entries(logs)
        .select(*RUN_KEY, col("gz_file").alias("file_name"))
        .distinct()
    )
    work_list = with_lineage(
        filter_processable_rows(manifests).select(*RUN_KEY, "gz_file")
    )
    flagged = join_lookup(
        work_list,
        logged_files.withColumn("done", lit(True)),
        [*RUN_KEY, "file_name"],
        "left",
    )
    return flagged.fillna(False, ["done"])


def read_cohort_counts(records: DataFrame) -> ParsedDocuments:
    """The typed rows of the per-cohort counts files, by ``dataset``. Other files are ignored."""
    counts_records = records.filter(parse_counts_dataset("file_name").isNotNull())
    parsed = parse_by_header(
        counts_records, ["file_name"], PUBLISHED_COLUMNS, required=PUBLISHED_COLUMNS
    )
    typed = cast_published_columns(parsed.rows).withColumns(
        {
            "dataset": parse_counts_dataset("file_name"),
            "cohort": null_if_missing("cohort"),
            "het_count": as_whole_number("het_count"),
        }
    )
    return parsed._replace(rows=typed.select("dataset", *PUBLISHED_COLUMNS))

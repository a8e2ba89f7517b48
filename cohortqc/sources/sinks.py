"""Write the study's outputs under an output folder.

Each output is a folder written in parallel. Variant files are written under their own names;
everything else uses Spark's numbered part files. Concatenating a text output's part files in name
order gives one header followed by the rows in cohort and sheet order, so two runs can be diffed
line by line. Unless a writer takes a save mode, it overwrites its existing output. The rest of the
output folder is never modified.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    lit,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cohortqc.columns import (
    COUNTS_COLUMNS,
    FILE_KEY,
    COLUMN_HEADERS,
    MANIFEST_COLUMNS,
    PUBLISHED_COLUMNS,
    SHEET_ROW_KEY,
)
from cohortqc.functions.names import COUNTS_SUFFIX, FILTERED_FOLDER
from cohortqc.functions.text import format_tsv_cell
from cohortqc.operators.counts import filter_processable_rows
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.logs import format_log_lines
from cohortqc.operators.running import line_bucket
from cohortqc.operators.tasks import (
    get_shuffle_partitions,
    spread,
    required_task_count,
    with_salt,
)
from cohortqc.sources.files import list_folder, list_folders, rename_files
from cohortqc.sources.skipping import (
    ROWS_PER_GROUP,
    sort_by_z_order,
    data_skipping_options,
)
from cohortqc.sources.storage import list_entry_names, exists, literal_path
from cohortqc.sources.text_files import write_lines
from cohortqc.workspace import checkpoint_eagerly

# Output names, relative to the output folder.
MANIFEST_FILE = "file_check.tsv"
WORK_LIST_FILE = "gz_index.txt"
LOG_FILE = "log.txt"
ALL_COUNTS_FILE = f"all_cohorts{COUNTS_SUFFIX}"
COHORT_COUNTS_DIR = "cohort_counts"
COHORT_TABLES_DIR = "cohorts"
REPORT_DIR = "report"

ROWS_PER_PART = 500_000
COUNTS_NULL_VALUE = "NA"
ATTEMPT_FOLDER_PATTERN = "^attempt=([0-9]+)$"


def write_table(rows: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write Parquet using the existing partitioning, without a shuffle."""
    _overwrite_writer(rows, by).parquet(path)


def repartition_by_cohort(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Repartition rows derived from ``lines`` by cohort, salting the key to bound partition size.

    A write partitioned by cohort sorts all rows in each task, and a scan task can hold millions.
    """
    counts = count("*").alias("n_lines"), required_task_count().alias("n_parts")
    cohort_sizes = checkpoint_eagerly(lines.groupBy("cohort").agg(*counts))
    n_lines = cohort_sizes.agg(F.sum("n_lines")).first()[0] or 0
    salt = pmod(xxhash64("file_name", line_bucket()), "n_parts").alias("part")
    salted = join_lookup(rows, broadcast(cohort_sizes), ["cohort"], "left").select(
        *rows.columns, salt
    )
    return spread(salted, ["cohort", "part"], n_lines).drop("part")


def write_ordered_text(
    lines: DataFrame, path: str, by: Sequence[str], **options: str
) -> None:
    """Write each ``line`` sorted by ``place``. The input must be range-partitioned on that key."""
    sorted_lines = lines.sortWithinPartitions(*by, "place").select(*by, "line")
    _overwrite_writer(sorted_lines, by).options(**options).text(path)


def read_back_table(rows: DataFrame, path: str) -> DataFrame:
    """Read a table written by ``write_table``, with the schema and column order of ``rows``."""
    table = rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))
    return table.select(rows.columns)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    paths = [literal_path(path)] if exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


def write_manifest(manifest: DataFrame, output_dir: str) -> None:
    """Write the manifest as TSV, with nulls as empty strings."""
    _write_tsv(
        manifest, MANIFEST_COLUMNS, f"{output_dir}/{MANIFEST_FILE}", by=(), null=""
    )


def write_work_list(manifest: DataFrame, output_dir: str) -> None:
    """Write one path per manifest row that has a file, keeping duplicates, with no header."""
    write_paths(filter_processable_rows(manifest), f"{output_dir}/{WORK_LIST_FILE}")


def write_paths(rows: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    _write_lines(rows, col("gz_file"), path, by)


def write_log(funnel: DataFrame, output_dir: str, mode: str) -> None:
    """Write the log sorted by cohort and file name, since the last entry for a base name wins.

    Each append goes to a higher-numbered attempt folder, so the order survives copying the log.
    """
    path = f"{output_dir}/{LOG_FILE}"
    names = list_entry_names(funnel.sparkSession, path) if mode == "append" else []
    prior_attempts = (
        int(match[1])
        for name in names
        if (match := re.match(ATTEMPT_FOLDER_PATTERN, name))
    )
    sorted_funnel = funnel.orderBy(
        *(name for name in FILE_KEY if name in funnel.columns)
    )
    lines = format_log_lines(sorted_funnel).withColumn(
        "attempt", lit(max(prior_attempts, default=0) + 1)
    )
    _overwrite_writer(lines, ["attempt"]).mode(mode).text(path)


def write_filtered_files(
    kept: DataFrame, files: DataFrame, output_dir: str, mode: str
) -> None:
    """Write the ``kept`` lines for each of ``files`` as gzip to ``<cohort>/<filtered_gz_file>``."""
    relative_path = concat_ws("/", "cohort", "filtered_gz_file").alias("name")
    lines = kept.select(relative_path, "line_no", "line")
    write_lines(
        lines, f"{output_dir}/{FILTERED_FOLDER}", files.select(relative_path), mode
    )


def write_all_counts(
    counts: DataFrame, output_dir: str, by: Sequence[str] = ()
) -> None:
    """Write the progressive counts of all cohorts as one TSV, or one per ``by`` partition."""
    _write_tsv(
        counts, COUNTS_COLUMNS, f"{output_dir}/{ALL_COUNTS_FILE}", by, COUNTS_NULL_VALUE
    )


def write_cohort_counts(
    counts: DataFrame, output_dir: str, by: Sequence[str] = ()
) -> None:
    """Write the progressive counts as one TSV per cohort, keeping the Cohort column in each."""
    with_file_name = counts.filter(col("cohort").isNotNull()).withColumn(
        "file", concat("cohort", lit(COUNTS_SUFFIX))
    )
    by = [*by, "file"]
    _write_tsv(
        with_file_name,
        COUNTS_COLUMNS,
        f"{output_dir}/{COHORT_COUNTS_DIR}",
        by,
        COUNTS_NULL_VALUE,
    )


def write_cohort_tables(
    people: DataFrame,
    output_dir: str,
    dataset: str = "cohort",
    keep_others: bool = False,
    clustered: bool = False,
    rows_per_group: int = ROWS_PER_GROUP,
) -> None:
    """Write the six published columns as Parquet, one table per value of the ``dataset`` column.

    ``keep_others`` enables dynamic partition overwrite, replacing only the tables that have rows in
    ``people``. ``clustered`` adds a Z-order sort, which lets range and ID lookups skip most row
    groups. ``rows_per_group`` sets the size of those row groups.
    """
    by = ["dataset"]
    with_dataset = people.withColumn("dataset", col(dataset))
    if clustered:
        rows = sort_by_z_order(with_dataset, by)
        options = data_skipping_options(rows_per_group)
    else:
        rows = _repartition_for_write(
            _select_with_headers(with_dataset, PUBLISHED_COLUMNS, by), by
        )
        options = {}
    _overwrite_writer(rows, by, keep_others).options(**options).parquet(
        f"{output_dir}/{COHORT_TABLES_DIR}"
    )


def write_empty_cohort_tables(
    people: DataFrame, datasets: DataFrame, output_dir: str
) -> None:
    """Overwrite the table of each ``dataset`` with an empty one, in a single write.

    The Parquet writer cannot create empty partitions. As a workaround, the text writer emits the
    bytes of an empty Parquet file as one line, using the last byte as the line separator, and the
    part files are then renamed to ``.parquet``.
    """
    schema = _select_with_headers(people, PUBLISHED_COLUMNS).schema
    sink = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(schema).empty_table(), sink)
    content = sink.getvalue().to_pybytes()
    path = f"{output_dir}/{COHORT_TABLES_DIR}"
    lines = spread(datasets, ["dataset"]).withColumn(
        "line", lit(content[:-1]).cast("string")
    )
    _overwrite_writer(lines, ["dataset"], keep_others=True).text(
        path, lineSep=content[-1:].decode()
    )
    table_folders = list_folder(people.sparkSession, path).filter("is_folder")
    text_parts = list_folders(table_folders, []).filter(col("name").like("part-%.txt"))
    empty_table_parts = text_parts.filter(col("size_bytes") == len(content))
    rename_files(
        empty_table_parts.withColumn(
            "new_path", regexp_replace("path", "txt$", "parquet")
        )
    )


def _select_with_headers(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return rows.select(
        *(col(name).alias(COLUMN_HEADERS[name]) for name in columns), *by
    )


def _repartition_for_write(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition to one file per output partition, salting large ones across several tasks."""
    return spread(with_salt(rows, by, ROWS_PER_PART), [*by, "part"]).drop("part")


def _overwrite_writer(
    rows: DataFrame, by: Sequence[str] = (), keep_others: bool = False
) -> DataFrameWriter:
    """Return a writer that overrides the cluster's overwrite and ``_SUCCESS`` marker defaults."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .partitionBy(*by)
    )


def _write_tsv(
    rows: DataFrame, columns: Sequence[str], path: str, by: Sequence[str], null: str
) -> None:
    line = concat_ws("\t", *(format_tsv_cell(name, null) for name in columns))
    # Any row could be first in a part file, where readers would strip an unquoted byte order mark.
    first_cell_quoted = regexp_replace(line, r"\A[^\t]*", '"$0"')
    line = when(
        format_tsv_cell(columns[0]).startswith("\ufeff"), first_cell_quoted
    ).otherwise(line)
    _write_lines(
        rows,
        line,
        path,
        by,
        heading="\t".join(COLUMN_HEADERS[name] for name in columns),
    )


def _write_lines(
    rows: DataFrame,
    line: Column,
    path: str,
    by: Sequence[str],
    heading: str | None = None,
) -> None:
    """Write one ``line`` per row in cohort and sheet order, with an optional header.

    Rows without a ``row_no`` are sorted by their text within each cohort. The header has a null
    ``place``, so it sorts first.
    """
    sort_key = struct(*(name for name in SHEET_ROW_KEY if name in rows.columns), "line")
    lines = rows.withColumn("line", line).select(*by, sort_key.alias("place"), "line")
    partitions = (
        rows.groupBy(*by).count() if by else rows.sparkSession.range(1, numPartitions=1)
    )
    if heading:
        headers = partitions.select(*by, lit(heading).alias("line"))
        lines = lines.unionByName(headers, allowMissingColumns=True)
    if by:
        # Output partitions are written in parallel; only large ones are split into several files.
        split_key = when(col("count") > ROWS_PER_PART, col("place"))
        partitioned = join_lookup(lines, partitions, by).repartitionByRange(
            get_shuffle_partitions(rows), *by, split_key
        )
    else:
        partitioned = lines.repartitionByRange("place")
    write_ordered_text(partitioned, path, by)

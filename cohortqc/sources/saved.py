"""Read the outputs of previous runs: work lists, manifests, logs, counts and cohort tables.

Each may be a single file or a folder of part files as written by this library.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    replace,
    sort_array,
    struct,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from cohortqc.columns import (
    COUNTER_COLUMNS,
    COUNTS_COLUMNS,
    FILE_KEY,
    COLUMN_HEADERS,
    MEASURE_COLUMNS,
    PUBLISHED_COLUMNS,
)
from cohortqc.functions.names import (
    parse_counts_dataset,
    is_gzip_file,
    parent_folder_name,
)
from cohortqc.functions.text import as_number
from cohortqc.operators.counts import with_lineage
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.running import with_running_aggregates
from cohortqc.sources import sinks
from cohortqc.sources.files import (
    list_folder,
    list_folders,
    read_sheet_records,
    with_file_sizes,
)
from cohortqc.sources.parquet_stack import ParquetStack, StoredColumn
from cohortqc.sources.storage import find_first_part_file, literal_path, require_path
from cohortqc.sources.study import list_files_by_folder, read_variant_lines
from cohortqc.workspace import checkpoint_eagerly

_HEADER_TO_COLUMN = {header: name for name, header in COLUMN_HEADERS.items()}
_COHORT_TABLE_SCHEMA = (
    "SampleID string, Age double, Ancestry string, IQ double, Cohort string, Het_Count bigint, "
    "dataset string"
)


class CohortFolder(NamedTuple):
    """The unioned rows of a folder of cohort tables, and the column names found in them."""

    people: DataFrame
    column_names: set[str]


def read_work_list(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct files listed in a work list.

    Raises an error if a file is missing or two paths map to the same filtered output path.
    """
    lines = spark.read.text(literal_path(require_path(spark, path, "Work list")))
    paths = (
        lines.select(col("value").alias("gz_file"))
        .filter(col("gz_file") != "")
        .distinct()
    )
    files = checkpoint_eagerly(
        with_file_sizes(with_lineage(paths).withColumnRenamed("gz_file", "path"))
    )
    if (
        collision := files.groupBy("output_path")
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"Several paths in {path} would be written to {collision.output_path}"
        )
    return files.select(*FILE_KEY, "path", "size_bytes")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest with every column as a string."""
    return read_ordered_manifest(spark, path).drop("row_no")


def read_ordered_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_manifest``, but add ``row_no``, a sort key rather than an actual row number."""
    path = require_path(spark, path, "Manifest")
    first_part = literal_path(find_first_part_file(spark, path))
    line_ending = _detect_line_ending(spark, first_part)
    schema = _tsv_reader(spark, line_ending).csv(first_part, header=True).schema
    manifest = _read_tsv(_tsv_reader(spark, line_ending), path, schema).withColumn(
        "row_no", _place()
    )
    return manifest.withColumnsRenamed(_HEADER_TO_COLUMN)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log's lines.

    ``line_no`` is a sort key across attempts and part files, not an actual line number.
    """
    lines = spark.read.text(
        literal_path(require_path(spark, path, "Log")), recursiveFileLookup=True
    )
    attempt = regexp_extract(
        parent_folder_name("_metadata.file_path"), sinks.ATTEMPT_FOLDER_PATTERN, 1
    )
    line_no = struct(attempt.try_cast("long").alias("attempt"), _place().alias("place"))
    return lines.select(
        line_no.alias("line_no"), make_valid_utf8("value").alias("line")
    )


def read_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a run's manifest, work list and counts as ``output``, ``position`` and ``line``.

    Headers count as lines. A row with line breaks inside a quoted cell counts as one line.
    """
    names = (
        sinks.MANIFEST_FILE,
        sinks.WORK_LIST_FILE,
        sinks.ALL_COUNTS_FILE,
        sinks.COHORT_COUNTS_DIR,
    )
    paths = [literal_path(f"{output_dir}/{name}") for name in names]
    output = _partition_value(_url_decode(parent_folder_name("_metadata.file_path")))
    n_quotes = when(
        output != sinks.WORK_LIST_FILE, regexp_count("value", lit('"'))
    ).otherwise(0)
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        output.alias("output"),
        _place().alias("place"),
        "value",
        n_quotes.alias("n_quotes"),
    )

    def with_preceding_sum(df: DataFrame, name: str, value: Column) -> DataFrame:
        bucket = col("place").dropFields("row")
        aggregates = {name: (F.sum, value.cast("long"))}
        return with_running_aggregates(
            checkpoint_eagerly(df), ["output"], ["place"], bucket, aggregates
        ).fillna(0)

    lines = with_preceding_sum(lines, "quotes_before", col("n_quotes"))
    is_row_end = (col("quotes_before") + col("n_quotes")) % 2 == 0
    row_lines = sort_array(collect_list(struct("place", "value")))["value"]
    return (
        with_preceding_sum(lines, "rows_before", is_row_end)
        .groupBy("output", (col("rows_before") + 1).alias("position"))
        .agg(array_join(row_lines, "\n").alias("line"))
    )


def read_filtered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the numbered lines of all filtered files, keyed by cohort and ``filtered_gz_file``."""
    files = list_files_by_folder(spark, folder, lit(True)).filter(is_gzip_file())
    return read_variant_lines(files).withColumnRenamed("file_name", "filtered_gz_file")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read progressive counts written by this library, including any partition columns."""
    schema = StructType.fromDDL(
        ", ".join(f"{COLUMN_HEADERS[name]} string" for name in COUNTS_COLUMNS)
    )
    counts = _read_tsv(_tsv_reader(spark), path, schema, sinks.COUNTS_NULL_VALUE)
    counter_casts = {name: col(name).try_cast("long") for name in COUNTER_COLUMNS}
    return counts.withColumnsRenamed(_HEADER_TO_COLUMN).withColumns(counter_casts)


def read_counts_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a folder's per-cohort counts files, cut into cells. Finding none is an error.

    Quoted cells may hold tabs and line breaks. A folder of parts is taken to be written by a
    program, and a plain file to be open to slips of the hand; see ``sheet_records``. A later part
    of a file may repeat the heading or not.
    """
    is_counts_file = parse_counts_dataset("file_name").isNotNull()
    parts = _list_dataset_parts(
        spark, folder, "per-cohort counts files", is_counts_file, lit(True)
    )
    is_later_part = col("path") > F.min("path").over(Window.partitionBy("file_name"))
    parts = parts.withColumns(
        {
            "strict_quotes": col("name") != col("file_name"),
            "is_later_part": is_later_part,
        }
    )
    records = checkpoint_eagerly(
        read_sheet_records(parts, ["file_name", "path", "is_later_part"])
    )
    is_first_line = col("line_no") == 1
    in_later_part = col("is_later_part")
    headers = records.filter(is_first_line & ~in_later_part).selectExpr(
        "file_name", "cells AS heading"
    )
    is_repeated_header = (
        is_first_line & in_later_part & (col("cells") == col("heading"))
    )
    filtered = join_lookup(records, headers, ["file_name"]).filter(~is_repeated_header)
    return filtered.select(
        "file_name", struct("path", "line_no").alias("line_no"), "cells"
    )


def read_cohort_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read cohort tables written by this library. Filtering on ``dataset`` prunes partitions."""
    tables = spark.read.schema(_COHORT_TABLE_SCHEMA).parquet(literal_path(path))
    return tables.withColumnsRenamed(_HEADER_TO_COLUMN).select(
        "dataset", *PUBLISHED_COLUMNS
    )


def read_cohort_folder(spark: SparkSession, folder: str) -> CohortFolder:
    """Union a folder's Parquet files by column name, regardless of their writer or column types.

    Measures are cast to double, and ``source_file`` records each row's origin. Raises an error if
    the folder is missing or contains no Parquet files.
    """
    stack = _load_parquet_stack(spark, folder)
    people = stack.select(
        lambda columns: [
            _cast_published_column(name, columns) for name in PUBLISHED_COLUMNS
        ]
    )
    names = {_HEADER_TO_COLUMN.get(name, name) for name in stack.column_names()}
    return CohortFolder(people.toDF("source_file", *PUBLISHED_COLUMNS), names)


def read_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Union a folder's Parquet files by exact column name, keeping the columns of every file.

    Columns follow ``source_file`` in order of first appearance. Raises an error if the folder is
    missing or contains no Parquet files.
    """
    return _load_parquet_stack(spark, folder).table()


def _load_parquet_stack(spark: SparkSession, folder: str) -> ParquetStack:
    is_parquet = col("name").endswith(".parquet")
    return ParquetStack.of(
        _list_dataset_parts(spark, folder, "Parquet files", lit(True), is_parquet)
    )


def _cast_published_column(name: str, columns: Mapping[str, StoredColumn]) -> Column:
    """Resolve a column by header or name. Cast measures to finite doubles, others to strings."""
    value, type_name = (
        columns.get(COLUMN_HEADERS[name]) or columns.get(name) or (lit(None), "void")
    )
    if name not in MEASURE_COLUMNS:
        return value.cast("string")
    if type_name in ("int", "bigint", "double"):
        return when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))
    return as_number(value.cast("string"))


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return the line ending of a file's first line."""
    first_row = spark.read.text(path, lineSep="\n").first()
    _, carriage_return, rest = (first_row.value if first_row else "").partition("\r")
    return "\r" if rest else f"{carriage_return}\n"


def _tsv_reader(spark: SparkSession, line_ending: str = "\n") -> DataFrameReader:
    """Return a multiline TSV reader with an explicit line separator.

    Otherwise Spark infers it from each part file's first line break, even one inside a cell.
    """
    return spark.read.options(sep="\t", escape='"', multiLine=True, lineSep=line_ending)


def _read_tsv(
    reader: DataFrameReader, path: str, schema: StructType, null_value: str = ""
) -> DataFrame:
    """Read a TSV file or its part files, dropping header rows wherever they occur."""
    df = reader.schema(schema).csv(literal_path(path), nullValue=null_value)
    known_headers = [name for name in schema.names if name in _HEADER_TO_COLUMN]
    return df.filter(array(*known_headers) != lit(known_headers))


def _place() -> Column:
    """Return a sort key that orders scanned rows as they appear in the source files."""
    row_id = monotonically_increasing_id().alias("row")
    return struct("_metadata.file_name", "_metadata.file_block_start", row_id)


def _url_decode(name: Column) -> Column:
    return try_url_decode(replace(name, lit("+"), lit("%2B")))


def _partition_value(folder_name: Column) -> Column:
    """Extract the value from a partition folder name. Other names are returned unchanged."""
    value = regexp_extract(folder_name, r"(?s)\A(?:dataset|file)=(.*)", 1)
    return coalesce(when(value != "", _url_decode(value)), folder_name)


def _list_dataset_parts(
    spark: SparkSession,
    folder: str,
    description: str,
    entry_filter: Column,
    part_filter: Column,
) -> DataFrame:
    """List the files of the entries matching ``entry_filter``, with each entry's ``file_name``.

    An entry is a single file or a folder of part files. A partition folder's ``file_name`` is its
    partition value.
    """
    file_name = when(col("is_folder"), _partition_value(col("name"))).otherwise(
        col("name")
    )
    entries = (
        list_folder(spark, folder)
        .withColumn("file_name", file_name)
        .filter(entry_filter)
    )
    nested_entries = list_folders(entries.filter("is_folder"), ["file_name"])
    all_entries = entries.unionByName(
        nested_entries.filter(~col("name").rlike(r"\A[._]"))
    )
    parts = checkpoint_eagerly(all_entries.filter(~col("is_folder") & part_filter))
    if parts.isEmpty():
        raise FileNotFoundError(f"No {description} in {folder}")
    return parts

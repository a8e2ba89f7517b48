"""Parse many TSV documents at once, resolving columns by name from each document's header.

Spark's CSV source maps the columns of multiple files by position, which silently swaps them when
the headers differ. Here each document's header is reduced to the indices of the requested columns,
and those are joined back to its data lines.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    inline,
    lit,
    min_by,
    reverse,
    size,
    struct,
    when,
)

from cohortqc.columns import COLUMN_HEADERS
from cohortqc.functions.arrays import last_index
from cohortqc.functions.text import cells
from cohortqc.operators.joins import join_lookup


class ParsedDocuments(NamedTuple):
    """Parsed data rows, accepted documents, and rejected documents with ``absent_columns``."""

    rows: DataFrame
    accepted: DataFrame
    refused: DataFrame


def split_lines(lines: DataFrame) -> DataFrame:
    """Replace each raw ``line`` with a ``cells`` array, which is empty for an empty line."""
    line_cells = when(col("line") == "", array()).otherwise(cells("line"))
    return lines.withColumn("cells", line_cells).drop("line")


def parse_by_header(
    records: DataFrame,
    document_key: Sequence[str],
    columns: Sequence[str],
    required: Sequence[str],
) -> ParsedDocuments:
    """Extract ``columns`` from rows of ``line_no`` and ``cells``, using each document's header.

    For duplicate headers the last one is used. A value is null if its column is absent or its line
    is too short. Empty lines are skipped, and documents missing a required column are rejected.
    """
    index_columns = {name: f"_place_of_{name}" for name in columns}
    missing_headers = [
        when(col(index_columns[name]).isNull(), COLUMN_HEADERS[name])
        for name in required
    ]
    layouts = (
        records.groupBy(*document_key)
        .agg(
            F.min("line_no").alias("_heading_line"),
            reverse(min_by("cells", "line_no")).alias("_headings"),
        )
        .withColumns(
            {
                index_columns[name]: last_index("_headings", COLUMN_HEADERS[name])
                for name in columns
            }
        )
        .withColumn("absent_columns", concat_ws(", ", *missing_headers))
        .drop("_headings")
    )
    accepted = layouts.filter(col("absent_columns") == "")
    rejected = layouts.filter(col("absent_columns") != "")
    selected_columns = (
        get("cells", col(index_columns[name])).alias(name) for name in columns
    )
    rows = (
        join_lookup(records, accepted, document_key)
        .filter((col("line_no") > col("_heading_line")) & (size("cells") > 0))
        .select(*document_key, "line_no", *selected_columns)
    )
    return ParsedDocuments(
        rows,
        accepted.select(*document_key),
        rejected.select(*document_key, "absent_columns"),
    )


def unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot all columns after the leading ``source_file`` into one row per cell.

    Each row has ``sample_id``, a 1-based ``column_no``, ``column_name`` and a string ``value``.
    """
    names = df.columns[1:]
    values = {name: col(f"_{i}").cast("string") for i, name in enumerate(names, 1)}
    sample_id = values.get(COLUMN_HEADERS["sample_id"], lit(None).cast("string"))
    cell_structs = (
        struct(lit(i), lit(name), values[name]) for i, name in enumerate(names, 1)
    )
    return df.toDF("source_file", *(f"_{i}" for i, _ in enumerate(names, 1))).select(
        "source_file",
        sample_id.alias("sample_id"),
        inline(array(*cell_structs)).alias("column_no", "column_name", "value"),
    )


def raise_if_rejected(rejected: DataFrame, name_column: str) -> None:
    """Raise ``ValueError`` if any documents were rejected, listing each by ``name_column``."""
    details = sorted(
        f"{row[name_column]} lacks {row.absent_columns}" for row in rejected.collect()
    )
    if details:
        raise ValueError(
            "\n".join([f"{len(details)} file(s) without required columns:", *details])
        )

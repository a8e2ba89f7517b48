"""Strict parsers for manually entered text. Invalid input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    replace,
    rint,
    split,
    substring,
    transform,
    when,
)

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INTEGER_PATTERN = r"[0-9]{1,12}"
_DIGITS_PATTERN = r"[0-9]++"
_NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return col(value) if isinstance(value, str) else value


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return column(text).rlike(rf"\A{pattern}\z")


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null or a missing-value marker."""
    return column(text).isNull() | column(text).isin(*MISSING_MARKERS)


def null_if_missing(text: Column | str) -> Column:
    """Replace missing-value markers with null."""
    return when(~column(text).isin(*MISSING_MARKERS), column(text))


def as_digits(text: Column | str) -> Column:
    """Parse a string of ASCII digits, as a double to avoid integer overflow on long input."""
    return when(is_full_match(text, _DIGITS_PATTERN), column(text).try_cast("double"))


def as_integer(text: Column | str) -> Column:
    """Parse one to twelve ASCII digits as a long."""
    return when(is_full_match(text, INTEGER_PATTERN), column(text).try_cast("long"))


def as_number(text: Column | str) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``41d`` and ``NaN``."""
    value = column(text).try_cast("double")
    return when(
        is_full_match(text, _NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def as_whole_number(text: Column | str) -> Column:
    """Parse a whole number (``7.0`` becomes 7) small enough for a double to represent exactly."""
    value = as_number(text)
    return when((F.abs(value) < 1e15) & (value == rint(value)), value.try_cast("long"))


def cells(line: Column | str) -> Column:
    """Split a TSV line on every tab and unquote any quoted cells."""
    line = column(line)
    raw_cells = split(line, "\t")
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(raw_cells)


def format_tsv_cell(value: Column | str, null_value: str = "") -> Column:
    """Format a value as a TSV cell, quoting it only if it contains a tab, quote or line break."""
    text = coalesce(column(value).cast("string"), lit(null_value))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'["\t\r\n]'), quoted).otherwise(text)


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (length(cell) >= 2)
    content = substring(cell, 2, length(cell) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(cell)

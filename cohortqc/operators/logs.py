"""Format and parse the run log, which has one ``[OK] key=value ...`` line per filtered file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    struct,
    substring_index,
)

from cohortqc.columns import COUNTER_COLUMNS, COLUMN_HEADERS
from cohortqc.functions.arrays import evaluate_once
from cohortqc.functions.text import as_integer, column, null_if_missing

RUN_KEY = ("run_id",)
ENTRY_PREFIX = "[OK]"
ERROR_PREFIX = "[ERROR]"

# A key is a whole Unicode word; a value extends to the next Unicode whitespace character.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_KEY_VALUE_PATTERN = rf"(?<!{_WORD_CHAR}){_WORD_CHAR}++=[^{_WHITESPACE_CHARS}]++"


def is_loggable_name(name: Column | str) -> Column:
    """Check that a name has no whitespace, which would truncate it when the log is parsed."""
    return ~column(name).rlike(f"[{_WHITESPACE_CHARS}]")


def format_log_lines(funnel: DataFrame) -> DataFrame:
    """Format one log line per filtered file."""
    key_to_column = {"in": "file_name", "out": "filtered_gz_file"}
    key_to_column.update({COLUMN_HEADERS[name]: name for name in COUNTER_COLUMNS})
    pairs = (
        concat(lit(f"{key}="), col(name).cast("string"))
        for key, name in key_to_column.items()
    )
    return funnel.select(concat_ws(" ", lit(ENTRY_PREFIX), *pairs).alias("line"))


def parse_log_entries(log: DataFrame) -> DataFrame:
    """Parse the lines that start with ``[OK]`` and name an input file. ``log`` may be a stream.

    A repeated key keeps its last value. Counters that are absent or not integers are null.
    """
    pairs = array_join(regexp_extract_all("line", lit(_KEY_VALUE_PATTERN), 0), " ")

    def extract_value(key: str) -> Column:
        """Return the value for ``key``, or an empty string if it is absent.

        Relies on every pair being preceded by a space and no value containing one.
        """
        return substring_index(substring_index("_pairs", f" {key}=", -1), " ", 1)

    return (
        log.filter(col("line").startswith(ENTRY_PREFIX))
        .withColumn("_pairs", evaluate_once(concat(lit(" "), pairs)))
        .filter(col("_pairs").contains(" in="))
        .withColumns(
            {name: extract_value(COLUMN_HEADERS[name]) for name in COUNTER_COLUMNS}
        )
        .select(
            *log.drop("line").columns,
            extract_value("in").alias("gz_file"),
            null_if_missing(extract_value("out")).alias("filtered_gz_file"),
            *(as_integer(name).alias(name) for name in COUNTER_COLUMNS),
        )
    )


def get_latest_entries(entries: DataFrame, run: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return the latest entry per run and file. Missing values are not filled from older ones."""
    entry = struct("line_no", "filtered_gz_file", *COUNTER_COLUMNS)
    latest = entries.groupBy(*run, "gz_file").agg(F.max(entry).alias("entry"))
    return latest.select(*run, "gz_file", "entry.*")

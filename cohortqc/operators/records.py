"""Parse raw variant lines. Parsing is row-wise and runs in the same stage as the scan.

The parsers expose every field as a column; Spark prunes those that a query does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    min_by,
    regexp_extract,
    reverse,
    split,
    when,
)

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.arrays import evaluate_once, last_value
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter, line_contains_genotype
from cohortqc.functions.text import INTEGER_PATTERN, as_integer, is_full_match

# The tab-separated fields of a record, in order. Additional sample fields are ignored.
FIELDS = (
    "chrom",
    "pos",
    "id",
    "ref",
    "alt",
    "qual",
    "filter",
    "info",
    "format_keys",
    "sample",
)
CALL_KEYS = ("GT", "DP", "GQ", "AD", "MIN_DP")

_BLOCK_END_PATTERN = rf"(?:\A|;)END=({INTEGER_PATTERN})(?:;|\z)"


def is_header() -> Column:
    return col("line").startswith("#")


def with_record_fields(lines: DataFrame) -> DataFrame:
    """Add the ``FIELDS`` columns (null for headers and short lines) and columns derived from them.

    ``pos`` is null unless it is an integer, and a record with a null ``pos`` has no site. A record
    with a site is a reference block if its INFO gives a ``block_end``, and a variant otherwise.
    """
    tokens = when(~is_header(), split("line", "\t", len(FIELDS) + 1))
    n_fields = coalesce(array_size("_pieces"), lit(0))
    is_record = n_fields >= len(FIELDS)
    fields = {name: when(is_record, get("_pieces", i)) for i, name in enumerate(FIELDS)}
    has_site = is_full_match(fields["pos"], INTEGER_PATTERN)
    info = fields["info"]
    end = when(
        info.contains("END="),
        regexp_extract(info, _BLOCK_END_PATTERN, 1).try_cast("long"),
    )
    derived = {
        "pos": as_integer(fields["pos"]),
        "block_end": when(info.contains("END=") & has_site, end),
        "is_record": is_record,
        "is_variant": is_record & end.isNull() & has_site,
        "has_extra_fields": n_fields > len(FIELDS),
    }
    tokenized = lines.select("*", evaluate_once(tokens).alias("_pieces"))
    return tokenized.withColumns({**fields, **derived}).drop("_pieces")


def record_end_position() -> Column:
    """Return the end position: END for a block, otherwise the last REF base, and at least POS."""
    return greatest("pos", coalesce("block_end", col("pos") + length("ref") - 1))


def decode(lines: DataFrame) -> DataFrame:
    """Apply ``with_record_fields`` and extract ``CALL_KEYS`` as strings using each record's FORMAT.

    Keys and values are zipped to the shorter list, and a duplicate key takes its last paired value.
    ``is_uneven`` flags records where the two lists differ in length.
    """
    paired_keys = reverse(F.slice("_keys", 1, array_size("_values")))
    values = {key.lower(): last_value("_paired", "_values", key) for key in CALL_KEYS}
    return (
        with_record_fields(lines)
        .select("*", evaluate_once(split("sample", ":")).alias("_values"))
        .select("*", evaluate_once(split("format_keys", ":")).alias("_keys"))
        .select("*", evaluate_once(paired_keys).alias("_paired"))
        .withColumns(
            {**values, "is_uneven": array_size("_keys") != array_size("_values")}
        )
        .drop("_keys", "_values", "_paired")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Return the decoded records, excluding headers and short lines."""
    return decode(lines).filter("is_record")


def filter_by_genotype(lines: DataFrame, genotypes: tuple[str, ...]) -> DataFrame:
    """Return decoded records with one of ``genotypes``. A prefilter avoids parsing most others."""
    return decode(lines.filter(line_contains_genotype(genotypes))).filter(
        col("gt").isin(*genotypes)
    )


def passing_calls(lines: DataFrame, rule: CallFilter = STANDARD_FILTER) -> DataFrame:
    """Return the decoded records that pass the filter, including duplicates."""
    return filter_by_genotype(lines, rule.genotypes).filter(rule.is_supported())


def filter_valid_sites(calls: DataFrame) -> DataFrame:
    """Keep the decoded records that have a non-null ``pos``."""
    return calls.withColumn("pos", evaluate_once(col("pos"))).filter(
        col("pos").isNotNull()
    )


def distinct_passing_sites(
    lines: DataFrame, rule: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return one row per file and site with a passing call."""
    return (
        filter_valid_sites(passing_calls(lines, rule))
        .select(*FILE_KEY, *SITE_KEY)
        .distinct()
    )


def header_samples(lines: DataFrame) -> DataFrame:
    """Extract ``header_sample`` from each file's first ``#CHROM`` line, if it has one."""
    sample_name = get(split("line", "\t", len(FIELDS) + 1), FIELDS.index("sample"))
    header_lines = lines.filter(col("line").startswith("#CHROM"))
    return header_lines.groupBy(*FILE_KEY).agg(
        min_by(sample_name, "line_no").alias("header_sample")
    )


def distinct_files(lines: DataFrame) -> DataFrame:
    """Return the keys of files with at least one line, without reading the text column."""
    return lines.select(*FILE_KEY).distinct()

"""Apply the call filter to variant lines and count the records that pass each filter step.

Counts are partially aggregated to one row per file during the scan, so a large file shuffles no
more data than a small one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from cohortqc.columns import FILE_KEY
from cohortqc.functions.arrays import evaluate_once
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter, line_contains_genotype
from cohortqc.operators.records import decode, is_header, passing_calls
from cohortqc.operators.running import line_bucket, with_row_number
from cohortqc.workspace import checkpoint_eagerly

# The line outcomes included in each funnel counter.
_COUNTED_OUTCOMES = {
    "n_records": ("nocall", "gt", "dp", "gq", "pass"),
    "gt_missing": ("nocall",),
    "after_gt_het": ("dp", "gq", "pass"),
    "after_dp": ("gq", "pass"),
    "after_gq": ("pass",),
    "het_count": ("pass",),
}
FUNNEL_COUNTERS = list(_COUNTED_OUTCOMES)


def line_outcome(call_filter: CallFilter = STANDARD_FILTER) -> Column:
    """Classify a decoded line as ``header``, ``short``, or its record's call filter outcome."""
    return (
        when(col("is_record"), call_filter.outcome())
        .when(is_header(), "header")
        .otherwise("short")
    )


def with_outcome(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Add an ``outcome`` column to the lines."""
    return decode(lines).select(
        *lines.columns, evaluate_once(line_outcome(call_filter)).alias("outcome")
    )


def count_outcomes(labelled_lines: DataFrame) -> DataFrame:
    """Count each file's lines, records, no-calls and calls remaining after each filter step."""
    counters = (
        count_if(col("outcome").isin(*outcomes)).alias(name)
        for name, outcomes in _COUNTED_OUTCOMES.items()
    )
    return labelled_lines.groupBy(*FILE_KEY).agg(
        count("*").alias("line_count"), *counters
    )


def filter_funnel(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Classify raw lines and apply ``count_outcomes``. ``lines`` may be a streaming DataFrame."""
    return count_outcomes(with_outcome(lines, call_filter))


def het_counts(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Compute ``het_count`` for files with a passing call. Cheaper than the full funnel."""
    return (
        passing_calls(lines, call_filter)
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("het_count"))
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` for non-empty files, including headers and short lines."""
    return lines.groupBy(*FILE_KEY).agg(count("*").alias("line_count"))


def kept_lines(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return the header lines and passing records, unchanged."""
    candidates = lines.filter(
        is_header() | line_contains_genotype(call_filter.genotypes)
    )
    return (
        decode(candidates)
        .filter(is_header() | call_filter.passes())
        .select(*lines.columns)
    )


def filtered_variants(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return ``kept_lines`` with ``out_line_no``, the line number in the filtered file."""
    filtered = checkpoint_eagerly(kept_lines(lines, call_filter))
    numbered = with_row_number(
        filtered, "out_line_no", FILE_KEY, ["line_no"], line_bucket()
    )
    return numbered.select(*FILE_KEY, "line_no", "out_line_no", "line")

"""Heterozygous counts within target regions, for comparing files with different coverage.

A whole genome has fifty times as many calls as an exome only because more of it was sequenced.
Restricting both to the same regions makes them comparable. Calls are deduplicated to distinct sites
before the sweep over the regions, so overlapping or very long regions never cause row fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.genetics.coverage import build_coverage_track
from cohortqc.operators.intervals import covered_positions, merge_intervals
from cohortqc.operators.joins import attach_measured, join_file_counts
from cohortqc.operators.records import distinct_files, passing_calls
from cohortqc.workspace import stored

MIN_SHARE = 0.5


def shared_regions(
    lines: DataFrame,
    min_share: float = MIN_SHARE,
    call_filter: CallFilter = STANDARD_FILTER,
) -> DataFrame:
    """Return the maximal intervals well covered in at least ``min_share`` of the study's files.

    Only files with reference blocks report their coverage, so the denominator counts only those.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"A share must be above 0 and at most 1, not {min_share}")
    pooled_lines = lines.withColumns(
        {"file_name": concat_ws("/", *FILE_KEY), "cohort": lit("study")}
    )
    covered_intervals = build_coverage_track(pooled_lines, call_filter).filter(
        col("share") >= min_share
    )
    return merge_intervals(covered_intervals, ["chrom"])


def target_het_counts(
    lines: DataFrame, targets: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return each file's ``het_count`` and how many of those calls have a POS ``on_target``.

    ``targets`` has the columns ``chrom`` (named as in the files), ``start_pos`` and ``end_pos``. A
    call in several targets is counted once, and a call without a valid site is off target.
    """
    calls = stored(passing_calls(lines, call_filter).select(*FILE_KEY, *SITE_KEY))
    on_target_sites = stored(
        covered_positions(calls, targets, ["chrom"]).withColumn("inside", lit(True))
    )
    counts = (
        attach_measured(calls, on_target_sites, SITE_KEY, "left")
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("het_count"), count("inside").alias("on_target"))
    )
    return join_file_counts(distinct_files(lines), counts)

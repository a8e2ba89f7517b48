"""Build a split index for block gzip files, with the counts and line range of each split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode_outer, floor, lit, when

from cohortqc.columns import FILE_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.operators.funnel import with_outcome
from cohortqc.operators.running import with_running_aggregates
from cohortqc.sources.cohort_files import cohort_files
from cohortqc.sources.sinks import write_table
from cohortqc.sources.split_gzip import RANGE_BYTES, read_splits
from cohortqc.workspace import checkpoint_eagerly

SPLIT_INDEX = "pieces.parquet"

_COUNTERS = ["n_lines", "n_records", "het_count"]


def build_split_index(
    files: DataFrame, rule: CallFilter = STANDARD_FILTER, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per file and non-empty split, with counts of the lines that start in it.

    ``piece_no`` and ``first_line_no`` are 1-based, and the latter is null for a split that lies
    entirely within one line. ``piece_offset`` is the offset to start decompressing from. Lines are
    aggregated map-side, and the numbering comes from running totals over the splits.
    """
    splits = read_splits(files, FILE_KEY, range_bytes)
    lines = splits.select(
        *FILE_KEY, "piece_offset", explode_outer("lines").alias("line")
    )
    split_counts = (
        with_outcome(lines, rule)
        .groupBy(*FILE_KEY, "piece_offset")
        .agg(
            count("line").alias("n_lines"),
            count_if(~col("outcome").isin("header", "short")).alias("n_records"),
            count_if(col("outcome") == "pass").alias("het_count"),
        )
    )
    running_aggs = {
        "pieces_before": (F.sum, lit(1)),
        "lines_before": (F.sum, "n_lines"),
    }
    bucket = floor(col("piece_offset") / (32 * range_bytes))
    running_totals = with_running_aggregates(
        checkpoint_eagerly(split_counts),
        FILE_KEY,
        ["piece_offset"],
        bucket,
        running_aggs,
    ).fillna(0)
    return running_totals.select(
        *FILE_KEY,
        (col("pieces_before") + 1).alias("piece_no"),
        "piece_offset",
        when(col("n_lines") > 0, col("lines_before") + 1).alias("first_line_no"),
        *_COUNTERS,
    )


def scan_folder(
    spark: SparkSession,
    input_dir: str,
    cohorts: Sequence[str] | None = None,
    rule: CallFilter = STANDARD_FILTER,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Run ``build_split_index`` on every file in the folders of ``input_dir``, regardless of name.

    If ``cohorts`` is given, no other folder is listed or read.
    """
    cohort_filter = lit(True) if cohorts is None else col("cohort").isin(list(cohorts))
    return build_split_index(
        cohort_files(spark, input_dir, cohort_filter), rule, range_bytes
    )


def save_piece_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cohorts: Sequence[str] | None = None,
    rule: CallFilter = STANDARD_FILTER,
) -> None:
    """Write per-split counts of lines, records and passing calls for a directory of gzip files."""
    write_table(
        scan_folder(spark, input_dir, cohorts, rule), f"{output_dir}/{SPLIT_INDEX}"
    )

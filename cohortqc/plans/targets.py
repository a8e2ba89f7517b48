"""Find the regions shared by a study's files, and count calls in target regions."""

from pyspark.sql import SparkSession

from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.genetics.targets import MIN_SHARE, shared_regions, target_het_counts
from cohortqc.sources.bed import read_bed, write_bed
from cohortqc.sources.sinks import write_table
from cohortqc.sources.tables import read_lines
from cohortqc.workspace import stored, temporary_tables

SHARED_REGIONS = "shared_regions.bed"
TARGET_COUNTS = "target_het_counts.parquet"


def save_shared_regions(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    min_share: float = MIN_SHARE,
    rule: CallFilter = STANDARD_FILTER,
) -> None:
    """Write the regions that are well covered in at least ``min_share`` of the files, as BED."""
    with temporary_tables():
        regions = stored(shared_regions(read_lines(spark, tables_dir), min_share, rule))
        write_bed(regions, f"{output_dir}/{SHARED_REGIONS}")


def save_target_counts(
    spark: SparkSession,
    tables_dir: str,
    bed: str,
    output_dir: str,
    rule: CallFilter = STANDARD_FILTER,
) -> None:
    """Count each file's passing calls in the regions of a BED file, and save the counts as Parquet."""
    targets = read_bed(spark, bed)
    with temporary_tables():
        counts = target_het_counts(read_lines(spark, tables_dir), targets, rule)
        write_table(counts, f"{output_dir}/{TARGET_COUNTS}")

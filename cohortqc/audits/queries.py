"""Named queries that run each audit on a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.audits import deliveries, saved_runs, variant_files
from cohortqc.sources.tables import (
    read_deliveries,
    read_lines,
    read_people,
    read_saved_runs,
    read_study,
    read_table,
)


def sample_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that each sample ID matches, exposing IDs that match another sample's file."""
    return deliveries.match_samples_to_files(*read_deliveries(spark, data_dir))


def unused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered gzip files that a run would silently ignore, with the reason."""
    return deliveries.unused_files(*read_deliveries(spark, data_dir))


def cohort_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable samples in each cohort without reading any variant file."""
    return deliveries.compute_cohort_completeness(*read_deliveries(spark, data_dir))


def header_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each matched ID with its file's header to detect sample swaps and wrong matches."""
    return deliveries.check_header_identity(*read_study(spark, data_dir))


def gvcf_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the truncated, duplicate, out-of-order and multi-sample lines in each file."""
    return variant_files.audit_file_integrity(read_lines(spark, data_dir))


def identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files delivered under different names, which would double-count a person."""
    return variant_files.find_duplicate_files(read_lines(spark, data_dir))


def format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cohort's FORMAT layouts and count the calls that cannot be parsed."""
    return variant_files.profile_format_layouts(read_lines(spark, data_dir))


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved counts that may belong to another cohort because logs record only base names."""
    return saved_runs.find_file_name_collisions(*read_saved_runs(spark, data_dir))


def counts_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines in saved counts files with incomplete, invalid or increasing counters."""
    return saved_runs.find_inconsistent_counts(
        read_table(spark, data_dir, "counts_lines")
    )


def count_drift_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose heterozygous count changed between consecutive saved runs."""
    return saved_runs.detect_count_drift(*read_saved_runs(spark, data_dir))


def repeated_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sample IDs, which explain why the report has fewer distinct IDs than rows."""
    return saved_runs.find_duplicate_sample_ids(read_people(spark, data_dir))

"""Standalone queries for the operators in the five pipeline steps, run on a study's tables."""

from pyspark.sql import Column, DataFrame, SparkSession

from cohortqc.columns import COUNTER_COLUMNS, FILE_KEY, MANIFEST_COLUMNS, PERSON_KEY
from cohortqc.functions.calls import STANDARD_FILTER, is_no_call
from cohortqc.functions.names import in_cohort_folder, is_gzip_file
from cohortqc.operators import counts, funnel, logs, matching, records, summary
from cohortqc.operators.assignment import assign_files
from cohortqc.operators.joins import join_file_counts
from cohortqc.operators.logs import RUN_KEY
from cohortqc.operators.named_cells import split_lines
from cohortqc.operators.quadtree import density_cells
from cohortqc.sources.study import with_relative_path
from cohortqc.sources.tables import (
    read_deliveries,
    read_lines,
    read_people,
    read_saved_runs,
    read_study,
    read_table,
)

_CALL_COLUMNS = [*FILE_KEY, "line_no", "gt", "dp", "gq"]


def variant_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gzip files directly inside cohort folders."""
    files = with_relative_path(read_table(spark, data_dir, "input_files"))
    return files.filter(in_cohort_folder() & is_gzip_file()).select(
        *FILE_KEY, "path", "size_bytes"
    )


def variant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each variant record into its ten fields."""
    parsed = records.with_record_fields(read_lines(spark, data_dir))
    return parsed.filter("is_record").select(*FILE_KEY, "line_no", *records.FIELDS)


def genotype_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's genotype, depth and quality using its own FORMAT field."""
    return records.parse_records(read_lines(spark, data_dir)).select(*_CALL_COLUMNS)


def missing_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records without a called genotype."""
    return _filter_calls(spark, data_dir, is_no_call())


def het_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a phased heterozygous genotype."""
    return records.filter_by_genotype(
        read_lines(spark, data_dir), STANDARD_FILTER.genotypes
    ).select(*_CALL_COLUMNS)


def depth_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass the depth threshold, regardless of genotype."""
    return _filter_calls(spark, data_dir, STANDARD_FILTER.depth_passes())


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass the genotype quality threshold, regardless of genotype."""
    return _filter_calls(spark, data_dir, STANDARD_FILTER.quality_passes())


def filtered_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the filtered files: all headers and passing records, renumbered."""
    return funnel.filtered_variants(read_lines(spark, data_dir))


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each uniquely matched file."""
    samples, files, lines = read_study(spark, data_dir)
    matched_files = matching.get_uniquely_matched_files(
        matching.match_samples(samples, files), files.select(*FILE_KEY)
    )
    return join_file_counts(matched_files, funnel.line_counts(lines))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass each filter step for every file, matched or not."""
    return funnel.filter_funnel(read_lines(spark, data_dir))


def het_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passing records in each file."""
    lines = read_lines(spark, data_dir)
    return join_file_counts(records.distinct_files(lines), funnel.het_counts(lines))


def sample_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample sheet row with its file, line count and match note. Writes nothing."""
    samples, files, lines = read_study(spark, data_dir)
    file_counts = join_file_counts(with_relative_path(files), funnel.line_counts(lines))
    return matching.build_sample_manifest(
        matching.match_samples(samples, files), file_counts
    )


def progressive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample sheet row with its file names and counters, in counts file layout."""
    return counts.study_counts(*read_study(spark, data_dir)).drop("row_no")


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the cohort, base name and output path of each distinct path in saved work lists."""
    work_list = counts.filter_processable_rows(
        read_table(spark, data_dir, "saved_manifests")
    )
    return counts.with_lineage(work_list.select("gz_file").distinct())


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved manifests with missing-value markers replaced by null."""
    manifests = read_table(spark, data_dir, "saved_manifests")
    return counts.normalize_missing(manifests, [*MANIFEST_COLUMNS, "filtered_gz_file"])


def run_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved log entry into a row of counts, including superseded entries."""
    return logs.parse_log_entries(read_table(spark, data_dir, "run_logs"))


def latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log entry for each file in each saved run."""
    return logs.get_latest_entries(run_log_scan(spark, data_dir))


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each saved manifest row to the line number and counters of its latest log entry."""
    joined = counts.join_latest_log_entries(*read_saved_runs(spark, data_dir))
    return joined.select(*RUN_KEY, *PERSON_KEY, "gz_file", "line_no", *COUNTER_COLUMNS)


def coalesce_filtered_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved manifest row's filtered file name: the manual one, else the logged one."""
    merged = counts.merge_counts(*read_saved_runs(spark, data_dir))
    return merged.select(*RUN_KEY, *PERSON_KEY, "gz_file", "filtered_gz_file")


def counts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows of the saved per-cohort counts files. Nothing is written."""
    return counts.read_cohort_counts(
        split_lines(read_table(spark, data_dir, "counts_lines"))
    ).rows


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows with age, IQ and count cast to numbers, or null if invalid."""
    return read_people(spark, data_dir)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, distinct people and cohorts for the report overview."""
    return summary.dataset_overview(read_table(spark, data_dir, "published_rows"))


def cohort_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display order of the cohorts in the report."""
    return summary.cohort_order(read_table(spark, data_dir, "published_rows"))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, spread, min, max and exact quartiles per cohort and measure."""
    return summary.summarize(summary.measure_distribution(read_people(spark, data_dir)))


def cohort_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics: quartiles, whisker ends and outlier counts."""
    distribution = summary.measure_distribution(
        summary.drop_null_cohorts(read_people(spark, data_dir))
    )
    return summary.box_stats(distribution, summary.summarize(distribution))


def cohort_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people whose age, IQ or count is outside their cohort's box plot whiskers."""
    return summary.outliers(
        read_people(spark, data_dir), cohort_summary(spark, data_dir)
    )


def scatter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter plot points for count against age and count against IQ."""
    return summary.scatter_series(read_people(spark, data_dir))


def scatter_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin scatter points into quadtree cells, aggregating dense areas but not isolated points."""
    return density_cells(scatter_series(spark, data_dir))


def resolve_multiple_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a distinct file to as many IDs as possible and flag ambiguous assignments."""
    return assign_files(*read_deliveries(spark, data_dir))


def resolved_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's count from their unambiguously assigned file, even if others match."""
    return counts.build_resolved_cohort_table(*read_study(spark, data_dir))


def _filter_calls(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return genotype_fields(spark, data_dir).filter(condition)

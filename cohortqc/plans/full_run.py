"""Run all five steps as one job, from sample sheets and variant files to the report tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.operators.counts import progressive_counts, cast_published_columns
from cohortqc.operators.matching import build_sample_manifest
from cohortqc.operators.summary import coerce_numeric
from cohortqc.plans.filtering import filter_files
from cohortqc.plans.report import report
from cohortqc.plans.verify import match_study
from cohortqc.sources import sinks
from cohortqc.sources.saved import read_counts
from cohortqc.sources.study import Study, load_study_from_folder
from cohortqc.workspace import checkpoint_eagerly, run_concurrently


def run_study(
    study: Study,
    output_dir: str,
    rule: CallFilter = STANDARD_FILTER,
    resolve: bool = False,
    clustered: bool = False,
    scatter_cells: bool = False,
) -> DataFrame:
    """Write all outputs, and return the counts for all cohorts as read back from the output.

    Each matched file is read once, for both its line count and its calls, before any output is
    written, so invalid input leaves a previous run's outputs intact. Counts are joined to samples
    on cohort and file name rather than through the log, which records only base names. See
    ``verify``, ``publish`` and ``report`` for the options.
    """
    spark = study.samples.sparkSession
    matched_samples, matched_files = match_study(study, resolve)
    filtered = filter_files(matched_files, study.lines_of(matched_files), rule)
    manifest, counts = run_concurrently(
        spark,
        lambda: checkpoint_eagerly(
            build_sample_manifest(matched_samples, filtered.funnel)
        ),
        lambda: checkpoint_eagerly(
            progressive_counts(matched_samples, filtered.funnel)
        ),
    )
    people = cast_published_columns(counts)
    report_input = coerce_numeric(people, ["het_count"])
    run_concurrently(
        spark,
        lambda: filtered.write(output_dir, mode="overwrite"),
        lambda: sinks.write_manifest(manifest, output_dir),
        lambda: sinks.write_work_list(manifest, output_dir),
        lambda: sinks.write_all_counts(counts, output_dir),
        lambda: sinks.write_cohort_counts(counts, output_dir),
        lambda: sinks.write_cohort_tables(people, output_dir, clustered=clustered),
        lambda: report(report_input, output_dir, scatter_cells=scatter_cells),
    )
    return read_counts(spark, f"{output_dir}/{sinks.ALL_COUNTS_FILE}")


def run_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rule: CallFilter = STANDARD_FILTER,
    strict_quotes: bool = False,
    resolve: bool = False,
    clustered: bool = False,
    scatter_cells: bool = False,
) -> DataFrame:
    """Run all five steps on a directory of cohort folders.

    Raises an error if a matched file is corrupt or a sheet has no SampleID column.
    """
    study = load_study_from_folder(spark, input_dir, strict_quotes)
    return run_study(study, output_dir, rule, resolve, clustered, scatter_cells)

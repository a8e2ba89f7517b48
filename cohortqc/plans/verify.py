"""Step 1: match each sample sheet row to its variant file, and write the manifest and work list."""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.columns import FILE_KEY
from cohortqc.operators.assignment import resolve_samples
from cohortqc.operators.funnel import line_counts
from cohortqc.operators.joins import join_file_counts
from cohortqc.operators.matching import (
    get_uniquely_matched_files,
    match_samples,
    build_sample_manifest,
)
from cohortqc.sources.sinks import write_manifest, write_work_list
from cohortqc.sources.study import Study, load_study_from_folder
from cohortqc.workspace import checkpoint_eagerly, run_concurrently


def match_study(study: Study, resolve: bool = False) -> tuple[DataFrame, DataFrame]:
    """Return the matched sheet rows and the files to process, which are each a row's unique match.

    With ``resolve``, the files are instead those whose assignment to a sample ID is uniquely
    determined by the file names.
    """
    match_fn = resolve_samples if resolve else match_samples
    matched = checkpoint_eagerly(match_fn(study.samples, study.files))
    files = study.files.select(*FILE_KEY, "path", "size_bytes")
    return matched, checkpoint_eagerly(get_uniquely_matched_files(matched, files))


def build_manifest(study: Study, resolve: bool = False) -> DataFrame:
    """Build the manifest, reading only the uniquely matched files."""
    matched, work_list = match_study(study, resolve)
    return build_sample_manifest(
        matched, join_file_counts(work_list, line_counts(study.lines_of(work_list)))
    )


def verify(study: Study, output_dir: str, resolve: bool = False) -> DataFrame:
    """Write the manifest and the work list, and return the manifest."""
    manifest = checkpoint_eagerly(build_manifest(study, resolve))
    run_concurrently(
        manifest.sparkSession,
        lambda: write_manifest(manifest, output_dir),
        lambda: write_work_list(manifest, output_dir),
    )
    return manifest


def verify_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict_quotes: bool = False,
    resolve: bool = False,
) -> DataFrame:
    """Verify a tree of cohort folders, and write its manifest and work list."""
    return verify(
        load_study_from_folder(spark, input_dir, strict_quotes), output_dir, resolve
    )

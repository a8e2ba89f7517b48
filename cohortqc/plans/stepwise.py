"""Run the pipeline steps sequentially, passing data between them only through output files."""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.columns import PUBLISHED_COLUMNS
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.operators.counts import cast_published_columns
from cohortqc.plans.filtering import filter_work_list
from cohortqc.plans.merge import merge_files
from cohortqc.plans.publish import publish_folder
from cohortqc.plans.verify import verify_folder
from cohortqc.sources.sinks import (
    COHORT_COUNTS_DIR,
    LOG_FILE,
    MANIFEST_FILE,
    WORK_LIST_FILE,
)


def run_in_steps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rule: CallFilter = STANDARD_FILTER,
    strict_quotes: bool = False,
    resolve: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Verify, filter, merge and publish a tree of cohort folders, with each step reading from files.

    Returns the published rows. Counts are passed through the log, so files that share a base name
    all get the counts from the last cohort with that name. An empty study publishes nothing.
    """
    verify_folder(spark, input_dir, output_dir, strict_quotes, resolve)
    filter_work_list(spark, f"{output_dir}/{WORK_LIST_FILE}", output_dir, rule)
    counts = merge_files(
        spark, f"{output_dir}/{MANIFEST_FILE}", f"{output_dir}/{LOG_FILE}", output_dir
    )
    if counts.isEmpty():
        return cast_published_columns(counts).select(*PUBLISHED_COLUMNS)
    published = publish_folder(
        spark, f"{output_dir}/{COHORT_COUNTS_DIR}", output_dir, clustered
    )
    return published.select(*PUBLISHED_COLUMNS)

"""Step 3: join a manifest to the counts in its run's log, and write the progressive counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortqc.operators.counts import merge_counts
from cohortqc.operators.logs import RUN_KEY
from cohortqc.sources.saved import read_log, read_ordered_manifest
from cohortqc.sources.sinks import write_all_counts, write_cohort_counts
from cohortqc.workspace import checkpoint_eagerly, run_concurrently


def merge(
    manifests: DataFrame, logs: DataFrame, output_dir: str, run: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Write the combined and per-cohort counts for each ``run`` key, and return them."""
    counts = checkpoint_eagerly(merge_counts(manifests, logs, run))
    run_concurrently(
        counts.sparkSession,
        lambda: write_all_counts(counts, output_dir, run),
        lambda: write_cohort_counts(counts, output_dir, run),
    )
    return counts.drop("row_no")


def merge_files(
    spark: SparkSession, manifest: str, log: str, output_dir: str
) -> DataFrame:
    """Merge one run's manifest and log into progressive counts.

    Raises an error if the manifest or log is missing.
    """
    return merge(
        read_ordered_manifest(spark, manifest), read_log(spark, log), output_dir, run=()
    )

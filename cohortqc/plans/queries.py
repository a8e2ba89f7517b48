"""Entry points that run the jobs on a folder of study tables.

Each writes to ``output_dir``, which defaults to a new folder in the cluster's shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortqc.columns import FILE_KEY
from cohortqc.operators import counts, sheets
from cohortqc.operators.funnel import FUNNEL_COUNTERS
from cohortqc.operators.logs import RUN_KEY
from cohortqc.operators.named_cells import split_lines
from cohortqc.plans.corrections import SampleTable
from cohortqc.plans.filtering import filter_files
from cohortqc.plans.ingest import store_calls
from cohortqc.plans.merge import merge
from cohortqc.plans.publish import publish
from cohortqc.plans.refresh import CohortRefresh
from cohortqc.plans.report import report
from cohortqc.plans.verify import match_study, verify
from cohortqc.sources.sinks import write_cohort_tables, write_paths, write_table
from cohortqc.sources.study import load_study_from_tables
from cohortqc.sources.tables import (
    read_lines,
    read_people,
    read_saved_runs,
    read_study,
    read_table,
)
from cohortqc.workspace import checkpoint_eagerly, new_scratch_path


def cohort_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each person's well-supported heterozygous calls, and publish the result per cohort."""
    people = checkpoint_eagerly(counts.cohort_table(*read_study(spark, data_dir)))
    write_cohort_tables(people, output_dir or new_scratch_path(spark, "cohort-table"))
    return people


def verify_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the manifest: every sheet row with its matched file, line count and a note."""
    return verify(
        load_study_from_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "verify"),
    )


def resolved_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the manifest, assigning a file to an ID only if the names uniquely determine it."""
    target_dir = output_dir or new_scratch_path(spark, "verify")
    return verify(load_study_from_tables(spark, data_dir), target_dir, resolve=True)


def filter_gvcfs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter and write every matched file, and return per-file pass counts for each check."""
    study = load_study_from_tables(spark, data_dir)
    _, matched_files = match_study(study)
    filtered = filter_files(matched_files, study.lines_of(matched_files))
    filtered.write(output_dir or new_scratch_path(spark, "filter"))
    return filtered.funnel.select(*FILE_KEY, "filtered_gz_file", *FUNNEL_COUNTERS)


def merge_run_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join every saved manifest row to its run's logged counts, and write the result per run."""
    return merge(
        *read_saved_runs(spark, data_dir),
        output_dir or new_scratch_path(spark, "merge"),
    )


def publish_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the saved per-cohort counts files as Parquet, and return the published rows."""
    parsed_counts = counts.read_cohort_counts(
        split_lines(read_table(spark, data_dir, "counts_lines"))
    )
    return publish(parsed_counts, output_dir or new_scratch_path(spark, "publish"))


def cohort_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report tables, and return the summary of each measure per cohort."""
    return report(
        read_people(spark, data_dir), output_dir or new_scratch_path(spark, "report")
    )


def genotype_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all records as a calls table, each with the first check that it fails."""
    calls, _ = store_calls(
        read_lines(spark, data_dir), output_dir or new_scratch_path(spark, "calls")
    )
    return calls


def work_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each saved run's work list with completion status, and write pending paths per run."""
    work_status = checkpoint_eagerly(
        counts.get_work_status(*read_saved_runs(spark, data_dir))
    )
    target_dir = output_dir or new_scratch_path(spark, "work-list")
    write_paths(work_status.filter(~col("done")), f"{target_dir}/still_to_do", RUN_KEY)
    return work_status


def sample_sheet_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the uploaded sheet rows, parsed by column name, and write the rejected upload list."""
    uploads = sheets.read_uploads(read_table(spark, data_dir, "sheet_uploads"))
    write_table(
        uploads.refused,
        f"{output_dir or new_scratch_path(spark, 'sheets')}/refused_uploads",
    )
    return uploads.rows


def sheet_corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all uploaded corrections into the sample table, and return its current rows."""
    table = SampleTable(spark, output_dir or new_scratch_path(spark, "samples"))
    table.start(read_table(spark, data_dir, "samples"))
    table.merge(read_table(spark, data_dir, "sheet_uploads"))
    return table.current()


def incremental_cohort_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply deliveries to the stored cohort table in quarterly batches, and return the changes."""
    refresh = CohortRefresh(spark, output_dir or new_scratch_path(spark, "refresh"))
    refresh.catch_up(*read_study(spark, data_dir))
    return refresh.changes()

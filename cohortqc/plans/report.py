"""Step 5: write the tables used to render the cohort report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortqc.operators import summary
from cohortqc.operators.quadtree import density_cells
from cohortqc.operators.summary import COHORT_MEASURE_KEY
from cohortqc.sources.saved import read_cohort_folder
from cohortqc.sources.sinks import REPORT_DIR, read_back_table, write_table
from cohortqc.workspace import checkpoint_eagerly, run_concurrently


def report(
    people: DataFrame,
    output_dir: str,
    overview: DataFrame | None = None,
    scatter_cells: bool = False,
) -> DataFrame:
    """Write the overview, summary, box plot, outlier and scatter tables, and return the summary.

    ``overview`` overrides the default overview, for input files with a non-standard schema.
    ``scatter_cells`` writes a quadtree of bounded size instead of every individual scatter point.
    """
    spark = people.sparkSession
    distribution, cohort_order = run_concurrently(
        spark,
        lambda: checkpoint_eagerly(summary.measure_distribution(people)),
        lambda: summary.cohort_order(people),
    )
    stats = checkpoint_eagerly(summary.summarize(distribution))
    summary_df = stats.join(cohort_order, "cohort", "left").select(
        *COHORT_MEASURE_KEY, "cohort_order", *stats.drop(*COHORT_MEASURE_KEY).columns
    )
    points = summary.scatter_series(people)
    tables = {
        "summary": summary_df,
        "overview": summary.dataset_overview(people) if overview is None else overview,
        "box_stats": summary.box_stats(distribution, stats),
        "outliers": summary.outliers(people, stats),
        **(
            {"scatter_cells": density_cells(points)}
            if scatter_cells
            else {"scatter": points}
        ),
    }
    report_dir = f"{output_dir}/{REPORT_DIR}"
    write_jobs = (
        partial(write_table, df, f"{report_dir}/{name}") for name, df in tables.items()
    )
    run_concurrently(spark, *write_jobs)
    return read_back_table(summary_df, f"{report_dir}/summary")


def report_folder(
    spark: SparkSession, tables_dir: str, output_dir: str, scatter_cells: bool = False
) -> DataFrame:
    """Write the report tables for a folder of cohort Parquet files.

    Raises an error if the folder has no such files, or if none of them has a cohort column.
    """
    combined_df, column_names = read_cohort_folder(spark, tables_dir)
    if "cohort" not in column_names:
        raise ValueError(f"No Cohort column in the Parquet files of {tables_dir}")
    people = checkpoint_eagerly(combined_df)
    overview = summary.dataset_overview(people, len(column_names))
    if "sample_id" not in column_names:
        overview = overview.drop("n_samples")
    return report(people, output_dir, overview, scatter_cells)

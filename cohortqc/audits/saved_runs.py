"""Audits of the manifests, logs, counts files and tables written by previous runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when

from cohortqc.columns import ATTRIBUTE_COLUMNS, COUNTER_COLUMNS, PERSON_KEY
from cohortqc.functions.arrays import evaluate_once
from cohortqc.functions.names import base_name
from cohortqc.functions.text import as_integer, is_missing
from cohortqc.operators.counts import merge_counts, normalize_missing
from cohortqc.operators.logs import RUN_KEY, parse_log_entries
from cohortqc.operators.named_cells import parse_by_header, split_lines


def find_file_name_collisions(manifests: DataFrame, logs: DataFrame) -> DataFrame:
    """Return base names shared by multiple paths in a run, with a summary of their log entries."""
    collisions = (
        manifests.filter(~is_missing("gz_file"))
        .groupBy(*RUN_KEY, base_name("gz_file").alias("file_name"))
        .agg(count_distinct("gz_file").alias("n_paths"), count("*").alias("n_rows"))
        .filter(col("n_paths") > 1)
    )
    log_stats = (
        parse_log_entries(logs)
        .groupBy(*RUN_KEY, col("gz_file").alias("file_name"))
        .agg(
            count("*").alias("n_entries"),
            F.min("het_count").alias("min_het_count"),
            F.max("het_count").alias("max_het_count"),
        )
    )
    return collisions.join(log_stats, [*RUN_KEY, "file_name"], "left").fillna(
        0, ["n_entries"]
    )


def find_inconsistent_counts(counts_lines: DataFrame) -> DataFrame:
    """Return the lines of counts files whose counters the filter could not have produced."""
    columns = ["sample_id", *COUNTER_COLUMNS]
    rows = parse_by_header(
        split_lines(counts_lines), ["file_name"], columns, required=COUNTER_COLUMNS
    ).rows
    n_missing = sum(is_missing(name).cast("int") for name in COUNTER_COLUMNS)
    n_integers = sum(col(name).isNotNull().cast("int") for name in COUNTER_COLUMNS)
    n_records, after_gt, after_dp, after_gq, het_count = map(col, COUNTER_COLUMNS)
    problem = (
        when(col("n_missing") == len(COUNTER_COLUMNS), None)
        .when(col("n_missing") > 0, "INCOMPLETE")
        .when(n_integers < len(COUNTER_COLUMNS), "NOT_INTEGER")
        .when(
            (after_gt > n_records) | (after_dp > after_gt) | (after_gq > after_dp),
            "RISING",
        )
        .when(het_count != after_gq, "HET_DIFFERS")
    )
    return (
        normalize_missing(rows, ["sample_id"])
        .withColumns(
            {
                "n_missing": n_missing,
                **{name: as_integer(name) for name in COUNTER_COLUMNS},
            }
        )
        .select(
            "file_name", "line_no", "sample_id", evaluate_once(problem).alias("problem")
        )
        .filter(col("problem").isNotNull())
    )


def detect_count_drift(manifests: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the runs in which a person's ``het_count`` differs from its previous non-null value."""
    counts_per_run = (
        merge_counts(manifests, logs)
        .dropna(subset=[*PERSON_KEY, "het_count"])
        .groupBy(*PERSON_KEY, *RUN_KEY)
        .agg(F.max("het_count").alias("het_count"))
    )
    # Duplicates are aggregated above, so each window partition has at most one row per run.
    person_window = Window.partitionBy(*PERSON_KEY).orderBy(*RUN_KEY)
    previous_count = lag("het_count").over(person_window)
    return counts_per_run.select(
        *PERSON_KEY,
        *RUN_KEY,
        lag(*RUN_KEY).over(person_window).alias("previous_run_id"),
        "het_count",
        previous_count.alias("previous_het_count"),
        (col("het_count") - previous_count).alias("difference"),
    ).filter(col("difference") != 0)


def find_duplicate_sample_ids(people: DataFrame) -> DataFrame:
    """Return IDs published more than once, with counts of rows, cohorts and distinct versions."""
    people = people.filter(col("sample_id").isNotNull())
    duplicates = (
        people.groupBy("sample_id", "cohort")
        .count()
        .groupBy("sample_id")
        .agg(
            F.sum("count").alias("n_rows"),
            count("cohort").alias("n_cohorts"),
            F.max("count").alias("most_in_one_cohort"),
        )
        .filter(col("n_rows") > 1)
    )
    versions = people.select("sample_id", *ATTRIBUTE_COLUMNS, "het_count").distinct()
    return duplicates.join(
        versions.groupBy("sample_id").agg(count("*").alias("n_versions")), "sample_id"
    )

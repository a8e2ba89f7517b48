"""Consistency audits between sample sheets and delivered files."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    substring,
    when,
)

from cohortqc.columns import (
    FILE_KEY,
    MISSING,
    MULTIPLE_MATCH,
    NORMAL,
    PERSON_KEY,
    SHEET_ROW_KEY,
)
from cohortqc.functions.names import in_cohort_folder, is_gzip_file
from cohortqc.functions.text import as_number, is_missing, null_if_missing
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.matching import candidate_ids, match_samples
from cohortqc.operators.records import header_samples


def match_samples_to_files(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Return every matching (sample ID, file) pair, with match counts per ID and per file.

    ``whole_id`` is false when the ID is only a prefix of a longer ID in the file name.
    """
    candidates = candidate_ids(samples, files.select(*FILE_KEY))
    matches_per_id = (
        candidates.groupBy(*PERSON_KEY)
        .agg(count("*").alias("id_matches"))
        .join(samples.select(*PERSON_KEY).distinct(), PERSON_KEY)
    )
    char_after_id = substring("file_name", length("sample_id") + 1, 1)
    # A file matches at most one ID per character of its name, so window partitions stay small.
    return join_lookup(candidates, matches_per_id, PERSON_KEY).select(
        *PERSON_KEY,
        "file_name",
        "id_matches",
        count("*").over(Window.partitionBy(*FILE_KEY)).alias("file_claims"),
        char_after_id.isin(".", "_").alias("whole_id"),
    )


def unused_files(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Return gzip files that are not the unique match of any sample sheet row, with a ``reason``."""
    min_id_matches = (
        match_samples_to_files(samples.filter(in_cohort_folder()), files)
        .groupBy(*FILE_KEY)
        .agg(F.min("id_matches").alias("id_matches"))
    )
    cohorts_with_sheet = (
        samples.select("cohort").distinct().withColumn("has_sheet", lit(True))
    )
    reason = (
        when(~in_cohort_folder(), "NOT_A_COHORT")
        .when(col("has_sheet").isNull(), "NO_SHEET")
        .when(col("id_matches") > 1, "AMBIGUOUS")
        .when(col("id_matches").isNull(), "UNCLAIMED")
    )
    with_matches = files.filter(is_gzip_file()).join(min_id_matches, FILE_KEY, "left")
    return (
        join_lookup(with_matches, cohorts_with_sheet, ["cohort"], "left")
        .select(*FILE_KEY, "size_bytes", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def compute_cohort_completeness(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Count each cohort's sample sheet rows that have a usable file, valid attributes, and both."""
    has_file = col("note") == NORMAL
    attribute_checks = {
        "n_age": as_number("age").isNotNull(),
        "n_iq": as_number("iq").isNotNull(),
        "n_ancestry": ~is_missing("ancestry"),
    }
    return (
        match_samples(samples, files)
        .groupBy("cohort")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(null_if_missing("sample_id")).alias("n_ids"),
            count_if(col("note") == MISSING).alias("n_missing"),
            count_if(has_file).alias("n_normal"),
            count_if(col("note") == MULTIPLE_MATCH).alias("n_multiple"),
            *(
                count_if(condition).alias(name)
                for name, condition in attribute_checks.items()
            ),
            count_if(reduce(operator.and_, attribute_checks.values(), has_file)).alias(
                "n_complete"
            ),
        )
    )


def check_header_identity(
    samples: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compare each matched row's ID with the sample name on its file's first ``#CHROM`` line.

    A mismatch where ``in_sheet`` is true suggests a sample swap within the cohort.
    """
    known_ids = samples.select(
        "cohort", col("sample_id").alias("header_sample")
    ).distinct()
    status = (
        when(col("header_sample").isNull(), "NO_NAME")
        .when(col("header_sample") == col("sample_id"), "OK")
        .otherwise("MISMATCH")
    )
    matched = match_samples(samples, files).filter(col("note") == NORMAL)
    with_header = join_lookup(matched, header_samples(lines), FILE_KEY, "left")
    return join_lookup(
        with_header, known_ids.withColumn("known", lit(True)), known_ids.columns, "left"
    ).select(
        *SHEET_ROW_KEY,
        "sample_id",
        "file_name",
        "header_sample",
        status.alias("status"),
        col("known").isNotNull().alias("in_sheet"),
    )

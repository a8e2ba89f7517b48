"""Match sample sheet rows to variant files.

A file matches a row if it is in the same cohort, ends in ``.gz`` and, without that suffix, has the
row's ID as a literal prefix. So ``S1`` also matches ``S10.gvcf.gz``.

Comparing every ID with every file would be quadratic per cohort. Instead each file name is
truncated to the few ID lengths that its cohort uses, which turns prefix matching into an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from cohortqc.columns import (
    FILE_KEY,
    MISSING,
    MULTIPLE_MATCH,
    NORMAL,
    PERSON_KEY,
    SHEET_COLUMNS,
    SHEET_ROW_KEY,
)
from cohortqc.functions.names import GZIP_SUFFIX, in_cohort_folder, is_gzip_file
from cohortqc.operators.joins import join_lookup


def candidate_ids(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Generate a candidate ``sample_id`` prefix per gzip file and ID length in its cohort."""
    id_lengths = samples.select(
        "cohort", length("sample_id").alias("id_length")
    ).distinct()
    return (
        join_lookup(files.filter(is_gzip_file()), id_lengths, ["cohort"])
        .filter(col("id_length") <= length("file_name") - len(GZIP_SUFFIX))
        .withColumn("sample_id", substring("file_name", 1, col("id_length")))
        .drop("id_length")
    )


def match_note(n_matches: Column) -> Column:
    return (
        when(n_matches == 0, MISSING)
        .when(n_matches == 1, NORMAL)
        .otherwise(MULTIPLE_MATCH)
    )


def match_samples(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Match the sample sheet rows in cohort folders to files.

    Adds ``n_matches``, ``note`` and ``file_name``, which is null unless exactly one file matches.
    """
    samples = samples.filter(in_cohort_folder())
    matches_per_id = (
        candidate_ids(samples, files.select(*FILE_KEY))
        .groupBy(*PERSON_KEY)
        .agg(count("*").alias("n_matches"), F.min("file_name").alias("file_name"))
    )
    n_matches = coalesce("n_matches", lit(0))
    return join_lookup(samples, matches_per_id, PERSON_KEY, "left").withColumns(
        {
            "n_matches": n_matches,
            "note": match_note(n_matches),
            "file_name": when(n_matches == 1, col("file_name")),
        }
    )


def get_uniquely_matched_files(matched: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows of ``files`` that are the only match for at least one sample sheet row."""
    matched_keys = matched.filter(col("note") == NORMAL).select(*FILE_KEY).distinct()
    return files.join(matched_keys, FILE_KEY, "left_semi")


def file_owners(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per uniquely matched file, with the first sample sheet row matched to it."""
    first_row = min_by(struct("row_no", *SHEET_COLUMNS), "row_no")
    return (
        match_samples(samples, files)
        .filter(col("note") == NORMAL)
        .groupBy(*FILE_KEY)
        .agg(first_row.alias("owner"))
        .select(*FILE_KEY, "owner.*")
    )


def with_file_values(matched: DataFrame, file_values: DataFrame) -> DataFrame:
    """Left-join ``file_values`` to matched sample sheet rows on the file key.

    Counters are 0 for a file missing from ``file_values``. Rows without a file get nulls.
    """
    has_file = col("file_name").isNotNull()
    counters = {
        name: when(has_file, coalesce(name, lit(0)))
        for name, dtype in file_values.dtypes
        if dtype == "bigint"
    }
    return join_lookup(matched, file_values, FILE_KEY, "left").withColumns(counters)


def build_sample_manifest(matched: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Build the manifest: raw sample sheet rows with their file's ``path`` and ``line_count``."""
    file_values = file_counts.select(
        *FILE_KEY, col("path").alias("gz_file"), "line_count"
    )
    return with_file_values(matched, file_values).select(
        *SHEET_ROW_KEY, *SHEET_COLUMNS, "gz_file", "line_count", "note"
    )

"""Audits of the content of variant files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_distinct,
    count_if,
    lag,
    max_by,
    min_by,
    sha2,
    unhex,
    when,
    xxhash64,
)

from cohortqc.columns import FILE_KEY, FILE_CHROMOSOME_KEY, SITE_KEY
from cohortqc.functions.calls import is_no_call
from cohortqc.functions.text import as_digits
from cohortqc.operators.fingerprints import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    with_duplicate_groups,
)
from cohortqc.operators.joins import join_lookup, join_file_counts, filter_by_keys
from cohortqc.operators.records import is_header, parse_records, with_record_fields
from cohortqc.operators.running import line_bucket, with_row_number
from cohortqc.workspace import checkpoint_eagerly, run_concurrently

INTEGRITY_METRICS = [
    "n_headers",
    "n_short",
    "n_records",
    "late_headers",
    "extra_fields",
    "bad_positions",
    "repeated_sites",
    "out_of_order",
    "ends_short",
]


def audit_file_integrity(lines: DataFrame) -> DataFrame:
    """Count the lines in each file that the filter silently drops or accepts without validation."""
    kind = (
        when(col("is_record"), "record")
        .when(is_header(), "header")
        .when(col("line") == "", "blank")
        .otherwise("cut")
    )
    classified_lines = checkpoint_eagerly(
        with_record_fields(lines).select(
            *FILE_KEY, "line_no", kind.alias("kind"), "has_extra_fields", *SITE_KEY
        )
    )
    kind, line_no = col("kind"), col("line_no")
    file_stats = classified_lines.groupBy(*FILE_KEY).agg(
        count_if(kind == "header").alias("n_headers"),
        count_if(kind.isin("blank", "cut")).alias("n_short"),
        count_if(kind == "record").alias("n_records"),
        count_if("has_extra_fields").alias("extra_fields"),
        count_if((kind == "record") & col("pos").isNull()).alias("bad_positions"),
        F.min(when(kind == "record", line_no)).alias("first_record"),
        F.max(line_no)
        .eqNullSafe(F.max(when(kind == "cut", line_no)))
        .alias("ends_short"),
    )
    records_with_pos = classified_lines.filter(col("pos").isNotNull())
    file_stats, order_violations = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint_eagerly(file_stats),
        lambda: checkpoint_eagerly(_count_position_order_violations(records_with_pos)),
    )
    late_header_counts = (
        join_lookup(classified_lines.filter(kind == "header"), file_stats, FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(count_if(line_no > col("first_record")).alias("late_headers"))
    )
    # Duplicates are adjacent in a sorted chromosome, so only unsorted ones need a distinct count.
    unsorted_duplicate_counts = (
        filter_by_keys(
            records_with_pos,
            order_violations.filter(col("n_back") > 0),
            FILE_CHROMOSOME_KEY,
        )
        .groupBy(*FILE_CHROMOSOME_KEY)
        .agg((F.count("*") - count_distinct("pos")).alias("n_repeats"))
    )
    order_stats = (
        order_violations.join(unsorted_duplicate_counts, FILE_CHROMOSOME_KEY, "left")
        .groupBy(*FILE_KEY)
        .agg(
            F.sum(coalesce("n_repeats", "n_level")).alias("repeated_sites"),
            F.sum("n_back").alias("out_of_order"),
        )
    )
    return join_file_counts(
        join_file_counts(file_stats, late_header_counts), order_stats
    ).select(*FILE_KEY, *INTEGRITY_METRICS)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files that have the same records, in the same order, as another file.

    An order-independent checksum rules out most files without shuffling their lines. Only the
    remaining candidates have their records numbered to compute an order-dependent fingerprint.
    """
    checksums = (
        with_record_fields(lines)
        .filter("is_record")
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("n_records"), bit_xor(xxhash64("line")).alias("checksum")
        )
    )
    has_duplicate = col("group_size") > 1
    checksum_groups = with_duplicate_groups(
        checkpoint_eagerly(checksums), ["n_records", "checksum"]
    )
    candidate_records = with_record_fields(
        filter_by_keys(lines, checkpoint_eagerly(checksum_groups.filter(has_duplicate)))
    ).filter("is_record")
    digests = checkpoint_eagerly(
        candidate_records.select(
            *FILE_KEY, "line_no", unhex(sha2("line", 256)).alias("digest")
        )
    )
    file_fingerprints = (
        with_row_number(digests, "record_no", FILE_KEY, ["line_no"], line_bucket())
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("n_records"), *fingerprint("record_no", "digest"))
    )
    return (
        with_duplicate_groups(file_fingerprints, ["n_records", *FINGERPRINT_COLUMNS])
        .filter(has_duplicate)
        .select(
            *FILE_KEY,
            col("first.cohort").alias("first_cohort"),
            col("first.file_name").alias("first_file"),
            "group_size",
            "n_records",
        )
    )


def profile_format_layouts(lines: DataFrame) -> DataFrame:
    """Count records with a missing or invalid GT, DP or GQ per cohort and FORMAT layout."""
    problems = {
        "n_uneven": col("is_uneven"),
        "n_nocall": is_no_call(),
        "n_bad_dp": as_digits("dp").isNull(),
        "n_bad_gq": as_digits("gq").isNull(),
    }
    problem_counts = (
        count_if(condition).alias(name) for name, condition in problems.items()
    )
    per_file = (
        parse_records(lines)
        .groupBy(*FILE_KEY, "format_keys")
        .agg(F.count("*").alias("n"), *problem_counts)
    )
    return per_file.groupBy("cohort", "format_keys").agg(
        F.sum("n").alias("n_records"),
        F.count("*").alias("n_files"),
        *(F.sum(name).alias(name) for name in problems),
    )


def _count_position_order_violations(records: DataFrame) -> DataFrame:
    """Count decreasing and repeated positions between consecutive records per file and chromosome.

    Violations are counted within each bucket of lines first, then across bucket boundaries.
    """
    within_bucket_window = Window.partitionBy(*FILE_CHROMOSOME_KEY, "bucket").orderBy(
        "line_no"
    )
    cross_bucket_window = Window.partitionBy(*FILE_CHROMOSOME_KEY).orderBy("bucket")
    counts = {
        "n_back": count_if(col("step") < 0),
        "n_level": count_if(col("step") == 0),
    }
    return (
        records.withColumn("bucket", line_bucket())
        .withColumn("step", col("pos") - lag("pos").over(within_bucket_window))
        .groupBy(*FILE_CHROMOSOME_KEY, "bucket")
        .agg(
            min_by("pos", "line_no").alias("first_pos"),
            max_by("pos", "line_no").alias("last_pos"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn(
            "step", col("first_pos") - lag("last_pos").over(cross_bucket_window)
        )
        .groupBy(*FILE_CHROMOSOME_KEY)
        .agg(*((F.sum(name) + count).alias(name) for name, count in counts.items()))
    )

"""Site-level statistics: sharing, call rates, density and comparisons between individuals.

A file is a carrier of a site if it has a passing call there. Duplicates are collapsed before the
first shuffle. Per-site statistics are aggregated and joined back, so no task collects all carriers
of a site.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lit,
    min_by,
    sequence,
    sqrt,
    try_divide,
    when,
)

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter, is_no_call
from cohortqc.functions.text import as_number, is_missing
from cohortqc.operators.joins import join_lookup, attach_measured, join_file_counts
from cohortqc.operators.records import (
    decode,
    distinct_files,
    distinct_passing_sites,
    filter_valid_sites,
    passing_calls,
)
from cohortqc.operators.running import with_row_number
from cohortqc.workspace import checkpoint_eagerly

MAX_RARE_CARRIERS = 10
COMMON_FREQUENCY_DENOMINATOR = 20
MAX_NO_CALL_RATE_DENOMINATOR = 10
PLAUSIBLE_IQ_RANGE = (0, 250)


def compute_het_density_windows(
    lines: DataFrame,
    step: int = 250_000,
    steps_per_window: int = 4,
    call_filter: CallFilter = STANDARD_FILTER,
) -> DataFrame:
    """Count each cohort's passing calls, sites and files in sliding windows.

    Calls are pre-aggregated per step, by site and by file, before being exploded into windows.
    A file's step is assigned only to windows that do not contain its previous step. Each file thus
    appears once per window, so a plain count replaces a distinct count of file names.
    """
    step_key = ["cohort", "chrom", "step"]
    step_counts = (
        filter_valid_sites(passing_calls(lines, call_filter))
        .select(*FILE_KEY, *SITE_KEY, floor(col("pos") / step).alias("step"))
        .groupingSets(
            [[*step_key, "pos"], [*step_key, "file_name"]],
            *step_key,
            "pos",
            "file_name",
        )
        .count()
    )
    previous_step = lag("step").over(
        Window.partitionBy("file_name", "cohort", *SITE_KEY).orderBy("step")
    )
    first_step = greatest(
        col("step") - steps_per_window + 1, col("previous") + 1, lit(0)
    )
    window_starts = sequence(first_step * step, col("step") * step, lit(step))
    windows = (
        step_counts.withColumn("previous", previous_step)
        .withColumn("window_start", explode(window_starts))
        .groupBy("cohort", "chrom", "window_start")
        .agg(
            F.sum(when(col("pos").isNotNull(), col("count"))).alias("n_calls"),
            F.count("pos").alias("n_sites"),
            F.count("file_name").alias("n_files"),
        )
    )
    cohort_sizes = (
        distinct_files(lines).groupBy("cohort").agg(F.count("*").alias("cohort_files"))
    )
    return join_lookup(windows, cohort_sizes, ["cohort"]).select(
        *windows.columns, (col("n_calls") / col("cohort_files")).alias("calls_per_file")
    )


def count_hets_after_call_rate_filter(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return per-file counts, excluding sites with a no-call rate above 10% across files."""
    call_attempts = checkpoint_eagerly(
        filter_valid_sites(decode(lines))
        .filter(col("block_end").isNull())
        .groupBy(*FILE_KEY, *SITE_KEY)
        .agg(
            bool_and(is_no_call()).alias("failed"),
            count_if(call_filter.passes()).alias("passing"),
        )
    )
    low_call_rate_sites = (
        call_attempts.groupBy(*SITE_KEY)
        .agg(
            (count_if("failed") * MAX_NO_CALL_RATE_DENOMINATOR > F.count("*")).alias(
                "is_bad"
            )
        )
        .filter("is_bad")
    )
    is_retained = col("is_bad").isNull()
    counts = (
        attach_measured(
            call_attempts, checkpoint_eagerly(low_call_rate_sites), SITE_KEY, "left"
        )
        .groupBy(*FILE_KEY)
        .agg(
            count_if(is_retained).alias("n_tried"),
            count_if(is_retained & col("failed")).alias("n_failed"),
            F.sum(when(is_retained, col("passing"))).alias("het_count"),
            F.sum(when(~is_retained, col("passing"))).alias("het_removed"),
        )
    )
    has_low_call_rate = col("n_failed") * MAX_NO_CALL_RATE_DENOMINATOR > col("n_tried")
    return join_file_counts(distinct_files(lines), counts).withColumn(
        "low_call_rate", has_low_call_rate
    )


def compute_het_sharing_spectrum(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Break down each file's site count by the number of carriers per site."""
    file_sites = checkpoint_eagerly(distinct_passing_sites(lines, call_filter))
    n_carriers = col("holders")
    # Most sites are private, so excluding them keeps the lookup table small.
    shared_sites = (
        file_sites.groupBy(*SITE_KEY, "cohort")
        .count()
        .groupBy(*SITE_KEY)
        .agg(F.sum("count").alias("holders"), F.count("*").alias("n_cohorts"))
        .filter(n_carriers > 1)
    )
    counts = (
        join_lookup(file_sites, shared_sites, SITE_KEY, "left")
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("n_sites"),
            count_if(n_carriers.isNull()).alias("n_private"),
            count_if(n_carriers <= MAX_RARE_CARRIERS).alias("n_rare"),
            count_if(n_carriers > MAX_RARE_CARRIERS).alias("n_common"),
            count_if(col("n_cohorts") == 1).alias("n_cohort_only"),
        )
    )
    return join_file_counts(distinct_files(lines), counts)


def compute_ancestry_site_frequencies(
    file_metadata: DataFrame,
    lines: DataFrame,
    call_filter: CallFilter = STANDARD_FILTER,
) -> DataFrame:
    """Compute the carrier frequency of each common site in every reported ancestry."""
    samples = checkpoint_eagerly(
        file_metadata.filter(~is_missing("ancestry")).select(*FILE_KEY, "ancestry")
    )
    n_samples, n_ancestries = samples.agg(
        F.count("*"), count_distinct("ancestry")
    ).first()
    ancestry_sizes = samples.groupBy("ancestry").agg(F.count("*").alias("n_people"))
    ancestries = with_row_number(ancestry_sizes, "ancestry_no", [], ["ancestry"])
    carrier_counts = (
        attach_measured(distinct_passing_sites(lines, call_filter), samples, FILE_KEY)
        .groupBy(*SITE_KEY, "ancestry")
        .agg(F.count("*").alias("n_holders"))
    )
    site_ancestry_grid = (
        carrier_counts.groupBy(*SITE_KEY)
        .agg(F.sum("n_holders").alias("all_holders"))
        .filter(col("all_holders") * COMMON_FREQUENCY_DENOMINATOR >= n_samples)
        .select(
            *SITE_KEY, explode(sequence(lit(1), lit(n_ancestries))).alias("ancestry_no")
        )
    )
    labeled_grid = join_lookup(site_ancestry_grid, ancestries, ["ancestry_no"])
    n_carriers = coalesce("n_holders", lit(0))
    return join_lookup(
        labeled_grid, carrier_counts, [*SITE_KEY, "ancestry"], "left"
    ).select(
        *SITE_KEY,
        "ancestry",
        "n_people",
        n_carriers.alias("n_holders"),
        (n_carriers / col("n_people")).alias("het_share"),
    )


def compute_site_iq_association(
    file_metadata: DataFrame,
    lines: DataFrame,
    min_group_size: int = 5,
    call_filter: CallFilter = STANDARD_FILTER,
) -> DataFrame:
    """Compute Student's t-statistic for the IQ of carriers versus non-carriers at each site.

    Only carriers are aggregated per site. Non-carrier statistics are derived by subtracting from
    the overall totals.
    """
    iq_scores = file_metadata.select(*FILE_KEY, as_number("iq").alias("iq"))
    samples = checkpoint_eagerly(
        iq_scores.filter(col("iq").between(*PLAUSIBLE_IQ_RANGE))
    )
    overall = _summarize_iq(samples)
    n_carriers = col("n_holders")
    carrier_mean = col("mean_holders")
    n_noncarriers = overall.n - n_carriers
    site_stats = (
        attach_measured(distinct_passing_sites(lines, call_filter), samples, FILE_KEY)
        .groupBy(*SITE_KEY)
        .agg(
            F.count("*").alias("n_holders"),
            avg("iq").alias("mean_holders"),
            F.min("iq").alias("lowest"),
            F.max("iq").alias("highest"),
        )
        .filter((n_carriers >= min_group_size) & (n_noncarriers >= min_group_size))
    )
    mean_diff = (carrier_mean - overall.mean) * overall.n / n_noncarriers
    weight = n_carriers / overall.n * n_noncarriers
    pooled_variance = (overall.squares - weight * mean_diff**2) / (overall.n - 2)
    # Both groups have zero variance only if there is a single distinct score, or two scores that
    # the site separates perfectly.
    n_same_score = when(col("lowest") == overall.lowest, overall.n_lowest).otherwise(
        overall.n - overall.n_lowest
    )
    is_separated = (col("lowest") == col("highest")) & (n_carriers == n_same_score)
    has_zero_variance = (
        is_separated if overall.n_scores == 2 else lit(overall.n_scores < 2)
    )
    t_value = when(
        ~has_zero_variance, try_divide(mean_diff, sqrt(pooled_variance / weight))
    )
    return site_stats.select(
        *SITE_KEY,
        n_carriers,
        n_noncarriers.alias("n_others"),
        carrier_mean,
        (carrier_mean - mean_diff).alias("mean_others"),
        t_value.alias("t_value"),
    )


def _summarize_iq(samples: DataFrame) -> Row:
    """Return one row of overall IQ summary statistics, all zero if the input is empty."""
    iq, count = col("iq"), col("count")
    mean = samples.agg(avg(iq)).first()[0] or 0.0
    overall = (
        samples.groupBy(iq)
        .count()
        .agg(
            F.sum(count).alias("n"),
            lit(mean).alias("mean"),
            F.sum(count * (iq - mean) ** 2).alias("squares"),
            F.count("*").alias("n_scores"),
            F.min(iq).alias("lowest"),
            min_by(count, iq).alias("n_lowest"),
        )
    )
    return overall.fillna(0).first()

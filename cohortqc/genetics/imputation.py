"""Impute missing genotypes from people with the same alleles at nearby markers.

Common sites serve as markers, and the two on either side of a site are its flanking markers. A
file's dosages at those markers form one of 256 *patterns*. Any number of files therefore aggregates
to a count and a sum per site and pattern, which avoids pairwise comparisons between files.

Patterns are not materialized for every file and site. A file's dosages for a *segment* of markers
(the ``stretch`` column) are bit-packed into one integer, from which the pattern of any site in that
segment is extracted on demand.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    sequence,
    shiftright,
    try_divide,
    when,
)

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.genetics.doses import doses, aggregate_site_dosages
from cohortqc.genetics.sites import COMMON_FREQUENCY_DENOMINATOR
from cohortqc.operators.joins import join_lookup, attach_measured
from cohortqc.operators.records import distinct_files
from cohortqc.operators.running import position_bucket, with_running_aggregates
from cohortqc.workspace import checkpoint_eagerly, stored

FLANKS_PER_SIDE = 2
# Factors applied to another file's weight per mismatched allele and per missing flanking dosage.
MISMATCH_WEIGHT = 0.05
UNKNOWN_WEIGHT = 0.5

# Groups sites with the same flanking markers: a single marker, or all sites between two markers.
_CONTEXT_KEY = ["chrom", "markers_before", "is_marker"]
_UNKNOWN_DOSAGE_CODE = 3
_SEGMENT_KEY = ["chrom", "stretch"]
# A bigint holds 32 two-bit dosages: a segment's markers plus the flanking markers at both ends.
_MARKERS_PER_SEGMENT = 32 - 2 * FLANKS_PER_SIDE


def impute_dosages(lines: DataFrame) -> DataFrame:
    """Return the expected ``dosage`` for each missing genotype, or null if all files are missing it.

    The estimate is the mean dosage of the files that match the target file at the flanking markers.
    The similarity-weighted mean over all files is added as one pseudo-observation to smooth the
    estimates for rare patterns.
    """
    sparse_dosages = stored(doses(lines))
    n_files = distinct_files(lines).count()
    sites = _index_sites_by_marker(sparse_dosages, n_files)
    target_sites = sites.filter(col("n_known") < n_files).drop("n_known")
    target_sites = target_sites.withColumn(
        "stretch", _segment_index(col("markers_before"))
    )
    packed_dosages = stored(_pack_dosages(sparse_dosages, sites, target_sites))
    target_dosages = join_lookup(
        attach_measured(sparse_dosages, target_sites, SITE_KEY),
        packed_dosages,
        [*FILE_KEY, *_SEGMENT_KEY],
        "left",
    )
    target_dosages = stored(
        target_dosages.fillna(0, ["doses"]).select(
            *FILE_KEY, *SITE_KEY, "dose", _flank_pattern()
        )
    )
    missing_calls = target_dosages.filter(isnull("dose")).withColumnRenamed(
        "pattern", "own"
    )

    weight, is_match = _pattern_similarity(col("own"), col("pattern"))
    n_known = col("n_known")
    dosage_sum = col("total")
    weighted_mean = try_divide(F.sum(weight * dosage_sum), F.sum(weight * n_known))
    dosage = (F.sum(is_match * dosage_sum) + weighted_mean) / (
        F.sum(is_match * n_known) + 1
    )
    estimates = (
        missing_calls.select(*SITE_KEY, "own")
        .distinct()
        .join(
            _aggregate_dosages_by_pattern(
                target_dosages, packed_dosages, target_sites, n_files
            ),
            SITE_KEY,
        )
        .groupBy(*SITE_KEY, "own")
        .agg(F.round(dosage, 12).alias("dosage"))
    )
    return join_lookup(missing_calls, estimates, [*SITE_KEY, "own"], "left").select(
        *FILE_KEY, *SITE_KEY, "dosage"
    )


def _index_sites_by_marker(sparse_dosages: DataFrame, n_files: int) -> DataFrame:
    is_marker = (
        (col("n_carriers") * COMMON_FREQUENCY_DENOMINATOR >= n_files)
        .cast("int")
        .alias("is_marker")
    )
    sites = checkpoint_eagerly(
        aggregate_site_dosages(sparse_dosages, n_files).select(
            *SITE_KEY, "n_known", is_marker
        )
    )
    running_aggs = {"markers_before": (F.sum, "is_marker")}
    return stored(
        with_running_aggregates(
            sites, ["chrom"], ["pos"], position_bucket(), running_aggs
        ).fillna(0)
    )


def _segment_index(marker_index: Column) -> Column:
    return floor(marker_index / _MARKERS_PER_SEGMENT)


def _pack_dosages(
    sparse_dosages: DataFrame, sites: DataFrame, target_sites: DataFrame
) -> DataFrame:
    """Bit-pack each file's marker dosages into one ``doses`` value per segment, two bits per marker.

    Only segments that contain a target site are packed, and all-zero values are omitted.
    """
    marker_index = col("markers_before")
    segments = sequence(
        _segment_index(marker_index - FLANKS_PER_SIDE),
        _segment_index(marker_index + FLANKS_PER_SIDE),
    )
    slot = marker_index - col("stretch") * _MARKERS_PER_SEGMENT + FLANKS_PER_SIDE
    marker_slots = (
        sites.filter("is_marker = 1")
        .withColumn("stretch", explode(segments))
        .join(target_sites.select(*_SEGMENT_KEY).distinct(), _SEGMENT_KEY, "left_semi")
        .select(*SITE_KEY, "stretch", slot.cast("int").alias("slot"))
    )
    dosage_bits = expr(f"bigint(coalesce(dose, {_UNKNOWN_DOSAGE_CODE})) << (2 * slot)")
    marker_dosages = attach_measured(
        sparse_dosages, checkpoint_eagerly(marker_slots), SITE_KEY
    )
    return marker_dosages.groupBy(*FILE_KEY, *_SEGMENT_KEY).agg(
        bit_or(dosage_bits).alias("doses")
    )


def _flank_pattern() -> Column:
    """Extract a context's ``pattern``, two bits per flanking marker, from its segment's ``doses``."""
    first_slot = col("markers_before") % _MARKERS_PER_SEGMENT
    left_bits, right_bits = (
        call_function("shiftright", "doses", (2 * slot).cast("int"))
        for slot in (first_slot, first_slot + FLANKS_PER_SIDE + col("is_marker"))
    )
    patterns_per_side = 4**FLANKS_PER_SIDE
    pattern = (
        left_bits.bitwiseAND(patterns_per_side - 1)
        + right_bits.bitwiseAND(patterns_per_side - 1) * patterns_per_side
    )
    return pattern.cast("int").alias("pattern")


def _aggregate_dosages_by_pattern(
    target_dosages: DataFrame,
    packed_dosages: DataFrame,
    target_sites: DataFrame,
    n_files: int,
) -> DataFrame:
    """Compute the count and sum of non-missing dosages per target site and ``pattern``."""
    contexts = target_sites.select(*_CONTEXT_KEY, "stretch").distinct()
    patterns = join_lookup(
        packed_dosages.drop(*FILE_KEY), contexts, _SEGMENT_KEY
    ).select(*_CONTEXT_KEY, _flank_pattern())
    pattern_counts = patterns.groupBy(*_CONTEXT_KEY, "pattern").count()
    # Files with no packed row have pattern 0: add all files to it, then subtract those counted above.
    all_file_counts = target_sites.select(
        *_CONTEXT_KEY, lit(0), lit(n_files)
    ).distinct()
    negated_counts = pattern_counts.select(*_CONTEXT_KEY, lit(0), -col("count"))
    group_sizes = (
        pattern_counts.union(all_file_counts)
        .union(negated_counts)
        .groupBy(*_CONTEXT_KEY, "pattern")
    )
    group_sizes = group_sizes.agg(F.sum("count").alias("n_files"))
    dosage_stats = target_dosages.groupBy(*SITE_KEY, "pattern").agg(
        count_if(isnull("dose")).alias("n_unknown"), F.sum("dose").alias("total")
    )
    pattern_stats = (
        join_lookup(target_sites, group_sizes, _CONTEXT_KEY)
        .join(dosage_stats, [*SITE_KEY, "pattern"], "left")
        .fillna(0)
    )
    return pattern_stats.withColumn("n_known", col("n_files") - col("n_unknown"))


def _pattern_similarity(
    target_pattern: Column, donor_pattern: Column
) -> tuple[Column, Column]:
    """Return the donor pattern's weight and a 0/1 flag for matching all non-missing target dosages."""
    factors = []
    for flank in range(2 * FLANKS_PER_SIDE):
        target_dosage, donor_dosage = (
            shiftright(pattern, 2 * flank) % 4
            for pattern in (target_pattern, donor_pattern)
        )
        factors.append(
            when(target_dosage == _UNKNOWN_DOSAGE_CODE, 1.0)
            .when(donor_dosage == _UNKNOWN_DOSAGE_CODE, UNKNOWN_WEIGHT)
            .otherwise(F.pow(MISMATCH_WEIGHT, F.abs(target_dosage - donor_dosage)))
        )
    weight = math.prod(factors)
    return weight, (weight == 1).cast("int")

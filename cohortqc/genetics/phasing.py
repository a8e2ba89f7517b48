"""Phase unphased heterozygous calls using the haplotypes of phased samples.

Sites carried by several phased samples form a scaffold, which is split into short overlapping
windows. Within a window a haplotype is a small bitmask, so Spark can aggregate any number of
samples into haplotype counts and deduplicate any number of unphased files into distinct genotype
patterns. Each haplotype pair consistent with a pattern is weighted by the product of its
frequencies, which gives the probability that a heterozygous site is in trans with the previous one.
Running aggregates along each chromosome then chain these links into phased genotypes.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    nanvl,
    posexplode,
    sequence,
    struct,
    when,
)

from cohortqc.columns import FILE_KEY, FILE_CHROMOSOME_KEY, SITE_KEY
from cohortqc.functions.calls import (
    ANY_HET,
    HOM_ALT,
    PHASED_HET,
    STANDARD_FILTER,
    UNPHASED_HET,
    CallFilter,
    alleles_differ,
)
from cohortqc.operators.funnel import het_counts
from cohortqc.operators.joins import (
    join_lookup,
    attach_measured,
    join_file_counts,
    filter_by_keys,
)
from cohortqc.operators.records import decode, distinct_files
from cohortqc.operators.running import (
    position_bucket,
    with_row_number,
    with_running_aggregates,
)
from cohortqc.operators.tasks import spread, repartition_and_group
from cohortqc.workspace import checkpoint_eagerly, stored

WINDOW_SITES = 12
WINDOW_STEP = 4
WINDOWS_PER_STRETCH = 2**14
MIN_PHASED_CARRIERS = 2
# Per-site probability that a haplotype differs from the reference haplotype it descends from.
MISMATCH_RATE = 0.01
MIN_CONFIDENCE = 0.9

_HAPLOTYPE_MASKS = np.arange(2**WINDOW_SITES)
_WINDOW_KEY = ["chrom", "window"]
_LINKS_SCHEMA = (
    "chrom string, window bigint, het bigint, hom bigint, p_opposite array<double>"
)


def phase_calls(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return one row per unphased heterozygous record, with its most likely ``phased_gt``.

    ``phased_gt`` is null if the phased samples do not link the call to any other call in its file,
    for example at a private site or when the call has a second ALT allele.

    ``confidence`` is the probability that the phase is correct relative to the previous
    heterozygous scaffold site; it is null for the first call in a chain. ``phase_set`` is the start
    position of the unbroken chain of confident links leading to the call. As with the VCF PS field,
    phase is undefined between a call that starts a set and earlier calls. ``is_supported`` is true
    if the call meets the filter's depth and quality thresholds.
    """
    non_ref_calls = decode(lines).filter(
        col("gt").isin(*PHASED_HET, *HOM_ALT) | _is_unphased()
    )
    calls = checkpoint_eagerly(
        non_ref_calls.select(
            *FILE_KEY,
            "line_no",
            *SITE_KEY,
            "gt",
            (_is_unphased() & call_filter.is_supported())
            .eqNullSafe(True)
            .alias("is_supported"),
        )
    )
    n_calls = calls.count()
    phases = _propagate_phase(
        _link_het_sites(calls, _select_scaffold_sites(calls, n_calls), n_calls)
    )
    calls_with_phase = join_lookup(
        calls.filter(_is_unphased()), phases, [*FILE_KEY, *SITE_KEY], "left"
    )
    calls_with_phase = calls_with_phase.withColumn(
        "phase", when(col("gt").isin(*UNPHASED_HET), col("phase"))
    )
    return calls_with_phase.select(
        *FILE_KEY, "line_no", *SITE_KEY, "gt", "phase.*", "is_supported"
    )


def count_hets_after_phasing(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return each file's het count before and after adding newly phased supported calls.

    ``n_left_unphased`` counts the supported calls that could not be phased.
    """
    # Materialize each step so no task holds the hash tables and sort buffers of several at once.
    supported_calls = phase_calls(lines, call_filter).filter("is_supported")
    phasing_counts = (
        stored(supported_calls.select(*FILE_KEY, "phased_gt", "confidence"))
        .groupBy(*FILE_KEY)
        .agg(
            count("phased_gt").alias("n_gained"),
            count_if(col("confidence") >= MIN_CONFIDENCE).alias("n_confident"),
            count_if(isnull("phased_gt")).alias("n_left_unphased"),
        )
    )
    files = distinct_files(lines)
    for counts in (het_counts(lines, call_filter), phasing_counts):
        files = join_file_counts(stored(files), stored(counts))
    return files.withColumn("phased_het_count", col("het_count") + col("n_gained"))


def _is_unphased() -> Column:
    return col("gt").contains("/") & alleles_differ()


def _select_scaffold_sites(calls: DataFrame, n_calls: int) -> DataFrame:
    """Select the sites carried by enough phased files, numbered from 1 on each chromosome."""
    phased_files = checkpoint_eagerly(
        distinct_files(calls.filter(col("gt").isin(*PHASED_HET)))
    )
    carrier_sites = filter_by_keys(
        calls.filter(col("pos").isNotNull()), phased_files
    ).select(*FILE_KEY, *SITE_KEY)
    sites = (
        spread(carrier_sites, [*SITE_KEY, *FILE_KEY], n_calls)
        .groupBy(*SITE_KEY)
        .agg(count_distinct(*FILE_KEY).alias("n_carriers"))
        .filter(col("n_carriers") >= MIN_PHASED_CARRIERS)
    )
    numbered_sites = with_row_number(
        sites, "site_no", ["chrom"], ["pos"], position_bucket()
    )
    return checkpoint_eagerly(numbered_sites.select(*SITE_KEY, "site_no"))


def _link_het_sites(calls: DataFrame, scaffold: DataFrame, n_calls: int) -> DataFrame:
    """Return the het sites in windows with an unphased call, with their mean ``p_opposite``."""
    windows = checkpoint_eagerly(
        _build_window_masks(attach_measured(calls, scaffold, SITE_KEY), n_calls)
    )
    het = col("het")
    hom = col("hom")
    alt_first = col("first")
    bit_index = col("place")
    haplotype_counts = (
        windows.filter(col("unphased") == 0)
        .select(
            *_WINDOW_KEY,
            explode(array(hom + alt_first, hom + het - alt_first)).alias("haplotype"),
        )
        .groupBy(*_WINDOW_KEY, "haplotype")
        .count()
    )
    targets = windows.filter(col("unphased") > 0)
    pattern_key = [*_WINDOW_KEY, "het", "hom"]
    scoring_input = (
        targets.select(*pattern_key)
        .distinct()
        .unionByName(haplotype_counts, True)
        .fillna(0)
    )
    links = repartition_and_group(scoring_input, _WINDOW_KEY).applyInPandas(
        _score_haplotype_pairs, _LINKS_SCHEMA
    )
    sites = (
        join_lookup(targets, links, pattern_key)
        .select(*targets.columns, posexplode("p_opposite").alias("place", "chance"))
        .filter(bit_get(het, bit_index) == 1)
        .groupBy(
            *FILE_CHROMOSOME_KEY,
            (col("window") * WINDOW_STEP + bit_index + 1).alias("site_no"),
            (bit_get("unphased", bit_index) == 1).alias("is_unphased"),
            (bit_get(alt_first, bit_index) == 1).alias("alt_first"),
        )
        .agg(avg(nanvl("chance", lit(None))).alias("p_opposite"))
    )
    return join_lookup(sites, scaffold, ["chrom", "site_no"])


def _build_window_masks(calls: DataFrame, n_calls: int) -> DataFrame:
    """Build bitmasks of the ``het``, ``hom``, ``unphased`` and 1|0 sites per file and window.

    Calls are repartitioned by file and bucket of windows (``stretch``) to bound the rows per task.
    They are exploded into their windows only after the shuffle.
    """
    last_window = floor((col("site_no") - 1) / WINDOW_STEP)
    first_window = greatest(last_window - WINDOW_SITES // WINDOW_STEP + 1, lit(0))
    site_bit = expr(f"shiftleft(1L, int(site_no - 1 - window * {WINDOW_STEP}))")

    def genotype_mask(*genotypes: str) -> Column:
        return bit_or(when(col("gt").isin(*genotypes), site_bit).otherwise(0))

    def window_bucket(window: Column) -> Column:
        return floor(window / WINDOWS_PER_STRETCH)

    buckets = explode(sequence(window_bucket(first_window), window_bucket(last_window)))
    bucketed_calls = calls.select(
        *FILE_CHROMOSOME_KEY, "site_no", "gt", buckets.alias("stretch")
    )
    return (
        spread(bucketed_calls, [*FILE_CHROMOSOME_KEY, "stretch"], n_calls)
        .withColumn("window", explode(sequence(first_window, last_window)))
        .filter(window_bucket(col("window")) == col("stretch"))
        .groupBy(*FILE_KEY, *_WINDOW_KEY, "stretch")
        .agg(
            genotype_mask(*ANY_HET).alias("het"),
            genotype_mask(*HOM_ALT)
            .bitwiseAND(bitwise_not(genotype_mask(*ANY_HET)))
            .alias("hom"),
            genotype_mask(*UNPHASED_HET).alias("unphased"),
            genotype_mask("1|0").alias("first"),
        )
        .drop("stretch")
    )


def _score_haplotype_pairs(window: pd.DataFrame) -> pd.DataFrame:
    """Compute ``p_opposite`` for each genotype pattern in one window.

    Rows with a positive ``count`` are reference haplotypes; the rest are the patterns to score.
    """
    haplotypes = window[window["count"] > 0]
    patterns = window[window["count"] == 0]
    probabilities = np.full((len(patterns), WINDOW_SITES), np.nan)
    if len(haplotypes):
        frequencies = _smooth_frequencies(
            np.bincount(
                haplotypes["haplotype"], haplotypes["count"], len(_HAPLOTYPE_MASKS)
            )
        )
        hom_masks = patterns["hom"].to_numpy()[:, None]
        for het_mask, rows in patterns.groupby("het").indices.items():
            het_indices = np.flatnonzero((het_mask >> np.arange(WINDOW_SITES)) & 1)
            submasks = _HAPLOTYPE_MASKS[(_HAPLOTYPE_MASKS & ~het_mask) == 0]
            weights = (
                frequencies[hom_masks[rows] | submasks]
                * frequencies[hom_masks[rows] | (het_mask ^ submasks)]
            )
            is_opposite = np.diff((submasks[:, None] >> het_indices) & 1) != 0
            probabilities[np.ix_(rows, het_indices[1:])] = (
                weights @ is_opposite / weights.sum(1)[:, None]
            )
    p_opposite = pd.Series(list(probabilities), patterns.index, object)
    return patterns[[*_WINDOW_KEY, "het", "hom"]].assign(p_opposite=p_opposite)


def _smooth_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Smooth haplotype frequencies with weights that decay exponentially with Hamming distance."""
    for bit_index in range(WINDOW_SITES):
        frequencies = (
            frequencies
            + MISMATCH_RATE * frequencies[_HAPLOTYPE_MASKS ^ (1 << bit_index)]
        )
    return frequencies


def _propagate_phase(sites: DataFrame) -> DataFrame:
    """Propagate ``phase`` along each chain of linked sites, dropping unlinked sites.

    A chain starts at a phased site, or where the link probability is missing or equal to 0.5.
    """
    is_link = col("is_unphased") & (F.round("p_opposite", 9) != 0.5)
    p_opposite = when(is_link, col("p_opposite"))
    pos = col("pos")
    confidence = greatest(p_opposite, 1 - p_opposite)
    links = checkpoint_eagerly(
        sites.withColumns(
            {
                "confidence": confidence,
                "flips": coalesce(p_opposite > 0.5, "alt_first").cast("int"),
                "starts_chain": when(p_opposite.isNull(), pos),
                "starts_set": when(
                    p_opposite.isNull() | (confidence < MIN_CONFIDENCE), pos
                ),
            }
        )
    )
    start_aggs = {"chain": (F.max, "starts_chain"), "phase_set": (F.max, "starts_set")}
    links_with_starts = with_running_aggregates(
        links, FILE_CHROMOSOME_KEY, ["pos"], position_bucket(), start_aggs
    ).withColumns(
        {
            name: coalesce(start_column, name)
            for name, (_, start_column) in start_aggs.items()
        }
    )
    flip_aggs = {"earlier_flips": (F.sum, "flips")}
    size_aggs = {"chain_size": (F.sum, lit(1))}
    chain_key = [*FILE_CHROMOSOME_KEY, "chain"]
    chains = with_running_aggregates(
        links_with_starts,
        chain_key,
        ["pos"],
        position_bucket(),
        flip_aggs,
        overall=size_aggs,
    )
    alt_first = (coalesce("earlier_flips", lit(0)) + col("flips")) % 2 == 1
    phased_gt = when(alt_first, "1|0").otherwise("0|1").alias("phased_gt")
    phase = struct(phased_gt, "phase_set", "confidence").alias("phase")
    return chains.filter("chain_size > 1").select(*FILE_KEY, *SITE_KEY, phase)

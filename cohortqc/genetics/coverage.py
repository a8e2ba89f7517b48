"""Interval analyses along chromosomes: coverage, runs of homozygosity and reference blocks.

Blocks are never exploded into positions or range-joined to the sites they contain. Each analysis is
a sweep line partitioned by position range, so its cost depends only on the number of records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
)

from cohortqc.columns import FILE_KEY, FILE_CHROMOSOME_KEY, SITE_KEY
from cohortqc.functions.arrays import evaluate_once
from cohortqc.functions.calls import (
    ANY_HET,
    HOM_ALT,
    HOM_REF,
    STANDARD_FILTER,
    CallFilter,
    alleles_differ,
    is_no_call,
)
from cohortqc.operators.joins import join_lookup, filter_by_keys
from cohortqc.operators.records import decode, filter_valid_sites
from cohortqc.operators.running import position_bucket, with_running_aggregates
from cohortqc.workspace import checkpoint_eagerly

# Blocks are split at multiples of 2**SEGMENT_BITS, up to a cap far beyond any chromosome's length.
SEGMENT_BITS = 23
MAX_SEGMENT_INDEX = 511


def compute_het_rate_per_callable_base(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Compute heterozygous sites per megabase of callable sequence for each file with blocks."""
    file_totals = (
        _make_intervals_disjoint(_get_callable_intervals(lines, call_filter))
        .groupBy(*FILE_KEY)
        .agg(
            F.sum(greatest(col("end") - col("reach"), lit(0))).alias("callable_bases"),
            count_if("is_het").alias("het_sites"),
            bool_or("has_block").alias("has_block"),
        )
    )
    het_rate = try_divide(1e6 * col("het_sites"), "callable_bases")
    return (
        file_totals.filter("has_block")
        .drop("has_block")
        .withColumn("het_per_mb", het_rate)
    )


def build_coverage_track(
    lines: DataFrame, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Return each cohort's maximal intervals with a constant, nonzero number of callable files.

    Only files with blocks are included: ``n_files`` is the callable count and ``share`` is its
    fraction of the included files. Each file's intervals are made disjoint and converted to +1/-1
    events. Events that cancel out do not create a breakpoint.
    """
    intervals = checkpoint_eagerly(
        _make_intervals_disjoint(
            _get_callable_intervals(lines, call_filter).drop("is_het")
        )
    )
    files_with_blocks = checkpoint_eagerly(
        intervals.filter("has_block").select(*FILE_KEY).distinct()
    )
    boundary_events = (
        struct((col(boundary) + 1).alias("pos"), lit(delta).alias("step"))
        for boundary, delta in (("reach", 1), ("end", -1))
    )
    breakpoints = (
        filter_by_keys(intervals.filter(col("end") > col("reach")), files_with_blocks)
        .select("cohort", "chrom", inline(array(*boundary_events)))
        .groupBy("cohort", *SITE_KEY)
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    running_aggs = {"start_pos": (F.max, "pos"), "n_files": (F.sum, "step")}
    coverage = with_running_aggregates(
        breakpoints, ["cohort", "chrom"], ["pos"], position_bucket(), running_aggs
    )
    covered_intervals = coverage.filter(col("n_files") > 0)
    return join_lookup(
        covered_intervals, files_with_blocks.groupBy("cohort").count(), ["cohort"]
    ).select(
        "cohort",
        "chrom",
        "start_pos",
        (col("pos") - 1).alias("end_pos"),
        "n_files",
        (col("n_files") / col("count")).alias("share"),
    )


def find_homozygosity_runs(
    lines: DataFrame, min_sites: int = 8, call_filter: CallFilter = STANDARD_FILTER
) -> DataFrame:
    """Find maximal runs of at least ``min_sites`` consecutive well-supported homozygous sites."""
    sites = (
        filter_valid_sites(decode(lines))
        .filter(col("block_end").isNull() & call_filter.is_supported())
        .groupBy(*FILE_KEY, *SITE_KEY)
        .agg(F.max(alleles_differ().cast("int")).alias("is_het"))
        .filter(col("is_het").isNotNull())
    )
    running_aggs = {"run": (F.sum, "is_het")}
    return (
        with_running_aggregates(
            sites, FILE_CHROMOSOME_KEY, ["pos"], position_bucket(), running_aggs
        )
        .filter(col("is_het") == 0)
        .groupBy(*FILE_CHROMOSOME_KEY, coalesce("run", lit(0)).alias("run"))
        .agg(
            F.min("pos").alias("start_pos"),
            F.max("pos").alias("end_pos"),
            count("*").alias("n_sites"),
        )
        .filter(col("n_sites") >= min_sites)
        .drop("run")
    )


def count_site_genotypes(lines: DataFrame) -> DataFrame:
    """Count files by genotype at each variant site, treating a covering reference block as ``0/0``.

    Each file's reference blocks are converted to +1/-1 events, whose running sum along a chromosome
    is the number of files covering a site. Covering files that also have their own record at the
    site are subtracted to avoid double counting.
    """
    gt = col("gt")
    is_block = col("block_end").isNotNull()
    count_columns = ["n_hom_ref", "n_het", "n_hom_alt", "n_other"]
    genotype_code = (
        when(gt.isin(*HOM_REF), 0).when(gt.isin(*ANY_HET), 1).when(gt.isin(*HOM_ALT), 2)
    )
    intervals = (
        _split_blocks_by_segment(filter_valid_sites(decode(lines)))
        .filter(~is_block | gt.isin(*HOM_REF))
        .groupBy(*FILE_KEY, *SITE_KEY)
        .agg(
            F.max("block_end").alias("end"),
            max_by(genotype_code.otherwise(3), when(~is_block, col("line_no"))).alias(
                "call"
            ),
        )
    )
    position_counts = (
        _build_coverage_events(_make_intervals_disjoint(intervals))
        .groupBy(*SITE_KEY)
        .agg(
            F.sum("step").alias("step"),
            count_if("in_own_block").alias("in_own_block"),
            *(
                count_if(col("call") == code).alias(name)
                for code, name in enumerate(count_columns)
            ),
        )
    )
    coverage = with_running_aggregates(
        checkpoint_eagerly(position_counts),
        ["chrom"],
        ["pos"],
        position_bucket(),
        {"open": (F.sum, "step")},
    )
    block_hom_ref = coalesce("open", lit(0)) + col("step") - col("in_own_block")
    hom_ref, het, hom_alt, other = map(col, count_columns)
    n_alleles = 2 * (hom_ref + het + hom_alt)
    alt_freq = try_divide(het + 2 * hom_alt, n_alleles)
    return (
        coverage.filter(hom_ref + het + hom_alt + other > 0)
        .withColumn("n_hom_ref", hom_ref + block_hom_ref)
        .select(
            *SITE_KEY,
            *count_columns,
            alt_freq.alias("alt_freq"),
            try_divide(het, n_alleles * alt_freq * (1 - alt_freq)).alias("het_excess"),
        )
    )


def _get_callable_intervals(lines: DataFrame, call_filter: CallFilter) -> DataFrame:
    """Return one row per file and site that has a block or a callable record.

    ``end`` is the end of the callable interval starting at that site, or null if there is none.
    """
    is_block = col("block_end").isNotNull()
    depth = coalesce(when(is_block, col("min_dp")), "dp")
    is_callable = (
        ~is_no_call() & call_filter.depth_passes(depth) & call_filter.quality_passes()
    )
    return (
        _split_blocks_by_segment(filter_valid_sites(decode(lines)))
        .withColumn("is_good", evaluate_once(is_callable))
        .filter(is_block | col("is_good"))
        .groupBy(*FILE_KEY, *SITE_KEY)
        .agg(
            F.max(when(col("is_good"), coalesce("block_end", "pos"))).alias("end"),
            bool_or(col("is_good") & ~is_block & call_filter.genotype_passes()).alias(
                "is_het"
            ),
            bool_or(is_block).alias("has_block"),
        )
    )


def _segment_index(position: Column | str) -> Column:
    return least(shiftright(position, SEGMENT_BITS), lit(MAX_SEGMENT_INDEX))


def _split_blocks_by_segment(calls: DataFrame) -> DataFrame:
    """Split the few blocks that cross a segment boundary so segments can be processed independently."""
    block_end = col("block_end")
    segment = col("segment")
    last_segment = _segment_index(greatest("pos", block_end))
    segment_end = shiftleft(segment + 1, SEGMENT_BITS) - 1
    return (
        calls.withColumn("block_end", evaluate_once(block_end))
        .withColumn("segment", explode(sequence(_segment_index("pos"), last_segment)))
        .withColumns(
            {
                "pos": greatest("pos", shiftleft(segment, SEGMENT_BITS)),
                "block_end": when(segment < last_segment, segment_end).otherwise(
                    block_end
                ),
            }
        )
    )


def _make_intervals_disjoint(intervals: DataFrame) -> DataFrame:
    """Add a ``reach`` column that makes each file's ``[pos, end]`` intervals disjoint.

    ``reach`` is the last position covered by earlier intervals, or ``pos - 1`` if that is greater,
    so each row contributes only ``(reach, end]``. ``end`` may be null. There is one row per
    position, so the segment length bounds the size of a window partition.
    """
    segment_window = Window.partitionBy(
        *FILE_CHROMOSOME_KEY, _segment_index("pos")
    ).orderBy("pos")
    max_previous_end = F.max("end").over(
        segment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn("reach", greatest(max_previous_end, col("pos") - 1))


def _build_coverage_events(intervals: DataFrame) -> DataFrame:
    """Explode each row into up to three events: its call and the start and end of its added coverage."""
    pos = col("pos")
    end = col("end")
    reach = col("reach")

    def make_event(
        position: Column, delta: int, call=None, in_own_block=False
    ) -> Column:
        fields = {
            "pos": position,
            "step": delta,
            "call": call,
            "in_own_block": in_own_block,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    call_event = make_event(pos, 0, col("call"), greatest(reach, end) >= pos)
    events = array(
        when(col("call").isNotNull(), call_event),
        when(end > reach, make_event(reach + 1, 1)),
        when(end > reach, make_event(end + 1, -1)),
    )
    return intervals.select("chrom", inline(events)).filter(pos.isNotNull())

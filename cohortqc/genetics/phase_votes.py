"""Phase heterozygous calls by majority vote of phased files, and measure the switch error rate.

Two adjacent calls in a file are cis if their ALT alleles are on the same haplotype, and trans
otherwise. Every other file that is phased at both sites casts a vote; ties resolve to cis. A file's
own vote is excluded (leave-one-out), so its known phase can be used to validate the result.

Votes are counted once per distinct site pair, using bitmasks of 64 files each. Links are chained
with running sums, so no task has to hold a whole chromosome or all the carriers of a site.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    shiftright,
    split_part,
    struct,
    when,
)

from cohortqc.columns import FILE_KEY, FILE_CHROMOSOME_KEY, SITE_KEY
from cohortqc.functions.calls import ANY_HET, alleles_differ
from cohortqc.operators.joins import join_lookup, attach_measured
from cohortqc.operators.records import decode, distinct_files, filter_valid_sites
from cohortqc.operators.running import (
    position_bucket,
    with_row_number,
    with_running_aggregates,
)
from cohortqc.workspace import checkpoint_eagerly, stored

_SITE_PAIR_KEY = ["chrom", "previous", "pos"]
_SEGMENT_KEY = [*FILE_CHROMOSOME_KEY, "anchor"]


def phase_by_votes(lines: DataFrame) -> DataFrame:
    """Return every heterozygous call with its ``phased_gt`` and ``blind_gt``.

    ``phased_gt`` preserves a call's existing phase. ``blind_gt`` is inferred from the votes alone,
    ignoring the file's own phase. Calls at duplicate sites or with alleles other than 0 and 1 are
    left unlinked, and their inferred genotype lists the lower allele first.
    """
    variants = filter_valid_sites(decode(lines)).filter(isnull("block_end"))
    calls = stored(variants.select(*FILE_KEY, "line_no", *SITE_KEY, "gt"))
    phases = _orient_to_anchors(_add_vote_scores(_link_adjacent_hets(calls)))
    separator = when(col("gt").contains("|"), "|").otherwise("/")
    first_allele, second_allele = (
        split_part("gt", separator, lit(index)) for index in (1, 2)
    )
    is_ascending = first_allele.try_cast("long") < second_allele.try_cast("long")
    original = concat_ws("|", first_allele, second_allele)
    swapped = concat_ws("|", second_allele, first_allele)

    def format_genotype(side_column: str) -> Column:
        keeps_order = is_ascending == (coalesce(side_column, lit(0)) == 0)
        return when(keeps_order, original).otherwise(swapped)

    phased_gt = when(separator == "|", col("gt")).otherwise(format_genotype("side"))
    return (
        join_lookup(
            calls.filter(alleles_differ()), phases, [*FILE_KEY, *SITE_KEY], "left"
        )
        .withColumns(
            {"phased_gt": phased_gt, "blind_gt": format_genotype("blind_side")}
        )
        .drop("side", "blind_side")
    )


def count_switch_errors(lines: DataFrame) -> DataFrame:
    """Count each cohort's adjacent phased pairs and the switch errors the votes make on them."""
    variants = filter_valid_sites(decode(lines)).filter(isnull("block_end"))
    phased_pairs = _add_vote_scores(_link_adjacent_hets(variants)).filter(
        col("own_vote") != 0
    )
    is_switched = (col("score") < 0) != (col("own_vote") < 0)
    return phased_pairs.groupBy("cohort").agg(
        count("*").alias("n_pairs"),
        count_if(is_switched).alias("n_switched"),
        avg(is_switched.cast("int")).alias("switch_error"),
    )


def _link_adjacent_hets(calls: DataFrame) -> DataFrame:
    """Link each 0/1 call that is its file's only record at a site to the ``previous`` such call.

    ``side`` is 1 for ``1|0``, 0 for ``0|1`` and null if unphased. ``anchor`` is the last phased
    position before the call. ``own_vote`` is 1 if the file has the pair in cis, -1 if in trans,
    and 0 if unknown.
    """
    pos, side = col("pos"), col("side")
    unique_hets = (
        calls.groupBy(*FILE_KEY, *SITE_KEY)
        .agg(
            count("*").alias("n_records"), F.max(_het_genotype_code()).alias("spelling")
        )
        .filter((col("n_records") == 1) & (col("spelling") > 0))
        .select(
            *FILE_KEY,
            *SITE_KEY,
            when(col("spelling") <= 2, col("spelling") - 1).alias("side"),
        )
    )
    preceding_aggs = {
        "last": (F.max, struct(pos, side)),
        "anchor": (F.max, when(side >= 0, pos)),
    }
    return stored(
        with_running_aggregates(
            unique_hets, FILE_CHROMOSOME_KEY, ["pos"], position_bucket(), preceding_aggs
        ).select(
            *unique_hets.columns,
            "anchor",
            col("last.pos").alias("previous"),
            coalesce(1 - 2 * F.abs(side - col("last.side")), lit(0)).alias("own_vote"),
        )
    )


def _het_genotype_code() -> Column:
    """Encode ``gt`` as 1 or 2 for phased heterozygotes, 3 or 4 for unphased ones, otherwise 0."""
    return array_position(lit(list(ANY_HET)), col("gt"))


def _add_vote_scores(links: DataFrame) -> DataFrame:
    """Add each link's leave-one-out vote ``score``, from -1 (certain trans) to 1 (certain cis)."""
    own_vote = col("own_vote")
    score = (col("margin") - own_vote) / (col("n_voters") - F.abs(own_vote) + 1)
    links_with_votes = join_lookup(links, _tally_votes(links), _SITE_PAIR_KEY, "left")
    return links_with_votes.select(
        *links.columns, coalesce(score, lit(0)).alias("score")
    )


def _tally_votes(links: DataFrame) -> DataFrame:
    """Compute ``n_voters`` and ``margin`` (cis minus trans votes) per pair of adjacent sites."""
    phased = links.dropna(subset="side")
    numbered_files = checkpoint_eagerly(
        with_row_number(distinct_files(phased), "file_no", [], FILE_KEY)
    )
    file_bit = expr("shiftleft(1L, int(file_no % 64))")
    masks = stored(
        attach_measured(phased, numbered_files, FILE_KEY)
        .groupBy(*SITE_KEY, shiftright("file_no", 6).alias("word"))
        .agg(
            bit_or(file_bit).alias("phased"),
            bit_or(file_bit * col("side")).alias("sides"),
        )
    )
    voter_mask = col("phased").bitwiseAND(col("phased_before"))
    trans_mask = voter_mask.bitwiseAND(col("sides").bitwiseXOR(col("sides_before")))
    previous_masks = masks.toDF(
        "chrom", "previous", "word", "phased_before", "sides_before"
    )
    return (
        _join_rarer_site_words(links.select(*_SITE_PAIR_KEY).dropna().distinct(), masks)
        .join(masks, [*SITE_KEY, "word"])
        .join(previous_masks, ["chrom", "previous", "word"])
        .groupBy(*_SITE_PAIR_KEY)
        .agg(
            F.sum(bit_count(voter_mask)).alias("n_voters"),
            F.sum(bit_count(voter_mask) - 2 * bit_count(trans_mask)).alias("margin"),
        )
    )


def _join_rarer_site_words(pairs: DataFrame, masks: DataFrame) -> DataFrame:
    """Join each site pair to every bitmask ``word`` of its rarer site.

    Using the rarer site limits join fan-out, because a common site has many rare neighbours.
    """
    word_counts = masks.groupBy(*SITE_KEY).count()
    pairs_with_counts = join_lookup(
        join_lookup(pairs, word_counts, SITE_KEY),
        word_counts.toDF(*_SITE_PAIR_KEY[:2], "count_before"),
        _SITE_PAIR_KEY[:2],
    )
    is_rarer = col("count") <= col("count_before")
    rarer_pos = when(is_rarer, col("pos")).otherwise(col("previous")).alias("rarer")
    words = masks.select("chrom", col("pos").alias("rarer"), "word")
    return join_lookup(
        pairs_with_counts.select(*_SITE_PAIR_KEY, rarer_pos), words, ["chrom", "rarer"]
    )


def _orient_to_anchors(links: DataFrame) -> DataFrame:
    """Chain the links into each call's ``blind_side``, then orient it to the flanking phased calls.

    If the phased calls at the two ends of a segment conflict with the chain, the segment's
    lowest-confidence link is flipped.
    """
    flips = (col("score") < 0).cast("int")
    preceding_aggs = {"flips": (F.sum, flips)}
    chained = with_running_aggregates(
        stored(links), FILE_CHROMOSOME_KEY, ["pos"], position_bucket(), preceding_aggs
    )
    blind_side = (coalesce("flips", lit(0)) + flips) % 2
    correction = F.abs(col("side") - blind_side)
    chained = stored(
        chained.withColumns({"blind_side": blind_side, "turn": correction})
    )
    anchors = chained.dropna(subset="side").select(*FILE_CHROMOSOME_KEY, "pos", "turn")
    segments = (
        chained.groupBy(*_SEGMENT_KEY)
        .agg(
            F.min(struct(F.abs("score"), "pos"))["pos"].alias("weakest"),
            F.max("turn").alias("last_turn"),
        )
        .join(anchors.toDF(*_SEGMENT_KEY, "first_turn"), _SEGMENT_KEY, "left")
    )
    left_correction = when(col("pos") < col("weakest"), col("first_turn"))
    corrected_side = col("blind_side") + coalesce(
        left_correction, "last_turn", "first_turn", lit(0)
    )
    calls_with_segments = join_lookup(chained, segments, _SEGMENT_KEY)
    return calls_with_segments.select(
        *FILE_KEY, *SITE_KEY, (corrected_side % 2).alias("side"), "blind_side"
    )

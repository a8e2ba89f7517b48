"""Normalize variants to one representation, regardless of the variant caller.

Callers pad alleles with unchanged bases and combine several variants into multiallelic records.
This module splits and trims records in the scan stage, without a shuffle. Indels are not
left-aligned, because that requires the reference sequence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    count,
    get,
    least,
    length,
    lit,
    nvl2,
    posexplode,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    translate,
    upper,
    when,
    zip_with,
)

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.arrays import evaluate_once
from cohortqc.functions.calls import allele_depth
from cohortqc.functions.text import INTEGER_PATTERN, as_integer, is_full_match
from cohortqc.operators.records import decode

VARIANT_KEY = [*SITE_KEY, "ref", "alt"]

# ALT values that do not describe a variant: empty, missing, or a symbolic "any other allele".
PLACEHOLDER_ALLELES = ("", ".", "<NON_REF>", "<*>")

_ALLELE_PATTERN = rf"(?:{INTEGER_PATTERN}|\.)"
_GENOTYPE_PATTERN = rf"{_ALLELE_PATTERN}(?:[|/]{_ALLELE_PATTERN})*+"


def normalize_variants(lines: DataFrame) -> DataFrame:
    """Return one row per variant record and ALT allele, trimmed to its minimal representation."""
    variants = trim_alleles(split_alleles(decode(lines).filter("is_variant")))
    return variants.select(
        *FILE_KEY, "line_no", "allele_no", *VARIANT_KEY, "gt", "ref_reads", "alt_reads"
    )


def count_variant_representations(lines: DataFrame) -> DataFrame:
    """Count the records and distinct (POS, REF, ALT) representations of each normalized variant.

    ``n_off_site`` counts records whose original POS differs from the normalized one, which a
    per-site analysis would miss.
    """
    representation = struct("pos", "ref", "alt").alias("spelling")
    records = decode(lines).filter("is_variant").select("*", representation)
    representation_counts = (
        trim_alleles(split_alleles(records)).groupBy(*VARIANT_KEY, "spelling").count()
    )
    off_site_count = when(col("spelling.pos") != col("pos"), col("count")).otherwise(0)
    return representation_counts.groupBy(*VARIANT_KEY).agg(
        F.sum("count").alias("n_records"),
        count("*").alias("n_spellings"),
        F.sum(off_site_count).alias("n_off_site"),
    )


def split_alleles(records: DataFrame) -> DataFrame:
    """Explode ``alt`` into one row per allele, with a one-based ``allele_no``.

    Placeholder alleles are dropped but still count toward the numbering. ``gt`` is recoded to 1
    for the row's allele and 0 for any other, preserving order, separators and dots. It is null
    unless it is a list of integers and dots. ``ref_reads`` and ``alt_reads`` come from ``ad``.
    """
    alleles = records.select(
        "*", posexplode(split("alt", ",")).alias("_place", "_allele")
    )
    allele_no = col("_place") + 1
    biallelic_columns = {
        "allele_no": allele_no,
        "alt": col("_allele"),
        "gt": _biallelic_genotype(allele_no),
        "ref_reads": allele_depth(0),
        "alt_reads": as_integer(get(split("ad", ","), allele_no)),
    }
    variant_alleles = alleles.filter(~col("_allele").isin(*PLACEHOLDER_ALLELES))
    return variant_alleles.withColumns(biallelic_columns).drop("_place", "_allele")


def trim_alleles(variants: DataFrame) -> DataFrame:
    """Trim the common suffix, then the common prefix, of ``ref`` and ``alt``, and advance ``pos``.

    Both alleles are uppercased and keep at least one base. Rows are left unchanged unless both
    alleles contain only letters.
    """
    is_alphabetic = is_full_match("ref", "[A-Za-z]++") & is_full_match(
        "alt", "[A-Za-z]++"
    )
    min_length = least(length("ref"), length("alt"))
    max_trim = col("_room")
    suffix_len = col("_tail")
    prefix_len = col("_head")
    uppercased = {name: nvl2(max_trim, upper(name), name) for name in ("ref", "alt")}
    trimmed = {
        name: substring(name, prefix_len + 1, length(name) - prefix_len - suffix_len)
        for name in uppercased
    }
    return (
        variants.withColumn("_room", evaluate_once(when(is_alphabetic, min_length - 1)))
        .withColumns(uppercased)
        .withColumn(
            "_tail", _common_prefix_length(reverse("ref"), reverse("alt"), max_trim)
        )
        .withColumn(
            "_head",
            _common_prefix_length(col("ref"), col("alt"), max_trim - suffix_len),
        )
        .withColumns({"pos": col("pos") + prefix_len, **trimmed})
        .drop("_room", "_tail", "_head")
    )


def _common_prefix_length(left: Column, right: Column, max_length: Column) -> Column:
    """Return the common prefix length, capped at ``max_length``, which is 0 for most alleles."""
    char_arrays = (split(F.left(text, max_length), "") for text in (left, right))
    char_matches = array_append(zip_with(*char_arrays, lambda a, b: a == b), False)
    return when(
        max_length > 0, array_position(char_matches, False).cast("int") - 1
    ).otherwise(0)


def _biallelic_genotype(allele_no: Column) -> Column:
    target_allele_pattern = concat(
        lit("(?<![0-9])0*"), allele_no.cast("string"), lit("(?![0-9])")
    )
    marked_gt = regexp_replace("gt", target_allele_pattern, lit("x"))
    recoded_gt = translate(regexp_replace(marked_gt, "[0-9]+", "0"), "x", "1")
    return when(is_full_match("gt", _GENOTYPE_PATTERN), recoded_gt)

"""Predicates on the string columns ``gt``, ``dp`` and ``gq`` of a decoded call."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    least,
    lit,
    replace,
    split,
    struct,
    substring_index,
    when,
)

from cohortqc.functions.text import (
    INTEGER_PATTERN,
    as_digits,
    as_integer,
    is_full_match,
)

# Genotypes in VCF notation: "|" is phased, "/" is unphased and "." is a no-call.
PHASED_HET = ("0|1", "1|0")
UNPHASED_HET = ("0/1", "1/0")
ANY_HET = PHASED_HET + UNPHASED_HET
HOM_REF = ("0/0", "0|0")
HOM_ALT = ("1/1", "1|1")
NO_CALL_GENOTYPES = (".", "./.", ".|.")


@dataclass(frozen=True)
class CallFilter:
    """Criteria for a well-supported heterozygous call. The DP bound is exclusive, GQ inclusive."""

    genotypes: tuple[str, ...] = PHASED_HET
    dp_above: int = 20
    gq_from: int = 30

    def genotype_passes(self) -> Column:
        return col("gt").isin(*self.genotypes)

    def depth_passes(self, depth: Column | str = "dp") -> Column:
        return as_digits(depth) > self.dp_above

    def quality_passes(self) -> Column:
        return as_digits("gq") >= self.gq_from

    def is_supported(self) -> Column:
        return self.depth_passes() & self.quality_passes()

    def passes(self) -> Column:
        """Return true for a passing call, and false or null otherwise."""
        return self.genotype_passes() & self.is_supported()

    def outcome(self) -> Column:
        """Return ``pass`` or the first failed check: ``nocall``, ``gt``, ``dp`` or ``gq``."""
        quality_outcome = when(self.quality_passes(), "pass").otherwise("gq")
        depth_outcome = when(self.depth_passes(), quality_outcome).otherwise("dp")
        return (
            when(is_no_call(), "nocall")
            .when(self.genotype_passes(), depth_outcome)
            .otherwise("gt")
        )

    @property
    def file_suffix(self) -> str:
        """The file name suffix for this filter's output."""
        return f".het_dp{self.dp_above}_gq{self.gq_from}.gz"


STANDARD_FILTER = CallFilter()


def is_no_call() -> Column:
    """Check whether the genotype is a no-call. Half calls such as ``./1`` count as calls."""
    return col("gt").isNull() | col("gt").isin(*NO_CALL_GENOTYPES)


def alleles_differ() -> Column:
    """Check whether a fully called diploid genotype is heterozygous; null for other genotypes."""
    first, second = _alleles()
    return (
        when(col("gt").isin(*ANY_HET), True)
        .when(col("gt").isin(*HOM_ALT, *HOM_REF), False)
        .when(_is_diploid(), first != second)
    )


def allele_pair() -> Column:
    """Return the ``low`` and ``high`` alleles of a fully called diploid genotype, otherwise null."""
    low = least(*_alleles())
    high = greatest(*_alleles())
    return when(_is_diploid(), struct(low.alias("low"), high.alias("high")))


def allele_depth(allele_index: int) -> Column:
    """Return an allele's read depth from the ``ad`` column, where index 0 is REF."""
    return as_integer(get(split("ad", ",", allele_index + 2), allele_index))


def line_contains_genotype(genotypes: tuple[str, ...]) -> Column:
    """Prefilter the raw ``line`` by genotype substring to reduce decoding; no false negatives."""
    return reduce(
        operator.or_, (col("line").contains(genotype) for genotype in genotypes)
    )


def _is_diploid() -> Column:
    return is_full_match("gt", f"{INTEGER_PATTERN}[|/]{INTEGER_PATTERN}")


def _alleles() -> list[Column]:
    unphased = replace("gt", lit("|"), lit("/"))
    return [substring_index(unphased, "/", side).try_cast("long") for side in (1, -1)]

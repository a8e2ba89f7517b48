"""Allele dosages: the number of non-reference alleles (0, 1 or 2) a person carries at a site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, max_by

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.calls import allele_pair
from cohortqc.operators.records import decode, filter_valid_sites


def get_latest_values(lines: DataFrame, **columns: Column) -> DataFrame:
    """Return ``columns`` from the variant record with the highest ``line_no`` per file and site."""
    variants = filter_valid_sites(decode(lines)).filter(isnull("block_end"))
    latest_values = (
        max_by(column, "line_no").alias(name) for name, column in columns.items()
    )
    return variants.groupBy(*FILE_KEY, *SITE_KEY).agg(*latest_values)


def doses(lines: DataFrame) -> DataFrame:
    """Return the dosage (``dose``) per file and site, omitting zeros. Missing dosages are null.

    The result is sparse: a file with no variant record at a site has an implicit dosage of 0.
    """
    alleles = allele_pair()
    dosage = (alleles["low"] != 0).cast("int") + (alleles["high"] != 0).cast("int")
    return get_latest_values(lines, dose=dosage).filter(~col("dose").eqNullSafe(0))


def aggregate_site_dosages(sparse_dosages: DataFrame, n_files: int) -> DataFrame:
    """Aggregate dosages by site.

    Returns the non-missing count (``n_known``), carrier count (``n_carriers``), sum (``total``)
    and sum of squares (``squares``).
    """
    dosage_or_zero = coalesce("dose", lit(0))
    return sparse_dosages.groupBy(*SITE_KEY).agg(
        (n_files - count_if(isnull("dose"))).alias("n_known"),
        count("dose").alias("n_carriers"),
        F.sum(dosage_or_zero).alias("total"),
        F.sum(dosage_or_zero * dosage_or_zero).alias("squares"),
    )

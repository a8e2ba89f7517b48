"""Naming conventions for cohort folders, variant files and derived files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    split,
    substring,
    substring_index,
    try_element_at,
    when,
)

from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.functions.text import column

# The fixed parts of folder and file names in a study.
COHORT_PREFIX = "Cohort_"
SAMPLE_SHEET_NAME = "metadata.tsv"
GZIP_SUFFIX = ".gz"
COUNTS_SUFFIX = "_progressive_counts.tsv"
FILTERED_FOLDER = "filtered_gvcf"


def in_cohort_folder() -> Column:
    """Check whether the ``cohort`` column has the prefix that marks a study cohort folder."""
    return col("cohort").startswith(COHORT_PREFIX)


def is_gzip_file() -> Column:
    return col("file_name").endswith(GZIP_SUFFIX)


def strip_suffix(name: Column | str, suffix: str) -> Column:
    """Remove one trailing ``suffix`` from the name, if present."""
    name = column(name)
    stripped = substring(name, 1, length(name) - len(suffix))
    return when(name.endswith(suffix), stripped).otherwise(name)


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def parent_folder_name(path: Column | str) -> Column:
    """Return the name of a path's parent folder, or an empty string for a bare file name."""
    return coalesce(try_element_at(split(path, "/"), lit(-2)), lit(""))


def filtered_file_name(
    file_name: Column | str, rule: CallFilter = STANDARD_FILTER
) -> Column:
    """``X.gvcf.gz`` becomes ``X.gvcf.het_dp20_gq30.gz``."""
    return concat(strip_suffix(file_name, GZIP_SUFFIX), lit(rule.file_suffix))


def parse_counts_dataset(file_name: Column | str) -> Column:
    """``Cohort_X`` for ``Cohort_X_progressive_counts.tsv``; null for any other kind of name."""
    dataset = strip_suffix(file_name, COUNTS_SUFFIX)
    is_counts_file = column(file_name).endswith(COUNTS_SUFFIX) & dataset.startswith(
        COHORT_PREFIX
    )
    return when(is_counts_file, dataset)

"""Detect duplicate files by content hash, without collecting a whole file in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64

from cohortqc.columns import FILE_KEY
from cohortqc.operators.joins import join_lookup

FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]


def fingerprint(*columns: str) -> list[Column]:
    """Aggregate distinct rows to an order-independent 128-bit hash in ``FINGERPRINT_COLUMNS``."""
    return [
        bit_xor(xxhash64(lit(name), *columns)).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]


def with_duplicate_groups(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``group_size`` and ``first``, the lowest file key, for files with the same ``keys``."""
    groups = files.groupBy(*keys).agg(
        count("*").alias("group_size"), F.min(struct(*FILE_KEY)).alias("first")
    )
    return join_lookup(files, groups, keys)

"""Z-order sort key that preserves locality across multiple columns (Morton, 1966)."""

import json
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, getbit, lit, shiftleft, when

RANK_BITS = 8


def with_z_value(
    df: DataFrame, columns: Sequence[str], bits: int = RANK_BITS
) -> DataFrame:
    """Add ``z_value`` by interleaving the bits of each numeric column's quantile rank.

    Using ranks instead of values weights all columns equally, regardless of units and outliers.
    Approximate quantiles are computed over all rows, so ``df`` is read twice. Nulls rank lowest.
    """
    if bits * len(columns) > 63:
        raise ValueError(f"{len(columns)} ranks of {bits} bits do not fit one number")
    probabilities = [i / 2**bits for i in range(2**bits)]
    quantiles = df.approxQuantile(
        list(columns), probabilities, relativeError=2 ** -(bits + 2)
    )
    rank_cols = [f"_rank_{i}" for i in range(len(columns))]
    df = df.withColumns(dict.fromkeys(rank_cols, lit(0)))
    # Binary search over the quantiles, resolving one bit of every rank per iteration.
    for bit in reversed(range(bits)):
        refined_ranks = (
            _refine_rank(*dimension, 2**bit)
            for dimension in zip(rank_cols, columns, quantiles)
        )
        df = df.withColumns(dict(zip(rank_cols, refined_ranks)))
    return df.withColumn("z_value", interleave_bits(rank_cols, bits)).drop(*rank_cols)


def interleave_bits(columns: Sequence[Column | str], bits: int) -> Column:
    """Interleave the columns' bits into one long, taking the lowest bit from the first column."""
    shifted_bits = (
        shiftleft(getbit(column, lit(bit)).cast("long"), bit * len(columns) + offset)
        for bit in range(bits)
        for offset, column in enumerate(columns)
    )
    return reduce(operator.add, shifted_bits)


def _refine_rank(
    rank_col: str, value_col: str, quantiles: list[float], step: int
) -> Column:
    boundaries = from_json(lit(json.dumps(quantiles)), "array<double>")
    candidate = col(rank_col) + step
    return when(col(value_col) > get(boundaries, candidate), candidate).otherwise(
        col(rank_col)
    )

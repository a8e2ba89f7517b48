"""Hierarchical binning of chromosome positions (Kent et al., 2002).

The root bin covers all positions, and each bin has eight children. An interval is assigned to the
smallest bin that fully contains it. Any interval that overlaps a region, regardless of its length,
is therefore in a bin that overlaps the region. Enumerating those bins turns an overlap search into
an equi-join.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, shiftright, struct, when

# Leaf bins span 2**17 positions, and the root bin covers any POS of up to twelve digits.
LEAF_BIN_BITS = 17
TREE_DEPTH = 8
MAX_POSITION = 2 ** (LEAF_BIN_BITS + 3 * TREE_DEPTH) - 1


def smallest_bin(start: Column | str, end: Column | str) -> Column:
    """Return the smallest bin that contains the closed interval from ``start`` to ``end``."""
    endpoint_bins = (
        (_bin_at(start, level), _bin_at(end, level))
        for level in range(TREE_DEPTH, -1, -1)
    )
    return coalesce(*(when(low == high, low) for low, high in endpoint_bins))


def overlapping_bins(start: Column | str, end: Column | str) -> Column:
    """Return the range of bins, ``low`` to ``high``, that overlap the interval at each level."""
    endpoint_bins = (
        (_bin_at(start, level), _bin_at(end, level)) for level in range(TREE_DEPTH + 1)
    )
    return array(
        *(struct(low.alias("low"), high.alias("high")) for low, high in endpoint_bins)
    )


def _bin_at(position: Column | str, level: int) -> Column:
    """Return the bin containing ``position`` at ``level``, numbered in level order from root 0."""
    return (
        shiftright(position, LEAF_BIN_BITS + 3 * (TREE_DEPTH - level))
        + (8**level - 1) // 7
    )

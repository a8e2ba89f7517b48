"""A size-bounded Bloom filter, built with an aggregation and broadcast for lookups inside tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

MAX_FILTER_WORDS = 2**22
_BIT_SHIFTS = (0, 6, 12)
_WORD_INDEX_SHIFT = 18


class BloomFilter:
    """Membership test for a column of 64-bit hashes, with no false negatives and few false positives.

    Uses at most 32 MB, so the false positive rate rises beyond a few tens of millions of hashes.
    """

    def __init__(self, rows: DataFrame, column: str):
        n_words = min(2 ** rows.count().bit_length(), MAX_FILTER_WORDS)
        word_index = shiftright(column, _WORD_INDEX_SHIFT).bitwiseAND(n_words - 1)
        bitmask_sql = " | ".join(
            f"(1L << int((`{column}` >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        nonzero_words = (
            rows.groupBy(word_index).agg(bit_or(expr(bitmask_sql))).toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        self._cells = rows.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        words = self._cells.value
        probed_words = words[(hashes >> _WORD_INDEX_SHIFT) & (len(words) - 1)]
        return np.all(
            [(probed_words >> ((hashes >> shift) & 63)) & 1 for shift in _BIT_SHIFTS],
            axis=0,
        )

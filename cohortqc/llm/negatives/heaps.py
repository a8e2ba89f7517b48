"""Vectorized top-k heaps of scored ids."""

import numpy as np
import pyarrow as pa

NO_SCORE = np.iinfo(np.int64).min


class Heaps:
    """A batch of heaps, each keeping its top ``size`` entries by descending score, then lowest id.

    The ordering is total, so heaps built from subsets of the candidates merge to the same result in
    any order. Each heap is stored as a sorted row whose last entry is the admission threshold.
    """

    def __init__(self, n_heaps: int, size: int):
        self.scores = np.full((n_heaps, size), NO_SCORE)
        self.ids = np.zeros((n_heaps, size), np.int64)

    def offer(
        self,
        heap_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Push each row's scores into its heap where ``mask`` is set. ``ids`` must be ascending."""
        is_candidate = mask & (scores >= self.scores[heap_indices, -1:])
        active_rows = np.flatnonzero(is_candidate.any(axis=1))
        remaining = np.where(is_candidate[active_rows], scores[active_rows], NO_SCORE)
        top_k = Heaps(len(active_rows), self.scores.shape[1])
        row_indices = np.arange(len(active_rows))
        for rank in range(self.scores.shape[1]):
            best_cols = remaining.argmax(axis=1)
            top_k.scores[:, rank], top_k.ids[:, rank] = (
                remaining[row_indices, best_cols],
                ids[best_cols],
            )
            remaining[row_indices, best_cols] = NO_SCORE
        self.merge(heap_indices[active_rows], top_k)

    def merge(self, heap_indices: np.ndarray, other: "Heaps") -> None:
        """Merge the i-th heap of ``other`` into the heap at ``heap_indices[i]``."""
        scores = np.hstack([self.scores[heap_indices], other.scores])
        ids = np.hstack([self.ids[heap_indices], other.ids])
        top_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[heap_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[heap_indices] = np.take_along_axis(ids, top_indices, axis=1)

    def entries(self, heap_keys: pa.Table) -> pa.Table:
        """Return one row per entry: its heap's row of ``heap_keys``, plus ``id`` and ``score``."""
        is_filled = self.scores != NO_SCORE
        result = heap_keys.take(np.nonzero(is_filled)[0]).append_column(
            "id", pa.array(self.ids[is_filled])
        )
        return result.append_column("score", pa.array(self.scores[is_filled]))

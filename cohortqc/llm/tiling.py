"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cohortqc.functions.indexing import ranges
from cohortqc.llm.hashing import RollingHash


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class GreedyStringTiler:
    """Matches any number of items against one text using greedy string tiling.

    Tiles are made of shared n-grams of ``min_match`` tokens. The text's n-gram hashes are sorted
    once, so the cost per item depends on its overlap with the text rather than on the text length.
    """

    def __init__(self, text: np.ndarray, min_match: int):
        self._text, self._min_match = text, min_match
        hashes = _Side(text).free_windows(min_match)[1]
        self._starts = np.argsort(hashes)
        self._hashes = hashes[self._starts]

    def tiles(self, tokens: np.ndarray) -> list[Tile]:
        """Return non-overlapping matches between an item and the text, longest first.

        Ties are broken by the earliest position in the item, then in the text. Tiles need not
        appear in the same order on both sides.
        """
        item, tiles = _Side(tokens), []
        positions, text = self._excerpts(item)
        length = min(len(tokens), len(positions))
        while (
            length := _longest_match_length(item, text, self._min_match, length)
        ) >= self._min_match:
            tiles.extend(_mark_matches(item, text, length))
            length -= 1
        return [
            tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
        ]

    def _excerpts(self, item: "_Side") -> tuple[np.ndarray, "_Side"]:
        """Return the positions and tokens of the shared spans, each followed by a marked separator."""
        item_hashes = np.unique(item.free_windows(self._min_match)[1])
        lower, upper = (
            np.searchsorted(self._hashes, item_hashes, side)
            for side in ("left", "right")
        )
        starts = self._starts[ranges(lower, upper - lower)]
        shared_positions = np.unique(starts[:, None] + np.arange(self._min_match))
        positions = np.union1d(shared_positions, shared_positions + 1)
        excerpts = _Side(self._text.take(positions, mode="clip"))
        excerpts.marked = ~np.isin(positions, shared_positions)
        return positions, excerpts


class _Side:
    """A token sequence with a ``marked`` mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._running = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each window that contains no marked token."""
        n_marked = np.cumulative_sum(self.marked, include_initial=True)
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        return starts, self._running.between(starts, starts + length)

    def is_occluded(self, start: int, length: int) -> bool:
        """Check for overlap with a tile. Earlier tiles are at least as long, so the endpoints suffice."""
        return self.marked[start] or self.marked[start + length - 1]


def _longest_match_length(
    item: _Side, text: _Side, min_length: int, max_length: int
) -> int:
    """Binary search for the longest unmarked windows with equal hashes, or return ``min_length - 1``."""

    def has_no_match(length: int) -> bool:
        return not np.isin(
            item.free_windows(length)[1], text.free_windows(length)[1]
        ).any()

    return (
        min_length
        - 1
        + bisect_left(range(min_length, max_length + 1), True, key=has_no_match)
    )


def _mark_matches(item: _Side, text: _Side, length: int) -> Iterator[Tile]:
    item_starts, item_hashes = item.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    is_shared = np.isin(text_hashes, item_hashes)
    starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist()
    ):
        starts_by_hash[window_hash].append(start)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        candidates = starts_by_hash[window_hash]
        item_window = item.tokens[start : start + length]
        while candidates and text.is_occluded(candidates[0], length):
            candidates.popleft()
        for text_start in () if item.is_occluded(start, length) else candidates:
            text_window = text.tokens[text_start : text_start + length]
            if not text.is_occluded(text_start, length) and np.array_equal(
                item_window, text_window
            ):
                item.marked[start : start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                yield Tile(start, text_start, length)
                break

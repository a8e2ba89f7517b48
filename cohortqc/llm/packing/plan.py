"""Build a packing plan that assigns every piece a position, given the histogram of piece lengths.

Sequences with the same layout share a pattern, so the plan scales with the context window rather
than the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

from cohortqc.llm.packing.least_squares import count_pieces_used, solve_repeat_counts


class PackingPattern(NamedTuple):
    """A layout for ``repeats`` sequences: ``copies[length]`` pieces and ``room`` unused tokens."""

    copies: Counter
    repeats: int
    room: int


class Slot(NamedTuple):
    """The placement of ``count`` pieces of the same length, starting at rank ``first_rank``.

    A position is a token offset across all sequences, including padding. Pieces are stored in
    contiguous groups of ``copies``, starting at ``first_position`` and spaced ``stride`` apart.
    """

    length: int
    first_rank: int
    count: int
    first_position: int
    copies: int
    stride: int


def plan_slots(histogram: np.ndarray, max_padding: int) -> list[Slot]:
    """Return slots for all pieces, given the piece count for each length from 0 to the window size.

    Least squares fills most sequences exactly, and the remaining pieces are packed greedily. If a
    sequence would need more than ``max_padding``, its pieces are concatenated at the end instead.
    """
    window = len(histogram) - 1
    exact_patterns, remaining = plan_least_squares_patterns(histogram)
    slots, placed_counts, position = [], Counter(), 0
    for copies, repeats, padding in exact_patterns + plan_best_fit_patterns(remaining):
        if padding <= max_padding:
            start = position
            for length, n in sorted(copies.items(), reverse=True):
                slots.append(
                    Slot(length, placed_counts[length], n * repeats, start, n, window)
                )
                placed_counts[length] += n * repeats
                start += n * length
            position += repeats * window
    for length, n_pieces in enumerate(histogram.tolist()):
        if count := n_pieces - placed_counts[length]:
            slots.append(
                Slot(length, placed_counts[length], count, position, 1, length)
            )
            position += count * length
    return slots


def plan_least_squares_patterns(
    histogram: np.ndarray,
) -> tuple[list[PackingPattern], list[int]]:
    """Return the rounded least-squares patterns and the histogram of the remaining pieces.

    Repeat counts are scaled down to fit the available pieces, then rounded down. They are then
    rounded up in order of largest rounding loss, as long as enough pieces remain.
    """
    combinations, repeats = solve_repeat_counts(histogram)
    demand = count_pieces_used(combinations, repeats, len(histogram))
    supply_ratio = np.divide(
        histogram, demand, out=np.ones(len(demand)), where=demand > histogram
    )
    rounded = np.floor(repeats * supply_ratio[combinations].min(axis=1)).astype(
        np.int64
    )
    layouts = [Counter(filter(None, lengths)) for lengths in combinations.tolist()]
    remaining = histogram.tolist()

    def allocate(copies: Counter, max_repeats: int) -> int:
        n_allocated = min(
            max_repeats, *(remaining[length] // n for length, n in copies.items())
        )
        for length, n in copies.items():
            remaining[length] -= n_allocated * n
        return n_allocated

    counts = list(map(allocate, layouts, rounded.tolist()))
    for idx in np.argsort(rounded - repeats, kind="stable"):
        counts[idx] += allocate(layouts[idx], 1)
    return [
        PackingPattern(copies, count, 0)
        for copies, count in zip(layouts, counts)
        if count
    ], remaining


def plan_best_fit_patterns(histogram: list[int]) -> list[PackingPattern]:
    """Run best-fit-decreasing bin packing, updating sequences with the same layout in bulk."""
    window = len(histogram) - 1
    patterns = [PackingPattern(Counter(), sum(histogram), window)]
    for length in range(window, 0, -1):
        n_pieces = histogram[length]
        while n_pieces:
            best_fit = patterns.pop(bisect_left(patterns, length, key=_room))
            n = min(best_fit.room // length, n_pieces)
            repeats = min(best_fit.repeats, n_pieces // n)
            extended = PackingPattern(
                best_fit.copies + Counter({length: n}),
                repeats,
                best_fit.room - n * length,
            )
            insort(patterns, extended, key=_room)
            if repeats < best_fit.repeats:
                insort(
                    patterns,
                    best_fit._replace(repeats=best_fit.repeats - repeats),
                    key=_room,
                )
            n_pieces -= n * repeats
    return [pattern for pattern in patterns if pattern.copies]


def _room(pattern: PackingPattern) -> int:
    return pattern.room

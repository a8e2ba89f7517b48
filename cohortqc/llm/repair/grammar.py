"""Re-Pair compression (Larsson and Moffat, 2000) of small-integer sequences into a shared grammar."""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

_SEPARATOR = -1
_MERGED = -2


class Grammar(NamedTuple):
    """Compressed ``sequences`` and their ``rules``, each defining the next symbol as two earlier ones."""

    rules: list[tuple[int, int]]
    sequences: list[list[int]]


def re_pair(sequences: Sequence[Sequence[int]], n_terminals: int) -> Grammar:
    """Replace the most frequent adjacent pair with a new symbol until no pair repeats.

    Rules are shared across sequences, but a pair never spans two sequences. Symbols are stored in
    a linked list and positions are indexed by pair, so applying a rule only visits its occurrences.
    """
    symbols = [
        _SEPARATOR,
        *(symbol for sequence in sequences for symbol in (*sequence, _SEPARATOR)),
    ]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    positions, rules = defaultdict(set), []
    for pos, pair in enumerate(pairwise(symbols)):
        positions[pair].add(pos)

    def pair_at(pos: int) -> tuple[int, int]:
        return symbols[pos], symbols[next_pos[pos]]

    def replace_pair(pos: int, symbol: int) -> list[tuple[int, int]]:
        left, right = prev_pos[pos], next_pos[pos]
        for affected_pos in (left, pos, right):
            positions[pair_at(affected_pos)].discard(affected_pos)
        symbols[pos], symbols[right] = symbol, _MERGED
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for affected_pos in (left, pos):
            positions[pair_at(affected_pos)].add(affected_pos)
        return [pair_at(left), pair_at(pos)]

    # A queued pair's count can only decrease, so it is revalidated lazily when popped from the heap.
    heap, pending_pairs = [], set(positions)
    while True:
        for pair in pending_pairs:
            if len(positions[pair]) > 1 and _SEPARATOR not in pair:
                heapq.heappush(heap, (-len(positions[pair]), pair))
        if not heap:
            return Grammar(rules, _split_on_separators(symbols))
        negated_count, pair = heapq.heappop(heap)
        pending_pairs = {pair}
        if len(positions[pair]) == -negated_count:
            for pos in sorted(positions[pair]):
                if pos in positions[pair]:
                    pending_pairs.update(replace_pair(pos, n_terminals + len(rules)))
            rules.append(pair)


def _split_on_separators(symbols: list[int]) -> list[list[int]]:
    remaining = [symbol for symbol in symbols if symbol != _MERGED]
    boundaries = [pos for pos, symbol in enumerate(remaining) if symbol == _SEPARATOR]
    return [remaining[start + 1 : end] for start, end in pairwise(boundaries)]

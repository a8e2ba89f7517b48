"""Infer a probabilistic automaton from strings by merging the states of their prefix tree.

States are compared with the ALERGIA compatibility test (Carrasco and Oncina, 1994). Length is a
strong signal for credentials, so only states of equal depth are merged (Ron, Singer and Tishby,
1995). A format whose examples have many distinct lengths is treated as variable-length: beyond the
length of its shortest example, it ends in a single state with a self-loop.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

END_SYMBOL = ""

_CHAR_RANGES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CHAR_RANGE_BY_SYMBOL = {
    symbol: char_range for char_range in _CHAR_RANGES for symbol in char_range
}

# Maps (state, symbol) to (next state, cost in bits). State 0 is the initial state.
Automaton = dict[tuple[int, str], tuple[int, float]]


class _State:
    __slots__ = ("counts", "following", "visits")

    def __init__(self):
        self.counts: dict[str, int] = {}
        self.following: dict[str, _State] = {}
        self.visits = 0

    def count(self, symbol: str, increment: int = 1) -> None:
        self.counts[symbol] = self.counts.get(symbol, 0) + increment
        self.visits += increment


def infer_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Merge, level by level, states whose suffix distributions do not differ significantly."""
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    level = [_build_prefix_tree(list(examples))]
    state_ids = {level[0]: 0}
    while level := [
        state for state in _merge_children(level, tolerance) if state not in state_ids
    ]:
        state_ids.update(
            {state: len(state_ids) + index for index, state in enumerate(level)}
        )
    return {
        (state_id, symbol): (state_ids[next_state], bits)
        for state, state_id in state_ids.items()
        for symbol, next_state, bits in _iter_smoothed_transitions(state)
    }


def cost_in_bits(automaton: Automaton, text: str) -> float:
    """Return the negative log2 probability of ``text``, or infinity if it is not accepted."""
    state, total_bits = 0, 0.0
    for symbol in text:
        if (transition := automaton.get((state, symbol))) is None:
            return math.inf
        state = transition[0]
        total_bits = total_bits + transition[1]
    return total_bits + automaton.get((state, END_SYMBOL), (0, math.inf))[1]


def alphabet(automaton: Automaton) -> set[str]:
    return {symbol for _, symbol in automaton} - {END_SYMBOL}


def min_accepted_length(automaton: Automaton) -> int:
    """Return the length of the shortest accepted string. Assumes states are numbered by depth."""
    depths = {0: 0}
    for (state, _), (next_state, _) in sorted(automaton.items()):
        depths.setdefault(next_state, depths[state] + 1)
    return min(depths[state] for state, symbol in automaton if symbol == END_SYMBOL)


def _build_prefix_tree(examples: list[str]) -> _State:
    root = _State()
    loop_state = _State()
    lengths = set(map(len, examples))
    loop_depth = min(lengths) if len(lengths) ** 2 > len(examples) else math.inf
    for example in examples:
        state = root
        for depth, symbol in enumerate(example, 1):
            state.count(symbol)
            if symbol not in state.following:
                state.following[symbol] = _State() if depth < loop_depth else loop_state
            state = state.following[symbol]
        state.count(END_SYMBOL)
    return root


def _merge_children(parents: list[_State], tolerance: float) -> list[_State]:
    """Merge each child, most visited first, into the first compatible representative state."""
    transitions = [
        (parent, *transition)
        for parent in parents
        for transition in parent.following.items()
    ]
    representatives: list[_State] = []
    for parent, symbol, child in sorted(
        transitions, key=lambda transition: -transition[2].visits
    ):
        merge_target = next(
            (
                state
                for state in representatives
                if _are_compatible(state, child, tolerance)
            ),
            None,
        )
        if merge_target is None:
            representatives.append(child)
        else:
            _merge_state(child, into=merge_target)
            parent.following[symbol] = merge_target
    return representatives


def _are_compatible(left: _State, right: _State, tolerance: float) -> bool:
    """Apply Hoeffding's test to the next-symbol frequencies of two states and their descendants."""
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (left.visits**-0.5 + right.visits**-0.5)
        if left is not right and bound < 1:
            if _max_frequency_difference(left, right) > bound:
                return False
            shared_symbols = left.following.keys() & right.following.keys()
            stack += {
                (left.following[symbol], right.following[symbol])
                for symbol in shared_symbols
            }
    return True


def _max_frequency_difference(left: _State, right: _State) -> float:
    """Return the largest frequency difference over all symbols and character ranges.

    Ranges are included because no single symbol of a large alphabet is frequent enough to
    distinguish two states.
    """
    differences = defaultdict(float)
    for state, sign in ((left, 1), (right, -1)):
        for symbol, count in state.counts.items():
            differences[symbol] += sign * count / state.visits
            differences[_CHAR_RANGE_BY_SYMBOL.get(symbol)] += (
                sign * count / state.visits
            )
    return max(map(abs, differences.values()))


def _merge_state(state: _State, into: _State) -> None:
    stack = [(state, into)]
    while stack:
        state, into = stack.pop()
        if state is not into:
            for symbol, count in state.counts.items():
                into.count(symbol, count)
            for symbol, child in state.following.items():
                stack.append((child, into.following.setdefault(symbol, child)))


def _iter_smoothed_transitions(state: _State) -> Iterator[tuple[str, _State, float]]:
    """Yield ``(symbol, next state, cost in bits)`` for each transition after smoothing.

    If at least half of a character range was observed, its unseen symbols get a pseudocount of 1.
    """
    counts = Counter(state.counts)
    next_states = {END_SYMBOL: state, **state.following}
    for char_range in _CHAR_RANGES:
        observed = [symbol for symbol in char_range if symbol in state.counts]
        if 2 * len(observed) >= len(char_range):
            for symbol in set(char_range).difference(observed):
                counts[symbol], next_states[symbol] = (
                    1,
                    next_states[max(observed, key=counts.get)],
                )
    total = counts.total()
    for symbol, count in counts.items():
        yield symbol, next_states[symbol], math.log2(total / count)

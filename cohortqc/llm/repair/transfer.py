"""Min-plus transfer matrices over the automaton of well-formed conversations, ``(s?(ua)+)?``.

For each pair of entry and end states, the matrix of a turn sequence stores the minimum repair cost
and the audit: an edit script of K (keep), R (reassign role), D (delete) and I (insert). Audits are
stored as ropes (a leaf or a pair of ropes), so multiplying matrices never copies strings.

Ties are broken by the ASCII order of the audits, without comparing them during multiplication.
Insertions are attributed to the following turn, so no audit of a sequence is a prefix of another.
Concatenated audits therefore sort by their first part and then by their second, and each matrix
row is kept in that order.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import product
from typing import Any

from cohortqc.llm.repair.grammar import re_pair

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)

EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

# A turn's terminal symbol is its index in TERMINALS. "?" represents any other role initial.
ROLE_INITIALS = ("?", "s", "u", "a")
FAULTS = (None, "blank", "duplicate", "truncated")
TERMINALS = list(product(ROLE_INITIALS, FAULTS))

_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
_CLOSING_AUDITS = {START: "", AFTER_SYSTEM: "II", AFTER_USER: "I", AFTER_ASSISTANT: ""}

# Maps entry state -> end state -> (cost, rope). Unreachable end states are omitted.
TransferMatrix = dict[int, dict[int, tuple[int, Any]]]


def compose(first: TransferMatrix, second: TransferMatrix) -> TransferMatrix:
    """Return the min-plus product, which is the matrix of the two sequences concatenated."""
    return {
        entry: _min_cost_by_state(
            (end, first_cost + second_cost, (first_audit, second_audit))
            for middle, (first_cost, first_audit) in row.items()
            for end, (second_cost, second_audit) in second[middle].items()
        )
        for entry, row in first.items()
    }


def build_matrix_factors(
    sequences: Iterable[tuple[int, ...]],
) -> dict[tuple[int, ...], list[TransferMatrix]]:
    """Map each sequence of terminals to a short list of matrices whose product is its matrix.

    All sequences share one grammar, and each rule's matrix is computed once, bottom-up.
    """
    distinct = list(dict.fromkeys(sequences))
    grammar = re_pair(distinct, len(TERMINALS))
    matrices = [_terminal_matrix(*terminal) for terminal in TERMINALS]
    for left, right in grammar.rules:
        matrices.append(compose(matrices[left], matrices[right]))
    factors = (
        [matrices[symbol] for symbol in compressed] for compressed in grammar.sequences
    )
    return dict(zip(distinct, factors))


def find_min_cost_path(
    factors: Sequence[TransferMatrix], entry: int, end: int
) -> tuple[int, list]:
    """Return the cost and rope leaves of the cheapest path. ``CLOSED`` ends the conversation."""
    if end == CLOSED:
        factors = [*factors, _CLOSING_MATRIX]
    cost, rope = reduce(compose, factors[1:], {entry: factors[0][entry]})[entry][end]
    return cost, list(_iter_rope_leaves(rope))


def replay_edits(
    terminals: Sequence[int], audit: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Replay an audit, yielding each output turn's original index and new role, if it has them."""
    indices = iter(range(len(terminals)))
    for edit in audit:
        index = None if edit == "I" else next(indices)
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            state = _TRANSITIONS[state][
                role[0] if role else TERMINALS[terminals[index]][0]
            ]
            yield index, role


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _state_after_expected_role(state: int) -> int:
    return _TRANSITIONS[state][_expected_role(state)[0]]


def _total_edit_cost(audit: str) -> int:
    return sum(EDIT_COSTS[edit] for edit in audit)


def _terminal_matrix(role_initial: str, fault: str | None) -> TransferMatrix:
    def iter_candidates(state: int) -> Iterator[tuple[int, int, str]]:
        # Two insertions are enough: a third would return to the state reached after the first.
        for insertions in ("", "I", "II"):
            yield state, _total_edit_cost(insertions + "D"), insertions + "D"
            penalty = TRUNCATION_COST if fault == "truncated" else 0
            for edit, end in (
                ("K", _TRANSITIONS[state].get(role_initial)),
                ("R", _state_after_expected_role(state)),
            ):
                if end is not None and fault in (None, "truncated"):
                    yield end, _total_edit_cost(
                        insertions + edit
                    ) + penalty, insertions + edit
            state = _state_after_expected_role(state)

    return {
        entry: _min_cost_by_state(
            sorted(iter_candidates(entry), key=lambda candidate: candidate[2])
        )
        for entry in _TRANSITIONS
    }


def _min_cost_by_state(
    candidates: Iterable[tuple[int, int, Any]],
) -> dict[int, tuple[int, Any]]:
    """Keep the first minimum-cost candidate per end state. Input and output are in audit order."""
    best = {}
    for end, cost, audit in candidates:
        if end not in best or cost < best[end][0]:
            best.pop(end, None)
            best[end] = cost, audit
    return best


def _iter_rope_leaves(rope: Any) -> Iterator:
    stack = [rope]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += reversed(node)
        else:
            yield node


_CLOSING_MATRIX = {
    state: {CLOSED: (_total_edit_cost(audit), audit)}
    for state, audit in _CLOSING_AUDITS.items()
}

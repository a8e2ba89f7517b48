"""Pure-Python reference implementation of conversation repair, used to verify the operator."""

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

_WELL_FORMED = re.compile("(s?(ua)+)?")
_WELL_FORMED_PREFIX = re.compile("s?(ua)*u?")


def reference_reports(rows: Iterable[tuple]) -> list[tuple]:
    """Return one repair report per conversation from (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return [
        (conv_id, *reference_report(turns)) for conv_id, turns in conversations.items()
    ]


def reference_report(turns: list[tuple]) -> tuple:
    turns = sorted(
        turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
    )
    messages = [turn[1:] for turn in turns]
    faults = [
        _detect_turn_fault(messages[i], messages[:i]) for i in range(len(messages))
    ]
    turn_numbers = {turn[0] for turn in turns} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
    )
    cost, edit_script, repaired = brute_force_repair(messages, faults)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        n_missing_turns,
        *fault_counts,
        n_illegal_transitions,
        cost,
        edit_script,
        digest,
    )


def brute_force_repair(messages: list[tuple], faults: list) -> tuple[int, str, tuple]:
    """Find the cheapest edit script that yields a well-formed conversation.

    Uses uniform-cost search, breaking ties by the lexicographic order of the scripts.
    """
    queue, best_scripts = [(0, "", 0, ())], {}
    while True:
        cost, edit_script, position, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not _WELL_FORMED_PREFIX.fullmatch(role_initials):
            continue
        if (
            best_scripts.setdefault((position, role_initials[-1:]), edit_script)
            != edit_script
        ):
            continue
        if position == len(messages) and _WELL_FORMED.fullmatch(role_initials):
            return cost, edit_script, repaired
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((3, "D", 1, []))
            if faults[position] in (None, "truncated"):
                penalty = faults[position] == "truncated"
                edits.append((penalty, "K", 1, [messages[position]]))
                edits += [
                    (2 + penalty, "R", 1, [(r, messages[position][1])])
                    for r in ("user", "assistant")
                ]
        for edit_cost, op, step, turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + op,
                    position + step,
                    (*repaired, *turns),
                ),
            )


def _detect_turn_fault(
    turn: tuple[str, str], previous_turns: list[tuple[str, str]]
) -> str | None:
    text = turn[1].strip(" \t\n\x0b\x0c\r")
    if not text:
        return "blank"
    if turn in previous_turns:
        return "duplicate"
    return None if text[-1] in ".!?" else "truncated"

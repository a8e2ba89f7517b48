"""Score every candidate in a text against every learned format.

A candidate is any substring that neither starts nor ends inside a run of ASCII letters and digits.
The characters and lengths to search for are derived entirely from the automata.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

from cohortqc.llm.credentials.automata import (
    END_SYMBOL,
    Automaton,
    alphabet,
    min_accepted_length,
)
from cohortqc.llm.credentials.formats import CredentialFormats
from cohortqc.llm.spans import Span

_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)

# Requiring longer runs is no more selective on prose and would only make the regex larger.
_DISCRIMINATIVE_LENGTH = 64


@dataclass(frozen=True)
class Search:
    """Credential matcher with a prefilter regex per kind (``runs``) and for all kinds (``any_run``)."""

    kinds: dict[str, Automaton]
    ordinary: Automaton
    runs: dict[str, re.Pattern]
    any_run: re.Pattern
    min_bits: float

    @classmethod
    def of(cls, formats: CredentialFormats, min_bits: float) -> "Search":
        alphabets = {
            kind: alphabet(automaton) for kind, automaton in formats.kinds.items()
        }
        min_lengths = {
            kind: min_accepted_length(automaton)
            for kind, automaton in formats.kinds.items()
        }
        runs = {
            kind: _compile_run_pattern(alphabets[kind], min_lengths[kind])
            for kind in formats.kinds
        }
        any_run = _compile_run_pattern(
            set().union(*alphabets.values()), min(min_lengths.values(), default=1)
        )
        return cls(formats.kinds, formats.ordinary, runs, any_run, min_bits)

    def spans(self, text: str) -> Iterator[Span]:
        """Yield candidates scoring at least ``min_bits``, resolving overlaps greedily by score."""
        for region in self.any_run.finditer(text):
            candidates = [
                span
                for kind, pattern in self.runs.items()
                for run in pattern.finditer(text, *region.span())
                for span in self._likely(kind, text, *run.span())
            ]
            covered = set()
            for span in sorted(
                candidates, key=lambda span: (-span.score, span.start, span.kind)
            ):
                if covered.isdisjoint(positions := range(span.start, span.end)):
                    covered.update(positions)
                    yield span

    def _likely(self, kind: str, text: str, start: int, end: int) -> Iterator[Span]:
        """Yield the best candidates that reach ``min_bits`` at each end position, in a single pass.

        As in Viterbi decoding, candidates that reach the same pair of states score identically from
        then on, so only the best one is kept.
        """
        automaton, active_paths = self.kinds[kind], {}

        def extend_paths(symbol: str) -> Iterator[tuple[tuple[int, int], float, int]]:
            for (state, background_state), (bits, span_start) in active_paths.items():
                if transition := automaton.get((state, symbol)):
                    background_transition = self.ordinary[background_state, symbol]
                    yield (
                        transition[0],
                        background_transition[0],
                    ), bits + background_transition[1] - transition[1], span_start

        for pos in range(start, end + 1):
            if not (
                0 < pos < len(text)
                and _ALPHANUMERIC.issuperset(text[pos - 1 : pos + 1])
            ):
                for _, bits, span_start in extend_paths(END_SYMBOL):
                    if bits >= self.min_bits:
                        yield Span(kind, span_start, pos, bits)
                active_paths[0, 0] = 0.0, pos
            if active_paths and pos < end:
                ranked = sorted(
                    extend_paths(text[pos]), key=lambda path: (path[1], -path[2])
                )
                active_paths = {
                    states: (bits, span_start) for states, bits, span_start in ranked
                }


def _compile_run_pattern(symbols: set[str], min_length: int) -> re.Pattern:
    """Compile a Python- and RE2-compatible regex for runs of ``symbols``. An empty set never matches."""
    escaped = "".join(
        rf"\x{ord(char):02x}" if char.isascii() else char for char in sorted(symbols)
    )
    char_class = f"[{escaped}]" if symbols else r"[^\s\S]"
    return re.compile(
        f"{char_class}{{{min(max(min_length, 1), _DISCRIMINATIVE_LENGTH)},}}"
    )

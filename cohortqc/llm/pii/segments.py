"""Generate candidate segments of a text and extract their segment-level features.

Most PII contains or follows a *cue*: a digit, an at sign, a spelled-out dot, or a title or
salutation. Any segment containing or shortly after a cue is a candidate. So is any segment whose
*outline* (its sequence of token classes) matches that of a labelled span without a cue.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from cohortqc.llm.hashing import RollingHash, hash_strings, combine_hashes
from cohortqc.llm.pii.patterns import LUHN_DOUBLED

MAX_ENTITY_TOKENS = 16

_CUE_PATTERN = re.compile(
    r"[0-9@]|\b(?:dot|Mrs?|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sra?"
    r"|Dear|Name|Regards|Sincerely)\b",
    re.ASCII | re.IGNORECASE,
)
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S|\n")
_MAX_CUE_DISTANCE = 3
_MARGIN = 2
_TOKEN_CLASSES = (
    "edge",
    "digits",
    "lower",
    "title",
    "upper",
    "hex",
    "mixed",
    "spelled",
    *"@.:-+(,/[",
    "?",
)
_WORD_TOKEN_CLASSES = range(1, _TOKEN_CLASSES.index("spelled"))

# Maximum distance at which a token can affect a segment: a cue, plus the bracket preceding it.
CONTEXT_TOKENS = _MAX_CUE_DISTANCE + 1


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts as flat arrays, with padding tokens between texts."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spellings: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        padding = [""] * _MARGIN
        token_strings, counts = list(padding), []
        for text_tokens in map(_TOKEN_PATTERN.findall, texts):
            token_strings += text_tokens + padding
            counts.append(len(text_tokens))
        text_ids = np.repeat(np.arange(len(texts)), counts)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])[text_ids]
        positions = np.arange(len(text_ids)) + _MARGIN * (text_ids + 1)
        owners, starts, ends = (
            np.full(len(token_strings), fill, np.int32) for fill in (-1, -1, 0)
        )
        owners[positions] = text_ids
        starts[positions], ends[positions] = (
            pos - offsets for pos in _token_offsets(" ".join(texts))
        )
        return cls(owners, starts, ends, np.array(token_strings, object))


def _token_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the ``_TOKEN_PATTERN`` matches.

    Only distinct characters are classified.
    """
    codepoints = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    counts = np.bincount(codepoints)
    distinct_codepoints = np.flatnonzero(counts)

    def char_mask(predicate: Callable[[str], bool]) -> np.ndarray:
        lookup = np.zeros(len(counts), bool)
        lookup[distinct_codepoints] = [
            predicate(chr(code)) for code in distinct_codepoints
        ]
        return lookup[codepoints]

    in_word = char_mask(str.isalnum)
    in_token = char_mask(lambda char: char == "\n" or not char.isspace())
    is_boundary = ~(in_word[:-1] & in_word[1:])
    return np.flatnonzero(is_boundary & in_token[1:]), np.flatnonzero(
        is_boundary & in_token[:-1]
    )


class SegmentFeaturizer:
    """Computes the features of any token range ``[start, end)`` in constant time."""

    def __init__(self, tokens: Tokens):
        ids, vocab = pd.factorize(tokens.spellings)
        token_classes = [_sort(token) for token in vocab]
        token_digits = [
            "" if token.isalpha() else re.sub("[^0-9]", "", token) for token in vocab
        ]
        self._sort = np.array(
            [_TOKEN_CLASSES.index(token_class) for token_class in token_classes]
        )[ids]
        self._shape = hash_strings(map(_shape, vocab, token_classes))[ids]
        self._word = hash_strings(map(_word, vocab, token_classes))[ids]
        self._is_glued = np.append(False, tokens.starts[1:] == tokens.ends[:-1])
        self._shapes, self._spacing = RollingHash(self._shape), RollingHash(
            self._is_glued + 1
        )
        self._sorts = RollingHash(combine_hashes(self._sort))
        is_cue = np.array([bool(_CUE_PATTERN.search(token)) for token in vocab])[ids]
        # "at" is a common word, so it only counts as a cue after an opening bracket.
        is_bracketed = np.roll(
            np.isin(self._sort, [*map(_TOKEN_CLASSES.index, "[(")]), 1
        )
        self._n_cues = _running(
            is_cue | is_bracketed & (self._sort == _TOKEN_CLASSES.index("spelled"))
        )
        is_word = np.isin(self._sort, _WORD_TOKEN_CLASSES)
        self._n_breaks = _running(is_word & np.roll(is_word, 1))
        self._n_of_sort = [
            _running(self._sort == class_id) for class_id in range(len(_TOKEN_CLASSES))
        ]
        self._n_large = _running(
            np.array([(len(digits), digits) > (3, "255") for digits in token_digits])[
                ids
            ]
        )
        self._n_digits = _running(
            np.array([len(digits) for digits in token_digits])[ids]
        )
        ids_with_digits = ids[np.diff(self._n_digits) > 0]
        self._luhn_sums = _luhn_sums(
            "".join(np.array(token_digits, object)[ids_with_digits])
        )

    def candidates(
        self, start: int, stop: int, outlines: Sequence[tuple[int, int]] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return valid segments starting in ``[start, stop)`` that have a cue or match an outline."""
        all_starts = np.arange(start, min(stop, len(self._sort)))
        cued_starts = all_starts[
            self.has_cue(
                all_starts, np.minimum(all_starts + MAX_ENTITY_TOKENS, len(self._sort))
            )
        ]
        bounds_by_length = []
        for n_tokens in range(1, MAX_ENTITY_TOKENS + 1):
            known_outlines = [
                outline for length, outline in outlines if length == n_tokens
            ]
            starts = all_starts if known_outlines else cued_starts
            starts = starts[starts + n_tokens <= len(self._sort)]
            is_candidate = self.has_cue(starts, starts + n_tokens)
            if known_outlines:
                is_candidate |= np.isin(
                    self.outlines(starts, starts + n_tokens), known_outlines
                )
            bounds_by_length.append(
                np.stack([starts[is_candidate], starts[is_candidate] + n_tokens])
            )
        bounds = np.concatenate(bounds_by_length, axis=1)
        starts, ends = bounds[:, self.is_possible(*bounds)]
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order]

    def is_possible(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Check that each segment has valid boundary tokens and fits the length limit on one line."""
        n_edges = self._n_of_sort[_TOKEN_CLASSES.index("edge")]
        return (
            np.isin(
                self._sort[starts],
                [*_WORD_TOKEN_CLASSES, *map(_TOKEN_CLASSES.index, "+(")],
            )
            & np.isin(self._sort[ends - 1], _WORD_TOKEN_CLASSES)
            & (n_edges[ends] == n_edges[starts])
            & (ends - starts <= MAX_ENTITY_TOKENS)
        )

    def has_cue(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            self._n_cues[ends] > self._n_cues[np.maximum(starts - _MAX_CUE_DISTANCE, 0)]
        )

    def outlines(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._sorts.between(starts, ends).view(np.int64)

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one row of hashed features per segment."""
        token_class = self._sort
        shape = self._shape
        word = self._word
        no_space = self._is_glued
        spacing = self._spacing.between(starts + 1, ends)
        class_hash = combine_hashes(self._sorts.between(starts, ends), spacing)
        shape_hash = combine_hashes(self._shapes.between(starts, ends), spacing)
        class_counts = [
            prefix_sum[ends] - prefix_sum[starts] for prefix_sum in self._n_of_sort
        ]
        class_bitmask = sum(
            (count > 0) << bit for bit, count in enumerate(class_counts)
        )
        punctuation = combine_hashes(*class_counts[_WORD_TOKEN_CLASSES.stop :])
        n_word_breaks = self._n_breaks[ends] - self._n_breaks[starts + 1]
        digit_starts = self._n_digits[starts]
        digit_ends = self._n_digits[ends]
        n_digits = np.minimum(digit_ends - digit_starts, 30)
        parity = digit_ends % 2
        luhn_sum = (
            self._luhn_sums[parity, digit_ends] - self._luhn_sums[parity, digit_starts]
        )
        passes_luhn = (n_digits >= 13) & (luhn_sum % 10 == 0)
        prev_word = np.where(
            np.isin(token_class[starts - 1], _WORD_TOKEN_CLASSES),
            word[starts - 1],
            word[starts - 2],
        )
        templates = [
            (np.zeros_like(starts),),
            (shape_hash, passes_luhn),
            (class_hash, self._n_large[ends] > self._n_large[starts]),
            (class_bitmask,),
            (class_bitmask, ends - starts),
            (punctuation, n_word_breaks),
            (
                punctuation,
                n_word_breaks,
                token_class[starts + 1],
                token_class[ends - 2],
            ),
            (class_bitmask, n_digits, passes_luhn),
            (word[starts],),
            (word[ends - 1], token_class[starts]),
            (prev_word, class_bitmask),
            (prev_word, token_class[starts]),
            (word[starts - 2], word[starts - 1]),
            (shape[starts - 1], no_space[starts], shape[starts]),
            (shape[ends - 1], no_space[ends], shape[ends]),
            (token_class[starts - 1], no_space[starts], token_class[starts]),
            (token_class[ends - 1], no_space[ends], token_class[ends]),
            (
                no_space[starts - 1] & no_space[starts],
                no_space[starts] * token_class[starts - 1],
            ),
            (no_space[ends] & no_space[ends + 1], no_space[ends] * token_class[ends]),
        ]
        hashed = [
            combine_hashes(*parts, template_id)
            for template_id, parts in enumerate(templates)
        ]
        return np.stack(hashed, axis=1).view(np.int64)


def _running(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, dtype=np.int32, include_initial=True)


def _luhn_sums(digits: str) -> np.ndarray:
    """Return two rows of Luhn prefix sums, doubling the even and the odd positions respectively."""
    values = np.frombuffer(digits.encode(), np.uint8) - ord("0")
    doubled = np.array(LUHN_DOUBLED)[values]
    parity = np.arange(len(values)) % 2
    return np.stack(
        [
            _running(np.where(parity == doubled_parity, doubled, values))
            for doubled_parity in (0, 1)
        ]
    )


def _sort(token: str) -> str:
    if not token.strip():
        return "edge"
    if not token.isalnum():
        return token if token in _TOKEN_CLASSES else "?"
    if token.isdigit():
        return "digits"
    if token.lower() in ("at", "dot"):
        return "spelled"
    if token.isalpha():
        return "title" if token.istitle() else "upper" if token.isupper() else "lower"
    return "hex" if re.fullmatch("[0-9a-fA-F]{1,4}", token) else "mixed"


def _shape(token: str, sort: str) -> str:
    """Return the token class (``sort``), refined by digit count or a leading country code."""
    if not token.isalpha() and re.match("[A-Z]{2}[0-9]{2}", token):
        return f"coded {len(token) // 8}"
    return (
        f"digits {len(token)}" if sort == "digits" else token if sort == "?" else sort
    )


def _word(token: str, sort: str) -> str:
    return token.lower() if token.isalpha() else _shape(token, sort)

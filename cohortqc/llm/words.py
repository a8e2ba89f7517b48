"""Tokenize batches of text into integer arrays for operators that run inside Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cohortqc.functions.indexing import ranges
from cohortqc.llm.hashing import hash_strings, combine_hashes

_SLICE_BYTES = 2**20
_ROW_BYTES = 512


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about one megabyte each, to bound task memory. Texts are never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF, treating nulls as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice].fill_null(""))
                for row_slice in iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(make_valid_utf8("text"))


@dataclass(frozen=True)
class Words:
    """The tokens of a batch of texts, flattened in order.

    For each token, ``ids`` holds its ``vocabulary`` index and ``owners`` the index of its text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    def offsets(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return each text's start offset in the token array, followed by the end offset.

        If ``positions`` is given, the offsets refer to that subset of the tokens.
        """
        text_indices = self.owners if positions is None else self.owners[positions]
        return np.searchsorted(text_indices, np.arange(self.n_texts + 1))

    def hashes(self) -> np.ndarray:
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return hash_strings(vocab_bytes)[self.ids]

    def shingle_starts(self, width: int) -> np.ndarray:
        """Return the start position of every ``width``-token shingle within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every ``width``-token shingle."""
        hashes = self.hashes()
        starts = self.shingle_starts(width)
        n_windows = max(len(hashes) - width + 1, 0)
        return (
            starts,
            combine_hashes(*(hashes[i : i + n_windows] for i in range(width)))[starts],
        )

    def padded(self, width: int) -> "Words":
        """Right-pad texts shorter than ``width`` with space tokens. Empty texts stay empty."""
        offsets = self.offsets()
        lengths = np.diff(offsets)
        pad_positions = np.repeat(
            offsets[1:], np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        )
        return Words(
            pa.concat_arrays([self.vocabulary, pa.array([" "], self.vocabulary.type)]),
            np.insert(self.ids, pad_positions, len(self.vocabulary)),
            np.insert(self.owners, pad_positions, self.owners[pad_positions - 1]),
            self.n_texts,
        )


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = token_lists.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    is_nonempty = token_ids != encoded.dictionary.index("").as_py()
    return Words(
        encoded.dictionary,
        token_ids[is_nonempty],
        text_indices[is_nonempty],
        len(texts),
    )


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase, NFKD-normalized alphanumeric tokens in any script.

    Punctuation is dropped, and each Chinese or Japanese character is a separate token. The regexes
    run only on the vocabulary, not on every occurrence of a token.
    """
    raw_tokens = tokenize_on_whitespace(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_tokens.vocabulary, "NFKD"))
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pN\pM]+", " ")
    subtokens = tokenize_on_whitespace(
        pc.replace_substring_regex(
            normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
    )
    offsets = subtokens.offsets()
    n_subtokens = np.diff(offsets)[raw_tokens.ids]
    token_ids = subtokens.ids[ranges(offsets[raw_tokens.ids], n_subtokens)]
    return Words(
        subtokens.vocabulary,
        token_ids,
        np.repeat(raw_tokens.owners, n_subtokens),
        len(texts),
    )

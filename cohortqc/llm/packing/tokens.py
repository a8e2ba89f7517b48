"""Tokenize texts into little-endian 32-bit token ids that a trainer can memory-map.

Tokenizers spend most of their time normalising and pre-tokenizing repeated words. If probe inputs
show that the ids are unaffected, each word is encoded once and cached, and plain words go directly
to the tokenizer's model. Otherwise, the full text is passed to the tokenizer unchanged.
"""

import re
import struct
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from cohortqc.llm.words import iter_text_slices

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1_000_000

# Matches about 1 MiB of text, extended to the end of the current word.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,:;!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")


def with_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Set ``ids`` to the token ids of ``text`` followed by ``end_id``, adding no special tokens.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to be readable from the driver.
    Null text is treated as empty and produces only ``end_id``. Texts are never truncated.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    can_encode_by_word = _splits_on_whitespace(tokenizer)
    letter_mapping = _build_letter_mapping(tokenizer)
    end_bytes = as_bytes([end_id])

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers reuse broadcast values across tasks, so a cache stored there is reused too.
        word_cache = broadcast_state.value.setdefault(
            "words", _WordTokenCache(broadcast_state.value["tokenizer"], letter_mapping)
        )
        encode = word_cache.words_of if can_encode_by_word else word_cache.whole
        for texts in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_text_slices(batch)
        ):
            yield pa.array(
                [encode(text or b"") + end_bytes for text in texts.to_pylist()],
                pa.binary(),
            )

    # Mark the UDF nondeterministic, or Spark would duplicate it into every filter on its result.
    tokenize_udf = arrow_udf(tokenize, "binary").asNondeterministic()
    return docs.withColumn("ids", tokenize_udf(make_valid_utf8("text").cast("binary")))


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordTokenCache(dict):
    """Maps words to token ids, caching the first ``WORD_CACHE_SIZE`` distinct words."""

    def __init__(self, tokenizer: Tokenizer, letter_mapping: dict[int, str] | None):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = letter_mapping

    def __missing__(self, word: bytes) -> bytes:
        plain_match = self._spellings and _PLAIN_WORD_PATTERN.fullmatch(word.decode())
        if not plain_match:
            ids = self.whole(word)
        elif plain_match[2]:
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            tokens = self._model.tokenize(plain_match[1].translate(self._spellings))
            ids = as_bytes([token.id for token in tokens])
        if len(self) < WORD_CACHE_SIZE and len(word) <= 32:
            self[word] = ids
        return ids

    def whole(self, text: bytes) -> bytes:
        return as_bytes(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def words_of(self, text: bytes) -> bytes:
        word_chunks = (chunk[0].split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text))
        return b"".join(b"".join(map(self.__getitem__, words)) for words in word_chunks)


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check that whitespace only separates words, so a word's ids do not depend on its context."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe_words = ["It's", "42,", "(déjà", "vu)", "'s", "."]
    per_word_ids = [token_id for word in probe_words for token_id in encode(word)]
    separators = (*" \t\n\x0b\x0c\r", "  ", " \r\n")
    return all(
        token.split() == [token] for token in _get_added_tokens(tokenizer)
    ) and all(
        encode(separator.join(["", *probe_words, ""])) == per_word_ids
        for separator in separators
    )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each letter to its normalised, pre-tokenized form, or return None if that is unsafe.

    The mapping is valid only if a run of letters is normalised per letter and stays one pre-token.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    has_plain_token = any(
        set(token) <= {*_LETTERS, *_PUNCTUATION}
        for token in _get_added_tokens(tokenizer)
    )
    if normalizer is None or pre_tokenizer is None or has_plain_token:
        return None

    def pre_tokenize(text: str) -> list[str]:
        return [
            pre_token
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    letter_mapping = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    probe = "".join(map("".join, product(_LETTERS, repeat=2)))
    is_valid = all(
        pre_tokenize(probe + mark)
        == [probe.translate(letter_mapping), *pre_tokenize(mark)]
        for mark in _PUNCTUATION
    )
    return letter_mapping if is_valid else None


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]

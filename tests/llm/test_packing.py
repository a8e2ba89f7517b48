import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cohortqc.llm import queries
from cohortqc.llm.packing import tokens
from cohortqc.llm.packing.least_squares import count_pieces_used, solve_repeat_counts
from cohortqc.llm.packing.plan import (
    plan_best_fit_patterns,
    plan_slots,
    plan_least_squares_patterns,
)
from cohortqc.llm.packing.sequences import assemble_sequences, pack_documents
from cohortqc.llm.packing.tokens import TOKEN_ID_DTYPE, as_bytes, with_token_ids
from tests.llm.corpora import collect_by_doc_id, documents, make_prose, table

# Synthetic tokenizer edge cases: whitespace variants, combining marks and literal special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "It's 1984,isn't it?! 'S  'll x y\x1cz\x85w",
    "é ́a J̌ ΟΔΟΣ İ ǅ \x00 漢字 👩‍🔬",
    "a<|endoftext|>b <|startoftext|> <|end oftext|>",
    "x" * 5000,
]

histograms = st.lists(st.integers(0, 30), min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def validated_sequence_lengths(pieces: list, window: int) -> list[int]:
    """Return the token count per sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_fit_as_well_as_dense_solver(seed):
    histogram = np.array([0, *np.random.default_rng(seed).integers(1, 1000, 16)])
    all_patterns = [
        row for row in combinations_with_replacement(range(17), 3) if sum(row) == 16
    ]
    matrix = np.array(
        [np.bincount(row, minlength=17)[1:] for row in all_patterns], float
    )
    dense_repeats = np.zeros(len(all_patterns))
    dense_residual = histogram[1:].astype(float)
    for i in list(range(len(all_patterns))) * 500:
        step = max(
            matrix[i] @ dense_residual / (matrix[i] @ matrix[i]), -dense_repeats[i]
        )
        dense_repeats[i] += step
        dense_residual -= step * matrix[i]
    patterns, repeats = solve_repeat_counts(histogram)
    assert (patterns.sum(axis=1) == 16).all() and (repeats > 0).all()
    residual = histogram - count_pieces_used(patterns, repeats, 17)
    assert residual @ residual <= 1.01 * (dense_residual @ dense_residual) + 1


def test_least_squares_packs_most_of_large_corpus_with_small_plan():
    lengths = np.random.default_rng(0).lognormal(6.6, 1.0, 10**6).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 10**5
    _, remaining = plan_least_squares_patterns(histogram)
    assert min(remaining) >= 0 and np.arange(2049) @ remaining < 0.02 * (
        np.arange(2049) @ histogram
    )
    assert len(plan_slots(histogram, 8)) < 100_000


@given(histograms)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    window, capacities = len(histogram) - 1, []
    for length in np.repeat(np.arange(window + 1), histogram)[::-1]:
        best_capacity = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        capacities = [
            *(Counter(capacities) - Counter([best_capacity])).elements(),
            best_capacity - length,
        ]
    patterns = plan_best_fit_patterns(histogram.tolist())
    assert sorted(
        capacity for _, repeats, capacity in patterns for _ in range(repeats)
    ) == sorted(capacities)


@settings(deadline=None)
@given(histograms, st.integers(0, 24))
def test_slots_assign_each_piece_once_without_overlap(histogram, max_padding):
    ranks, positions = defaultdict(list), []
    for slot in plan_slots(histogram, max_padding):
        for i in range(slot.count):
            group, copy_index = divmod(i, slot.copies)
            start = slot.first_position + group * slot.stride + copy_index * slot.length
            positions += range(start, start + slot.length)
            ranks[slot.length].append(slot.first_rank + i)
    assert all(
        ranks[length] == list(range(count)) for length, count in enumerate(histogram)
    )
    assert len(set(positions)) == len(positions)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    texts = [*EDGE_CASE_TEXTS, f"{make_prose(1000, 1)}\n" * 170]
    docs = with_token_ids(documents(spark, enumerate(texts)), tokenizer_path(name), 1)
    assert collect_by_doc_id(docs, "ids") == dict(
        enumerate(map(as_bytes, reference_token_ids(texts, name)))
    )


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    letter_mapping = tokens._build_letter_mapping(tokenizer)
    assert tokens._splits_on_whitespace(tokenizer) and letter_mapping
    cache = tokens._WordTokenCache(tokenizer, letter_mapping)

    @settings(max_examples=1000, deadline=None)
    @given(
        st.text("aSÉßÿµª.,'1 \n\u0301")
        | st.text(st.characters(max_codepoint=255))
        | st.text()
    )
    def assert_encodings_match(text: str) -> None:
        assert cache.words_of(text.encode()) == cache.whole(text.encode())

    assert_encodings_match()


def test_documents_round_trip_through_packed_sequences(spark, many_partitions):
    texts = [*EDGE_CASE_TEXTS, *(make_prose(n % 70 + 1, n) for n in range(300))]
    rows = [*enumerate(texts), (None, "No id."), (8, texts[8]), (8, "Another text.")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["ids", "length", "start"], lit("x"))
    )
    pieces = pack_documents(
        with_token_ids(docs, tokenizer_path(), 1), window=128, max_padding=2
    )
    assert min(validated_sequence_lengths(pieces.collect(), 128)[:-1]) >= 126
    actual = []
    for sequence in assemble_sequences(pieces, window=128, pad_id=70_000).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert ids[sequence.n_tokens :] == [70_000] * (128 - sequence.n_tokens)
        for offset, length, doc_id, start in sequence.pieces:
            actual += [(doc_id, start + i, ids[offset + i]) for i in range(length)]
    expected = zip(rows, reference_token_ids([text for _, text in rows]))
    assert Counter(actual) == Counter(
        (doc_id, *token) for (doc_id, _), ids in expected for token in enumerate(ids)
    )


@pytest.mark.parametrize(("max_padding", "n_sequences"), [(0, 60), (100, 100)])
def test_documents_that_cannot_fill_a_window_are_split_unless_padding_is_allowed(
    spark, max_padding, n_sequences
):
    docs = table(
        spark,
        [(n, as_bytes([n] * 60)) for n in range(100)],
        "doc_id bigint, ids binary",
    )
    pieces = pack_documents(docs.repartition(4), 100, max_padding).collect()
    lengths = validated_sequence_lengths(pieces, 100)
    assert (len(lengths), sum(lengths)) == (n_sequences, 6000)
    assert all(piece.ids == as_bytes([piece.doc_id] * piece.length) for piece in pieces)


def test_empty_input_returns_no_rows(spark):
    pieces = pack_documents(with_token_ids(documents(spark, []), tokenizer_path(), 1))
    assert pieces.collect() == assemble_sequences(pieces).collect() == []


def test_corpus_is_packed_losslessly_with_little_padding_and_few_splits(
    spark, study_dir
):
    docs = pq.read_table(f"{study_dir}/documents.parquet").to_pydict()
    ids_by_doc = dict(zip(docs["doc_id"], reference_token_ids(docs["text"])))
    pieces = queries.packed_pieces(spark, study_dir).collect()
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        token_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start : token_counts[piece.doc_id]])
        )
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        len(validated_sequence_lengths(pieces, 2048))
        <= 1.002 * token_counts.total() / 2048 + 1
    )
    assert len(pieces) <= 1.05 * sum(-(-n // 2048) for n in token_counts.values())

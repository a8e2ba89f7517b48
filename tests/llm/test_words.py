import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cohortqc.llm.expressions import covered_length, let, totals_before
from cohortqc.llm.hashing import RollingHash, combine_hashes, minhash
from cohortqc.llm.sieve import BloomFilter
from cohortqc.llm.words import (
    Words,
    tokenize_normalized,
    iter_text_slices,
    tokenize_on_whitespace,
)
from tests.llm.corpora import table


def spelled(words: Words) -> list[list[str]]:
    tokens = np.array(words.vocabulary.to_pylist(), object)[words.ids]
    return [
        list(doc_tokens) for doc_tokens in np.split(tokens, words.offsets()[1:])[:-1]
    ]


@given(st.lists(st.text("aBé \t\n\x0b\x0c\r\x1c\x85\xa0É", max_size=12)))
def test_whitespace_tokenizer_splits_on_ascii_whitespace_only(texts):
    expected = [re.findall(r"[^ \t-\r]+", text.replace("B", "b")) for text in texts]
    assert spelled(tokenize_on_whitespace(pa.array(texts, pa.string()))) == expected


def test_normalized_tokenizer_ignores_case_unicode_form_and_punctuation():
    texts = pa.array(["Don’t—STOP, ﬁve!", "", "...", "東京 x2"])
    expected = [["don", "t", "stop", "five"], [], [], ["東", "京", "x2"]]
    assert spelled(tokenize_normalized(texts)) == expected


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * 700_000, None, "", "y" * 3_000_000, "z"] * 2)
    assert [
        index
        for text_slice in iter_text_slices(texts)
        for index in range(10)[text_slice]
    ] == list(range(10))


def test_rolling_hash_is_position_independent():
    hashes = RollingHash(combine_hashes(np.array([7, 8, 9, 1, 7, 8, 9, 8, 7])))
    original, repeated, reordered = hashes.between(
        np.array([0, 4, 6]), np.array([3, 7, 9])
    )
    assert original == repeated != reordered


def test_minhash_estimates_jaccard_similarity():
    members = combine_hashes(np.r_[np.arange(-1, 299), np.arange(99, 399)])
    signature_a, signature_b = minhash(members, np.array([0, 300, 600]), 4000)
    assert abs(np.mean(signature_a == signature_b) - 0.5) < 0.03


def test_array_prefix_sums_and_covered_length(spark):
    arrays = [[], [5], [9, 0, 2, 2], list(range(0, 150, 3))]
    df = table(spark, zip(arrays), "numbers array<int>")
    result_df = df.select(
        let(col("numbers"), totals_before), covered_length(col("numbers"), 4)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (
            [sum(numbers[:i]) for i in range(len(numbers))],
            len({n + k for n in numbers for k in range(4)}),
        )
        for numbers in arrays
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.split(combine_hashes(np.arange(40_000)), 2)
    bloom_filter = BloomFilter(
        table(spark, zip(members.view(np.int64)), "seed bigint"), "seed"
    )
    assert bloom_filter.passes(members).all()
    assert bloom_filter.passes(non_members).mean() < 0.005

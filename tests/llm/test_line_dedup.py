import re
from functools import partial
from itertools import pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import lit

from cohortqc.llm import line_dedup
from cohortqc.llm.line_dedup import (
    ChunkingConfig,
    deduplicate_lines,
    split_into_chunks,
    remove_duplicate_lines,
)
from cohortqc.operators.joins import attach_measured
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    get_physical_plan,
    make_prose,
)


def lines(count: int, seed: int) -> list[str]:
    return [make_prose(5, 1_000_000 * seed + i) for i in range(count)]


def test_chunks_cover_text_and_are_shift_resistant(spark):
    doc_lines = lines(300, 1)
    docs = documents(
        spark, [(1, "\n".join(doc_lines)), (2, "\n".join(lines(7, 2) + doc_lines))]
    )
    for config in (
        ChunkingConfig(),
        ChunkingConfig(window=4, cut_percent=25, min_lines=3),
    ):
        chunks = split_into_chunks(docs, config).orderBy("first_line").collect()
        original, shifted = (
            [row.body for row in chunks if row.key.doc_id == doc_id]
            for doc_id in (1, 2)
        )
        assert list(dict.fromkeys("\n".join(original).split("\n"))) == doc_lines
        assert min(row.n_lines for row in chunks) == config.min_lines
        assert len(original) > 40 and set(original[config.window - 1 :]) <= set(shifted)


def test_removes_duplicate_passage_at_any_offset_but_keeps_isolated_and_unique_lines(
    spark,
):
    passage = lines(40, 0)
    footer = "The same single line ends every page."
    texts = {
        i: [*lines(i, i), *passage, *lines(4, -i - 50), footer] for i in range(1, 9)
    }
    docs = documents(
        spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in texts.items()]
    )
    for row in remove_duplicate_lines(docs).collect():
        before, after = texts[row.doc_id], row.text.split("\n")
        assert after == [line for line in before if line in after]
        assert set(before) - set(after) <= set(passage)
        assert row.n_lines_removed == len(before) - len(after)
        assert (
            row.n_lines_removed == 0 if row.doc_id == 1 else row.n_lines_removed >= 32
        )


def test_removes_most_lines_of_short_duplicate_passages(spark):
    texts = [
        lines(3, 1000 + i) + lines(6, i // 2) + lines(3, 2000 + i) for i in range(200)
    ]
    cleaned = remove_duplicate_lines(documents(spark, enumerate(map("\n".join, texts))))
    assert sum(collect_by_doc_id(cleaned, "n_lines_removed").values()) > 0.7 * 600


@pytest.mark.parametrize(
    "sizes", [(51,), (25, 26), (1, 50), (17, 17, 17), (13, 13, 13, 13)]
)
def test_fully_removes_passage_of_few_long_lines_regardless_of_chunk_boundaries(
    spark, sizes
):
    rows, expected = [], {}
    for doc_id in range(80):
        passage = [
            make_prose(size, 10 * (doc_id // 2) + i) for i, size in enumerate(sizes)
        ]
        prefix = lines(doc_id % 3, 1000 + doc_id)
        suffix = lines(doc_id % 5, 2000 + doc_id)
        rows.append((doc_id, "\n".join(prefix + passage + suffix)))
        expected[doc_id] = "\n".join(prefix + suffix) if doc_id % 2 else rows[-1][1]
    assert (
        collect_by_doc_id(remove_duplicate_lines(documents(spark, rows)), "text")
        == expected
    )


def test_size_based_chunks_must_exceed_thresholds_and_exclude_blank_lines(spark):
    sizes = [0, 50, 0, 51, 0, 12, 13, 13, 0, 0]
    text = "\n".join(
        make_prose(size, i) if size else " " for i, size in enumerate(sizes)
    )
    docs = documents(spark, [(1, text)])
    chunks = split_into_chunks(docs, ChunkingConfig(cut_percent=0)).select(
        "first_line", "n_lines"
    )
    assert_rows_equal(chunks, [(0, len(sizes)), (3, 1), (6, 2)])
    chunks = split_into_chunks(docs, ChunkingConfig(cut_percent=100)).select(
        "first_line", "n_lines"
    )
    assert_rows_equal(chunks, [(3, 1), *((start, 2) for start in range(7)), (7, 3)])


def test_collapses_repeating_pattern_to_first_occurrence(spark):
    patterns = {i: lines(1 + i % 3, i) for i in range(120)}
    rows = [
        (doc_id, "\n".join(pattern * (4, 100)[doc_id % 2]))
        for doc_id, pattern in patterns.items()
    ]
    expected = {doc_id: "\n".join(pattern) for doc_id, pattern in patterns.items()}
    assert (
        collect_by_doc_id(remove_duplicate_lines(documents(spark, rows)), "text")
        == expected
    )


def test_removes_long_duplicate_passage_with_no_chunk_boundary(spark):
    texts = {i: lines(2, i) + lines(20, 0) + lines(2, 10 + i) for i in (1, 2)}
    docs = documents(
        spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in texts.items()]
    )
    cleaned = remove_duplicate_lines(docs, ChunkingConfig(cut_percent=0))
    assert collect_by_doc_id(cleaned, "n_lines_removed") == {1: 0, 2: 20}


def test_matches_sequential_chunk_deduplication(spark, many_partitions):
    rng = Random(1)
    line_pool = [*lines(4, 3), "", "}", "é😀 " * 9 + "\r"]
    texts = {
        doc_id: rng.choices(line_pool, k=rng.randint(1, 40)) for doc_id in range(60)
    }
    docs = documents(
        spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in texts.items()]
    )
    seen, removed = set(), set()
    for chunk in split_into_chunks(docs).orderBy("key", "first_line").collect():
        if chunk.body in seen:
            removed |= {
                (chunk.key.doc_id, chunk.first_line + k) for k in range(chunk.n_lines)
            }
        seen.add(chunk.body)
    assert removed
    assert collect_by_doc_id(remove_duplicate_lines(docs), "text") == {
        doc_id: "\n".join(
            line for i, line in enumerate(doc_lines) if (doc_id, i) not in removed
        )
        for doc_id, doc_lines in texts.items()
    }


def test_handles_edge_case_rows(spark):
    text = "\n".join(lines(9, 1))
    long_text = "\n".join(lines(30_000, 2))
    other_text = "\n".join(lines(5, 3))
    unchanged_rows = [
        (1, text),
        (1, text),
        (1, other_text),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    unchanged_rows += [(7, "}\n}"), (8, "}\n}")]
    docs = documents(spark, [*unchanged_rows, (2, text), (None, text), (6, long_text)])
    docs = docs.withColumns({"n_chars": lit(-1), "n_lines_removed": lit("stale")})
    cleaned = remove_duplicate_lines(docs)
    assert cleaned.columns == docs.columns
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_chars", "n_lines_removed"),
        [
            *((*row, -1, 0) for row in unchanged_rows),
            (2, "", 0, 9),
            (None, "", 0, 9),
            (6, "", 0, 30_000),
        ],
    )
    assert_rows_equal(deduplicate_lines(docs), docs.filter("doc_id NOT IN (2, 6)"))
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(cleaned) + get_physical_plan(split_into_chunks(docs)),
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()


def test_preserves_non_numeric_n_chars_column(spark):
    text = "\n".join(lines(9, 1))
    docs = documents(spark, [(1, text), (2, text)]).withColumn("n_chars", lit([7]))
    assert collect_by_doc_id(remove_duplicate_lines(docs), "n_chars") == {
        1: [7],
        2: [7],
    }


def reference_chunk_extents(doc_lines: list[str]) -> set[tuple[int, int]]:
    """Return the (first line, line count) of each chunk under the default chunking config."""
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in doc_lines]
    rolling_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64 for prev, curr in pairwise([0, *hashes])
    ]
    is_boundary = [(value - (value >> 63 << 64)) % 100 < 75 for value in rolling_hashes]
    pairs = list(pairwise(doc_lines))
    boundaries = [i for i in range(len(pairs)) if not i or is_boundary[i]]
    ends = [
        min((i for i in boundaries if i >= start + 2), default=len(doc_lines))
        for start in boundaries
    ]
    extents = {(start, end - start) for start, end in zip(boundaries, ends)}
    extents |= {
        (i, 2) for start, n in extents if n > 12 for i in range(start, start + n - 1)
    }
    word_counts = [len(line.split()) for line in doc_lines]
    for i, (left, right) in enumerate(pairwise(word_counts)):
        if pairs.count(pairs[i]) > 1 or (left and right and left + right > 25):
            extents.add((i, 2))
    return extents | {(i, 1) for i, n_words in enumerate(word_counts) if n_words > 50}


def test_matches_python_reference_with_broadcast_joins_disabled(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        line_dedup, "attach_measured", partial(attach_measured, limit_bytes=0)
    )
    rng = Random(2)
    line_pool = [
        "",
        "}",
        *(make_prose(size, i) for i, size in enumerate([1, 2, 3, 4, 5, 14, 14, 60])),
    ]
    texts = {
        doc_id: rng.choices(line_pool, k=rng.randint(1, 30)) for doc_id in range(40)
    }
    seen, expected = set(), {}
    for doc_id, doc_lines in texts.items():
        removed = set()
        for start, n_lines in sorted(reference_chunk_extents(doc_lines)):
            body = "\n".join(doc_lines[start : start + n_lines])
            if body in seen and len("".join(body.split())) >= 16:
                removed.update(range(start, start + n_lines))
            seen.add(body)
        expected[doc_id] = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        )
    docs = documents(
        spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in texts.items()]
    )
    assert collect_by_doc_id(remove_duplicate_lines(docs), "text") == expected

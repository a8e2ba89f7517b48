import re

from cohortqc.llm.line_dedup import remove_duplicate_lines
from cohortqc.llm.remnants import deduplicate_lines_and_drop_remnants
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    get_physical_plan,
    make_prose,
)


def similarity(left: str, right: str) -> float:
    shingle_sets = [
        set(zip(*(text.split()[i:] for i in range(5)))) for text in (left, right)
    ]
    return len(shingle_sets[0] & shingle_sets[1]) / len(
        shingle_sets[0] | shingle_sets[1]
    )


def test_trimmed_document_is_dropped_only_if_it_was_a_near_duplicate(
    spark, many_partitions
):
    texts = {}
    for n_edits in range(11, 22):
        lines = [make_prose(20, 100 * n_edits + i) for i in range(24)]
        edited_lines = [f"Edited {line}" for line in lines[:n_edits]]
        texts[n_edits] = "\n".join(lines)
        texts[100 + n_edits] = "\n".join(edited_lines + lines[n_edits:])
    near_duplicate_ids = {
        doc_id
        for doc_id in texts
        if doc_id > 100 and similarity(texts[doc_id], texts[doc_id - 100]) >= 0.75
    }
    assert 3 < len(near_duplicate_ids) < 11
    docs = documents(spark, texts.items())
    trimmed_texts = collect_by_doc_id(remove_duplicate_lines(docs), "text")
    assert all(
        similarity(trimmed_texts[doc_id], texts[doc_id - 100]) < 0.75
        for doc_id in near_duplicate_ids
    )
    expected = {
        doc_id: text
        for doc_id, text in trimmed_texts.items()
        if doc_id not in near_duplicate_ids
    }
    assert (
        collect_by_doc_id(deduplicate_lines_and_drop_remnants(docs), "text") == expected
    )


def test_only_trimmed_documents_are_revalidated(spark):
    shared_passage = make_prose(60, 0)
    body = make_prose(40, 1)
    long_text = f"{make_prose(100_000, 2)}\n{shared_passage}"
    unchanged_rows = [(1, long_text), (2, "short"), (3, None), (4, "")]
    rows_to_trim = [
        (5, f"Too little.\n{shared_passage}"),
        (6, shared_passage),
        *[(None, f"{body}\n{shared_passage}")] * 2,
    ]
    result = deduplicate_lines_and_drop_remnants(
        documents(spark, unchanged_rows + rows_to_trim)
    )
    assert_rows_equal(
        result, documents(spark, [*unchanged_rows, (None, body), (None, body)])
    )
    assert not re.search("Python|Arrow", get_physical_plan(result))

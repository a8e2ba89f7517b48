"""Tests for chat normalization and templating. All chat turns are synthetic."""

import hashlib
import json
import re
from random import Random

import pytest
from pyspark.sql.functions import array_join, col, length, lit, repeat, struct, to_json

from cohortqc.llm.chat.canonical import (
    collect_turns_in_parts,
    collect_turns,
    build_layout_catalog,
    with_turns,
)
from cohortqc.llm.chat.layouts import TurnSpec
from cohortqc.llm.chat.template import (
    ChatTemplate,
    extract_span_texts,
    parse_turns,
    apply_chat_template,
)
from cohortqc.llm.queries import chat_round_trip
from tests.comparison import assert_rows_equal
from tests.llm.corpora import get_physical_plan, table

TURNS_SCHEMA = "id int, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
RECORD_CASES = [
    (
        {"prompt": "Hi", "completion": "Hello", "messages": None},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"answer": "Hello", "n": [[1]], "question": "Hi", "system": ""},
        "question_answer",
        EXCHANGE,
    ),
    (
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"instruction": "Hi", "context": "", "response": "Hello"},
        "instruction_context",
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"value": "Hello", "from": "gpt"},
            ]
        },
        "conversations",
        EXCHANGE,
    ),
    (
        {"dialog": {"turns": [{"author": {"role": "bot"}, "utterance": '["x"]'}]}},
        "dialog",
        [("assistant", '["x"]')],
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "H"}, {"image": 1}, {"text": "i"}],
                },
                {"role": "tool", "content": None},
                None,
            ]
        },
        "messages",
        [("user", "Hi"), ("tool", ""), ("", "")],
    ),
    ({"meta": {"prompt": "Hi", "completion": "Hello"}}, None, None),
    (
        {"prompt": "a", "completion": None},
        "prompt_completion",
        [("user", "a"), ("assistant", "")],
    ),
    (
        {"prompt": "Hi", "completion": None, "response": "Hello"},
        "prompt_response",
        EXCHANGE,
    ),
    ({"messages": [{"role": "user", "content": None}]}, "messages", [("user", "")]),
    ({"prompt": None, "completion": None}, None, None),
    ({"prompt": "Hi"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def test_detects_and_normalizes_each_layout_without_python_udfs(spark):
    texts = [json.dumps(record) for record, _, _ in RECORD_CASES] + [
        None,
        "",
        "{broken",
    ]
    records = table(spark, [*enumerate(texts), (0, texts[0])], "id int, record string")
    records = records.withColumns(
        dict.fromkeys(["row", "parsed", "paths", "layout"], lit("own"))
    )
    turns_df = with_turns(records)
    assert turns_df.columns == [*records.columns, "fingerprint", "turns"]
    actual = [(row.layout, row.turns) for row in turns_df.orderBy("id").collect()]
    assert (
        actual
        == [case[1:] for case in [RECORD_CASES[0], *RECORD_CASES]] + [(None, None)] * 3
    )
    assert not re.search(
        "Python|Arrow", get_physical_plan(apply_chat_template(turns_df))
    )
    assert apply_chat_template(with_turns(records.limit(0))).isEmpty()


def test_very_long_turn_is_not_truncated(spark):
    prompt = repeat(lit("x"), col("id") + 20_000_001).alias("prompt")
    record = to_json(struct(prompt, lit("ok").alias("completion")))
    turns_df = with_turns(spark.range(1).select(record.alias("record")))
    assert turns_df.select(length(col("turns")[0].text)).first() == (20_000_001,)


def test_fingerprint_depends_only_on_json_paths(spark):
    texts = [
        '{"q": {"a": "x"}, "n": [1]}',
        '{"n": [2, 3], "q": {"a": 5}, "z": null}',
        '{"a": "x"}',
    ]
    records = table(spark, zip(texts), "record string")
    catalog = build_layout_catalog(records, {"own": (TurnSpec("user", "q.a"),)})
    assert_rows_equal(
        catalog.select(array_join("paths", " "), "n_records", "layout"),
        [("n n[] q q.a", 2, "own"), ("a", 1, None)],
    )


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 7, "b", "y"),
        (1, 7, "b", None),
        (1, -1, None, "first"),
    ]
    rows += [(None, 0, "user", "x")] * 2
    conversations = collect_turns(
        table(spark, rows, "conv_id int, turn int, role string, text string")
    )
    assert dict(conversations.collect()) == {
        1: [("", "first"), ("b", ""), ("b", "y"), ("a", "last")],
        None: [("user", "x")] * 2,
    }


def test_splits_long_conversation_into_size_limited_parts(spark):
    rows = [(None, i // 50, "user", f"{i:032}") for i in range(100)] + [
        (1, 0, "user", "Hi")
    ]
    turns_df = table(
        spark, rows[::-1], "conv_id int, turn int, role string, text string"
    )
    unsplit, *parts = (
        collect_turns_in_parts(turns_df, part_bytes=1000).orderBy("part").collect()
    )
    assert unsplit == (1, None, [("user", "Hi")])
    assert [len(row.turns) for row in parts] == [10] * 10
    assert [turn for row in parts for turn in row.turns] == [
        row[2:] for row in rows[:100]
    ]


def test_rejects_record_too_large_to_parse(spark):
    prompt = repeat(lit("x"), col("id") + 2**27).alias("prompt")
    record = to_json(struct(prompt, lit("ok").alias("completion")))
    with pytest.raises(Exception, match="bytes is too large to parse"):
        with_turns(spark.range(1).select(record.alias("record"))).select(
            "layout"
        ).collect()


def test_chat_template_matches_hand_computed_example(spark):
    turns = [("user", "😀<|im_end|>"), ("assistant", "ok")]
    result = apply_chat_template(
        table(spark, [(1, turns), (2, []), (3, None)], TURNS_SCHEMA)
    ).orderBy("id")
    expected_text = "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    actual = [(row.formatted, row.loss_spans) for row in result.collect()]
    assert actual == [(expected_text, [(62, 64)]), ("", []), (None, None)]
    with pytest.raises(ValueError):
        ChatTemplate(start="[INST]")


def test_adversarial_and_long_conversations_round_trip(spark):
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "\n",
        "$1",
        "%0A",
        "😀",
        "\ufeff",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turn_counts = [*(rng.randrange(7) for _ in range(300)), 20_000]
    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(n)]
        for n in turn_counts
    ]
    chats.append([("assistant", "<" + "\\" * 500_000 + "|" + "é" * 2_000_000)])
    formatted = col("formatted")
    result = apply_chat_template(table(spark, enumerate(chats), TURNS_SCHEMA)).select(
        "id",
        formatted,
        parse_turns(formatted),
        extract_span_texts(formatted, col("loss_spans")),
    )
    for chat_id, rendered, turns, span_texts in result.collect():
        assert turns == chats[chat_id]
        assert span_texts == [
            text for role, text in chats[chat_id] if role == "assistant"
        ]
        assert rendered.count("<|") == 2 * len(turns)


def test_digests_match_raw_turns_and_ignore_input_part_column(spark):
    rows = [(7, part, json.dumps(RECORD_CASES[0][0])) for part in (1, 2)]
    result = chat_round_trip(
        table(spark, rows, "conv_id bigint, part int, record string")
    )
    turns_hash, spans_hash = (
        hashlib.sha256(text) for text in (b"user\nHi\nassistant\nHello\n", b"Hello")
    )
    expected = (7, 2, turns_hash.hexdigest(), 5, spans_hash.hexdigest())
    assert_rows_equal(result.drop("formatted_chars"), [expected] * 2)

"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Special tokens begin with ``<|``. Message text is escaped by inserting a backslash between those two
characters, in addition to any already there. This prevents special token injection and is fully
reversible. Roles are percent-encoded. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    decode,
    encode,
    isnotnull,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from cohortqc.functions.arrays import evaluate_once
from cohortqc.llm.chat.layouts import turn
from cohortqc.llm.expressions import let, totals_before

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, the role, a newline, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not (self.start.startswith("<|") and self.end.startswith("<|")):
            raise ValueError(
                "Markers must begin with <|, since that is what texts are cleared of"
            )


CHATML_TEMPLATE = ChatTemplate()


def apply_chat_template(
    conversations: DataFrame, template: ChatTemplate = CHATML_TEMPLATE
) -> DataFrame:
    """Add or replace ``formatted`` and ``loss_spans``, derived from ``turns``.

    Each turn with a trained role gets a span over its text, with ``start`` and exclusive ``end``
    offsets in code points. Null ``turns`` yields nulls, and an empty array yields an empty string.
    """
    escaped_turns = transform(
        "turns", lambda message: turn(url_encode(message.role), _escape(message.text))
    )
    rendered = evaluate_once(
        let(escaped_turns, lambda turns: _render_turns(turns, template))
    )
    rendered_rows = conversations.select(
        struct("*").alias("row"), rendered.alias("rendered")
    )
    row = col("row").withField("formatted", col("rendered.formatted"))
    row = row.withField("loss_spans", col("rendered.loss_spans"))
    return rendered_rows.select(row.alias("row")).select("row.*")


def parse_turns(formatted: Column, template: ChatTemplate = CHATML_TEMPLATE) -> Column:
    """Parse rendered text back into its original turns."""

    def parse_turn(segment: Column) -> Column:
        role_and_text = split(substr(segment, lit(len(template.start) + 1)), "\n", 2)
        return let(
            role_and_text,
            lambda fields: turn(url_decode(fields[0]), _unescape(fields[1])),
        )

    return transform(
        array_remove(split(formatted, rf"\Q{template.end}\E\n"), ""), parse_turn
    )


def extract_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract each span's original text. Fixed-width UTF-32 avoids scanning to each offset."""

    def extract_span(span: Column, utf32_bytes: Column) -> Column:
        span_bytes = substring(
            utf32_bytes, 4 * span.start + 1, 4 * (span.end - span.start)
        )
        return _unescape(decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32"))

    encoded = encode(formatted, "UTF-32")
    return let(
        encoded,
        lambda utf32_bytes: transform(
            loss_spans, lambda span: extract_span(span, utf32_bytes)
        ),
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_header(message: Column) -> Column:
        return concat(lit(template.start), message.role, lit("\n"))

    def render_turn(message: Column) -> Column:
        return concat(render_header(message), message.text, lit(f"{template.end}\n"))

    def build_loss_span(message: Column, offset: Column) -> Column:
        start = (offset + length(render_header(message))).cast("int")
        span = struct(start.alias("start"), (start + length(message.text)).alias("end"))
        return when(url_decode(message.role).isin(*template.trained_roles), span)

    offsets = let(
        transform(turns, lambda message: length(render_turn(message))), totals_before
    )
    return struct(
        array_join(transform(turns, render_turn), "").alias("formatted"),
        F.filter(zip_with(turns, offsets, build_loss_span), isnotnull).alias(
            "loss_spans"
        ),
    )

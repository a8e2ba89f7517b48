"""Declarative mappings from the layouts of chat and instruction records to canonical turns.

Paths use dots for nested fields and ``[]`` for array elements.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    lit,
    nullif,
    struct,
    transform,
    try_variant_get,
    when,
)


def turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class TurnSpec:
    """Maps the text at ``path`` to a single turn with a fixed ``role``.

    Text at ``detail`` is appended after a blank line. An ``optional`` turn is omitted if empty.
    """

    role: str
    path: str
    detail: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        text = _text(record, self.path)
        if self.detail:
            text = concat_ws("\n\n", text, nullif(_text(record, self.detail), lit("")))
        turn_array = array(turn(lit(self.role), text))
        return (
            F.filter(turn_array, lambda message: message.text != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class MessageListSpec:
    """Maps each element of the array at ``path`` to a turn, using its ``role`` and ``text`` fields.

    The text may be an array of content parts, each with a ``text`` field. ``roles`` maps source
    role names to canonical ones.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        return transform(_get_variant_array(record, self.path), self._turn)

    def _turn(self, message: Column) -> Column:
        source_role = _text(message, self.role)
        mapped_roles = (
            when(source_role == alias, role) for alias, role in self.roles.items()
        )
        parts = transform(
            _get_variant_array(message, self.text), lambda part: _text(part, "text")
        )
        text = coalesce(array_join(parts, ""), _text(message, self.text))
        return turn(coalesce(*mapped_roles, source_role), text)


# A layout concatenates its specs' turns in order. It matches records that have all required paths.
Layout = tuple[TurnSpec | MessageListSpec, ...]

_SYSTEM_TURN = TurnSpec("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Common layouts of public datasets. The first match is used.
STANDARD_LAYOUTS: dict[str, Layout] = {
    "messages": (_SYSTEM_TURN, MessageListSpec("messages", "role", "content")),
    "conversations": (
        _SYSTEM_TURN,
        MessageListSpec("conversations", "from", "value", _ROLE_ALIASES),
    ),
    "dialog": (
        MessageListSpec("dialog.turns", "author.role", "utterance", _ROLE_ALIASES),
    ),
    "instruction": (
        _SYSTEM_TURN,
        TurnSpec("user", "instruction", detail="input"),
        TurnSpec("assistant", "output"),
    ),
    "instruction_context": (
        TurnSpec("user", "instruction", detail="context"),
        TurnSpec("assistant", "response"),
    ),
    "prompt_completion": (
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "completion"),
    ),
    "prompt_response": (
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "response"),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        TurnSpec("user", "question"),
        TurnSpec("assistant", "answer"),
    ),
}


def _text(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _get_variant_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")

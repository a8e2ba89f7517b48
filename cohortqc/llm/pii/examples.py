"""Synthetic training texts for users without labelled data. All names and numbers are fake."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from cohortqc.llm.invented import fill_template
from cohortqc.llm.pii.patterns import passes_luhn
from cohortqc.workspace import create_small_table

# Templates for each entity kind. Text before a "|" is required context, not part of the entity.
ENTITY_FORMATS = {
    "email": (
        "<mailbox>@<host>.<domain>",
        "<mailbox>@<host>.<host>.<domain>",
        "<mailbox> [at] <host> [dot] <domain>",
        "<mailbox>[at]<host>[dot]<domain>",
        "<mailbox> (at) <host> (dot) <domain>",
        "<mailbox>(at)<host>.<domain>",
        "<mailbox> [at] <host>.<domain>",
        "<mailbox> at <host> dot <domain>",
    ),
    "ip": (
        "<octet>.<octet>.<octet>.<octet>",
        "<hex 4>:<hex 3-4>:<hex 4>:<hex 1-4>:<hex 1-4>:<hex 4>:<hex 3-4>:<hex 4>",
        "2001:<hex 3-4>::<hex 4>:<hex 3-4>:<hex 1-4>",
    ),
    "card": (
        "<digit 16>",
        "<digit 15>",
        "<digit 4> <digit 4> <digit 4> <digit 4>",
        "<digit 4>-<digit 4>-<digit 4>-<digit 4>",
        "<digit 4> <digit 6> <digit 5>",
    ),
    "phone": (
        "+<digit 1> (<digit 3>) <digit 3>-<digit 4>",
        "+<digit 1-2> <digit 2-3> <digit 3-4> <digit 4>",
        "+<digit 10-13>",
        "(<digit 3>) <digit 3>-<digit 4>",
        "<digit 3>-<digit 3>-<digit 4>",
        "<digit 3>.<digit 3>.<digit 4>",
        "<call> |0<digit 2-3> <digit 3-4> <digit 4>",
        "<call> |<digit 3>-<digit 4>",
    ),
    "ssn": ("<digit 3>-<digit 2>-<digit 4>", "SSN: |<digit 3>-<digit 2>-<digit 4>"),
    "iban": (
        "<upper 2><digit 18-22>",
        "<upper 2><digit 2> <digit 4> <digit 4> <digit 4> <digit 4> <digit 2-4>",
        "<upper 2><digit 2> <upper 4> <digit 4> <digit 4> <digit 4> <digit 2>",
    ),
    "name": ("<title> |<Word>", "<title> |<Word> <Word>", "<naming> |<Word> <Word>"),
    "address": ("<digit 1-4> <Word> <street>", "<digit 1-4> <Word> <Word> <street>"),
    "birthdate": ("<born> |<date>",),
}

# Templates for values that look like PII but are not.
HARD_NEGATIVE_FORMATS = (
    "<date>",
    "<common> <date>",
    "<Word> on <date>",
    "<number 0-23>:<digit 2>",
    "<digit 2>:<digit 2>:<digit 2>",
    "<digit 1-4>",
    "<digit 5-19>",
    "<digit 16>",
    "<digit 4>-<digit 4>",
    "<digit 1-3>-<digit 1-4>",
    "<digit 1-4> <digit 1-4> <digit 1-4>",
    "<digit 4> <digit 4> <digit 4> <digit 4>",
    "<digit 1-3>,<digit 3>,<digit 3>",
    "$<digit 1-4>.<digit 2>",
    "+<digit 1-3>.<digit 1-2>%",
    "(<digit 1-4>)",
    "<word> <digit 1>.<digit 1-2>",
    "<upper 2>-<upper 2> <digit 1>.<digit 1>",
    "<digit 1-2>.<digit 1-2>.<digit 1-3>",
    "<octet>.<octet>.<number 256-9999>.<octet>",
    "<number 256-999>.<octet>.<octet>.<octet>",
    "<digit 1>.<digit 1>.<digit 1>.<digit 1>.<digit 1-3>",
    "978-<digit 1>-<digit 2-3>-<digit 5-6>-<digit 1>",
    "<upper 2-3>-<digit 4>-<digit 2-5>",
    "<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
    "<word>=<hex 6-24>",
    '<word> = "<hex 8-24>"',
    "<base32 12-20>",
    "<upper 1-2><digit 1-4>",
    "<digit 1-4> <Word> <Word>",
    "<digit 1-4> <Word> <Word> <Word>",
    "<digit 1-4> <Word>",
    "<digit 1-4> <word> <Word> <Word>",
    "@<mailbox>",
    "at <host>.<domain>/<digit 1-4>",
    "<common> dot <word>",
    "<title> <lower 2-8>",
    "name <common> <word>",
    "<common> <Word> <Word>",
    "<Word> <Word> <Word>",
)

_PLACEHOLDER_FORMATS = {
    "Word": ("<upper 1><lower 2-8>",),
    "word": ("<lower 1-8>", "<lower 2-6>", "<common>", "<common>", "<Word>"),
    "common": "the of and to in is at on for by with or from was me my us please".split(),
    "mailbox": (
        "<lower 2-8>",
        "<lower 1-7>.<lower 2-8>",
        "<lower 2-7>_<lower 2-7>",
        "<lower 2-8><digit 1-4>",
        "<lower 2-8>.<digit 1-4>",
    ),
    "host": (
        "<lower 3-8>",
        "<lower 3-8>",
        "<lower 3-6><digit 1>",
        "<lower 2-5>-<lower 2-5>",
    ),
    "domain": (
        "com",
        "com",
        "org",
        "net",
        "edu",
        "io",
        "de",
        "fr",
        "es",
        "<lower 2-3>",
    ),
    "octet": ("<number 0-255>", "<number 0-255>", "<number 0-20>"),
    "call": ("call", "Call", "phone", "Phone:", "Tel.", "tel:", "mobile", "fax"),
    "title": "Mr. Mr Mrs. Ms. Mx. Dr. Dr Prof. Herr Frau Mme Monsieur Madame Sr. Sra.".split(),
    "naming": ("Dear", "Hi", "Hello", "name is", "Name:", "Regards,", "Sincerely,"),
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Court Place".split(),
    "born": ("born", "born on", "DOB:", "DOB", "date of birth:"),
    "date": (
        "<number 1930-2030>-<digit 2>-<digit 2>",
        "<digit 1-2>/<digit 2>/<number 1930-2030>",
        "<digit 2>.<digit 2>.<number 1930-2030>",
        "<number 1-31> <Word> <number 1930-2030>",
        "<Word> <number 1-31>, <number 1930-2030>",
    ),
    "gap": (" ",) * 12 + (", ", ". ", ", ", ". ", ".\n", "\n", ": ", "; ", " (", ") "),
}

ENTITY_KINDS = tuple(ENTITY_FORMATS)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` texts of random words, entities and hard negatives, with ``spans``."""
    rng = Random(seed)
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return create_small_table(
        spark, schema, list(zip(*(_generate_example(rng) for _ in range(count))))
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(2):
        text += fill_template(
            "<word><gap>" * rng.choice((0, 1, 2, 3)), rng, _PLACEHOLDER_FORMATS
        )
        if rng.random() < 0.55:
            kind = rng.choice(ENTITY_KINDS)
            context, _, entity = _generate_value(
                ENTITY_FORMATS[kind], kind, rng
            ).rpartition("|")
            text += context + entity
            spans.append((kind, len(text) - len(entity), len(text)))
        else:
            text += _generate_value(HARD_NEGATIVE_FORMATS, None, rng)
        text += fill_template("<gap>", rng, _PLACEHOLDER_FORMATS)
    return (
        text
        + fill_template("<word> " * rng.choice((0, 1, 2)), rng, _PLACEHOLDER_FORMATS),
        spans,
    )


def _generate_value(formats: tuple[str, ...], kind: str | None, rng: Random) -> str:
    """Generate a value in a random format. Cards pass the Luhn check; card-like negatives fail."""
    template = rng.choice(formats)
    while True:
        value = fill_template(template, rng, _PLACEHOLDER_FORMATS)
        is_card_like = sum(map(str.isdigit, value)) >= 13 and passes_luhn(value)
        if kind not in ("card", None) or is_card_like == (kind == "card"):
            return value

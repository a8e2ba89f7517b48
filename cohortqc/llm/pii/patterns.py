"""Regex detection of PII with an unambiguous format. Each search runs in linear time."""

import re
from collections.abc import Iterator

from cohortqc.llm.spans import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_WORD_START_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind, dropping those that fail validation."""
    matches = {
        "email": _find_emails(text),
        "ip": (
            match for match in _IP_PATTERN.finditer(text) if _is_valid_ipv4(match[0])
        ),
        "card": (
            match
            for match in _CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span()) for kind in PATTERN_KINDS for match in matches[kind]
    ]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    return (
        sum(digits[::2]) + sum(LUHN_DOUBLED[digit] for digit in digits[1::2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email address matches.

    An address can only start mid-word directly after another, so no other mid-word start is tried.
    """
    end = 0
    while text.find("@", end) >= 0 and (
        match := _EMAIL_PATTERN.match(text, end)
        or _EMAIL_AT_WORD_START_PATTERN.search(text, end)
    ):
        yield match
        end = match.end()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)

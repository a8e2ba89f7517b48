"""Generate synthetic strings from templates as training data for the built-in models."""

import re
import string
from collections.abc import Mapping, Sequence
from random import Random

# Character sets sampled by placeholders such as ``<digit 4>`` or ``<hex 2-6>``.
ALPHABETS = {
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_",
}

_PLACEHOLDER = re.compile(r"<(\w+)(?: (\d+)(?:-(\d+))?)?>")


def fill_template(
    template: str, rng: Random, choices: Mapping[str, Sequence[str]]
) -> str:
    """Replace a template's placeholders with random values.

    ``<hex 2-6>`` expands to two to six characters from that alphabet, ``<number 1-31>`` to an
    integer in that range, and ``<street>`` to one of the templates in ``choices["street"]``.
    """

    def expand_placeholder(placeholder: re.Match) -> str:
        name, low, high = placeholder.groups()
        if low is None:
            return fill_template(rng.choice(choices[name]), rng, choices)
        number = rng.randint(int(low), int(high or low))
        if name == "number":
            return str(number)
        return "".join(rng.choices(ALPHABETS[name], k=number))

    return _PLACEHOLDER.sub(expand_placeholder, template)

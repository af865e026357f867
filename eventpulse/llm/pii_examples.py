"""Synthetic labelled sentences for bootstrapping a PII model when no annotated data is available.

All values are randomly generated. Each sentence contains either PII or a similar-looking non-PII
value. Unambiguous PII formats often appear without a context keyword; ambiguous ones always get one.
"""

import random
import string
from collections.abc import Iterator

from eventpulse.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    Candidate,
    iban_remainder,
    passes_luhn,
)

# Template placeholders: # is any digit, % a digit from 2 to 9, & a hex digit, and ~ a random word.
_PLACEHOLDER_CHARS = {"#": string.digits, "%": "23456789", "&": "0123456789abcdef"}

_UNAMBIGUOUS_FORMATS = {
    "email": [
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~##[AT]~.de",
        "~ (at) ~ (dot) co (dot) uk",
    ],
    "ip": [
        "1##.%#.1##.%#",
        "2001:&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&",
        "2a0#:&&&&::&&&&:&",
        "fe80::&&&&:&&&&:&&&:&&&&",
    ],
    "card": [
        "#" * 16,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "37## ###### #####",
    ],
    "phone": [
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
        "+1 (###) ###-####",
        "+%# ### #######",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "ES######################",
        "GB##NWBK##############",
    ],
}
_AMBIGUOUS_FORMATS = {
    "email": ["~ @ ~.com"],
    "card": ["4" + "#" * 12, "3" + "#" * 14, "6" + "#" * 18],
    "phone": ["%#########", "0##########", "%##-####", "%## ### ###"],
    "ssn": ["#########", "### ## ####"],
    "birth_date": ["1#.0%.19##", "%/1#/200#", "19##-0%-1#"],
}
# Non-PII in any context, unless preceded by a PII keyword.
_NON_PII_FORMATS = [
    *(template for templates in _AMBIGUOUS_FORMATS.values() for template in templates),
    "1#:%#:0#",
    "&&:&&:&&:&&",
    "978##########",
    "1############",
    "1##################",
    "202###########",
    "0.################",
    "#.##########",
    "%# ### ###",
    "%#.###.###",
    "202#-0%-1#",
    "XK##########",
    "0000 0000 0000 0000",
]
# Non-PII only when the surrounding context indicates it.
_HARD_NEGATIVE_FORMATS = [
    "#" * 16,
    "####-####-####-####",
    "###-###-####",
    "###-##-####",
]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Candidate]]]:
    """Yield (sentence, PII spans) pairs, about half of which are negative examples."""
    rng = random.Random(seed)
    for _ in range(count):
        yield (
            _generate_positive_example(rng)
            if rng.random() < 0.5
            else (_generate_negative_example(rng), [])
        )


def _generate_positive_example(rng: random.Random) -> tuple[str, list[Candidate]]:
    """Generate a sentence with one PII value, or several in a row as in a signature or table."""
    unambiguous = rng.random() < 0.75
    formats = _UNAMBIGUOUS_FORMATS if unambiguous else _AMBIGUOUS_FORMATS
    values = [
        _value(formats, rng)
        for _ in range(rng.choice([1, 1, 2, 3]) if unambiguous else 1)
    ]
    text = _generate_prefix(
        [] if unambiguous and rng.random() < 0.6 else CONTEXT_KEYWORDS[values[0][0]],
        rng,
    )
    spans = []
    for kind, value in values:
        spans.append(Candidate(kind, len(text), len(text) + len(value)))
        text += f"{value} "
    return text[:-1] + _generate_suffix(rng), spans


def _value(formats: dict[str, list[str]], rng: random.Random) -> tuple[str, str]:
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in formats.items()
            for template in templates
        ]
    )
    value = _fill_template(template, rng)
    # Give only some cards a valid check digit: a mistyped card number is just as sensitive.
    if kind == "card" and rng.random() < 0.5:
        value = next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    if kind == "iban":
        check_digits = 98 - iban_remainder(f"{value[:2]}00{value[4:]}")
        value = f"{value[:2]}{check_digits:02}{value[4:]}"
    return kind, value


def _generate_negative_example(rng: random.Random) -> str:
    if rng.random() < 0.55:
        return (
            _generate_prefix([], rng)
            + _fill_template(rng.choice(_NON_PII_FORMATS), rng)
            + _generate_suffix(rng)
        )
    value = _fill_template(
        rng.choice(rng.choice([_HARD_NEGATIVE_FORMATS, _NON_PII_FORMATS])), rng
    )
    with_keyword = _generate_prefix(NON_PII_KEYWORDS, rng) + value
    with_unit = f"{_generate_prefix([], rng)}{value} {rng.choice(UNITS)}"
    embedded = (
        _generate_prefix([], rng)
        + rng.choice(["#", "$", "id=", "/item/", "img_"])
        + value
    )
    return rng.choice(
        [with_keyword, with_keyword, with_unit, embedded]
    ) + _generate_suffix(rng)


def _generate_prefix(keywords: list[str], rng: random.Random) -> str:
    prefix = _fill_template("~ " * rng.randint(0, 6), rng)
    if keywords:
        prefix += rng.choice(keywords) + _fill_template(
            rng.choice([" ", ": ", " ~ ", " ~ ~ "]), rng
        )
    return prefix


def _generate_suffix(rng: random.Random) -> str:
    return rng.choice(["", "", ".", ","]) + _fill_template(
        " ~" * rng.randint(0, 6), rng
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(_PLACEHOLDER_CHARS.get(char, char))

    return "".join(map(expand_placeholder, template))

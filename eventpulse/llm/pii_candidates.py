"""Candidate span generation and feature extraction for the PII classifier.

All scans run in linear time in the text length, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birth_date")


class Candidate(NamedTuple):
    """A candidate PII span with offsets in code points. `end` is exclusive."""

    kind: str
    start: int
    end: int


# Prefilter: the PII patterns below only match lines containing one of these characters.
_TRIGGER_CHAR = re.compile(r"[0-9@\[(]")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[\[(](?i:at)[\])] ?| @ )"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?|\.)"

# Loose, high-recall patterns. They overlap and produce many false positives.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])", re.ASCII))
    for kind, pattern in [
        ("email", rf"[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}"),
        ("ip", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        ("card", r"\d{13,19}"),
        ("card", r"\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}"),
        ("phone", r"(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{3,4}[ .-]?\d{3,5}"),
        ("phone", r"\d{2}(?:[ .-]\d{2}){4}|\d{3}-\d{4}|\d{9,12}"),
        ("phone", r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})[ .-]?\d{3,4}[ .-]?\d{3,4}"),
        ("ssn", r"\d{3}([ -]?)\d{2}\1\d{4}"),
        ("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
        ("birth_date", r"\d{1,2}([./-])\d{1,2}\1\d{4}|\d{4}-\d{2}-\d{2}"),
    ]
]

# Context keywords for each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write kontakt courriel correo".split(),
    "ip": "ip ipv6 client host login adresse dirección".split(),
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon handy téléphone teléfono móvil".split(),
    "ssn": "ssn social security taxpayer".split(),
    "iban": "iban account bank transfer konto compte cuenta".split(),
    "birth_date": "born birth birthday dob geboren geburtsdatum né née naissance nacido".split(),
}
# Keywords that precede a non-PII number, and units that follow one.
NON_PII_KEYWORDS = (
    "order invoice tracking serial isbn ean sku ticket reference build version commit timestamp "
    "total pages patent published updated bestellung rechnung commande facture pedido factura"
).split()
UNITS = "bytes ms seconds km kg usd eur dollars euros views units people".split()

_WORD = re.compile(r"[^\W_]+")
_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 5


def find_base_spans(text: str) -> list[Candidate]:
    """Find PII identifiable by format alone, using leftmost non-overlapping matches per kind.

    Covers email addresses, IPv4 addresses, runs of 16 to 19 digits that pass the Luhn check, and
    international phone numbers of 8 to 15 digits. Matches that fail validation are not rescanned.
    """
    detectors = (
        ("ip", _DOTTED_QUAD, lambda value: all(map(_is_octet, value.split(".")))),
        (
            "card",
            _DIGIT_RUN,
            lambda value: 16 <= len(_extract_digits(value)) <= 19
            and passes_luhn(value),
        ),
        (
            "phone",
            _INTERNATIONAL_PHONE,
            lambda value: 8 <= len(_extract_digits(value)) <= 15,
        ),
    )
    spans = []
    for line_bounds in _find_candidate_lines(text):
        spans += _find_emails(text, *line_bounds)
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, *line_bounds)
            spans += (
                Candidate(kind, *match.span())
                for match in matches
                if is_valid(match[0])
            )
    return spans


def find_loose_candidates(text: str) -> list[Candidate]:
    """Find matches of each candidate pattern at every start position, including overlaps."""
    candidates = []
    for (position, end), (kind, pattern) in product(
        _find_candidate_lines(text), _CANDIDATE_PATTERNS
    ):
        while match := pattern.search(text, position, end):
            candidates.append(Candidate(kind, *match.span()))
            position = match.start() + 1
    return candidates


def extract_features(text: str, candidate: Candidate) -> list[float]:
    """Build a feature vector from the candidate's format and surrounding context."""
    kind, start, end = candidate
    value = text[start:end]
    digits = _extract_digits(text[start:end])
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    words_before = _WORD.findall(before.lower())[::-1]
    words_after = _WORD.findall(after.lower())
    group_lengths = [len(group) for group in _WORD.findall(value)] or [0]
    format_features = [
        *(kind == known_kind for known_kind in KINDS),
        *(
            separator in value
            for separator in (" ", ".", "-", "/", "(", "[", "+", "::")
        ),
        len(digits),
        len(set(digits)) == 1,
        int(digits[0]) if digits else -1,
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        passes_luhn(value) if kind == "card" else -1,
        iban_remainder(value) == 1 if kind == "iban" else -1,
    ]
    context_features = [
        _distance_to_keyword(CONTEXT_KEYWORDS[kind], words_before),
        _distance_to_keyword(CONTEXT_KEYWORDS[kind], words_after),
        _distance_to_keyword(NON_PII_KEYWORDS, words_before),
        _distance_to_keyword(UNITS, words_after),
        before.endswith(("#", "$", "€", "=", "/", "_")),
        bool(re.search(r"\w[.:]+\Z", before)),
        bool(re.search(r"\d[.,-]\Z", before) or re.match(r"[.,-]\d", after)),
        # Length of the adjacent space-separated number on each side, if any.
        *(len(re.match(r"( \d+)?", context)[0]) for context in (before[::-1], after)),
    ]
    return [float(feature) for feature in format_features + context_features]


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while trigger := _TRIGGER_CHAR.search(text, end):
        start = text.rfind("\n", 0, trigger.start()) + 1
        end = text.find("\n", trigger.start())
        end = len(text) if end < 0 else end
        yield start, end


def _find_emails(text: str, start: int, end: int) -> Iterator[Candidate]:
    """Find emails starting from each @; matching the local part first is quadratic on long words."""
    for domain in _AT_DOMAIN.finditer(text, start, end):
        local_start = start + len(text[start : domain.start()].rstrip(_LOCAL_PART))
        if local_start < domain.start():
            yield Candidate("email", local_start, domain.end())
            start = domain.end()
        else:
            start = domain.start()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _distance_to_keyword(keywords: list[str], words: list[str]) -> int:
    context = words[:_CONTEXT_WORDS]
    return next(
        (index for index, word in enumerate(context) if word in keywords),
        _CONTEXT_WORDS,
    )

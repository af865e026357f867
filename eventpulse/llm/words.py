"""Word tokenization and removal of token spans from text.

There are two token types. Whitespace tokens are delimited by ASCII whitespace, exactly as in
`bytes.split`. Plain words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Zero-based token index ranges. The end is exclusive.
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
Span = tuple[int, int]

_NORMALIZATION_TABLE = bytes(
    byte if re.fullmatch(PLAIN_WORD_PATTERN, chr(byte)) else ord(" ")
    for byte in range(256)
).lower()


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def encode_plain_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode plain words, returning the vocabulary, token IDs and per-text offsets."""
    words = pa.array(
        map(plain_words, texts), pa.large_list(pa.large_binary()), size=len(texts)
    )
    encoded = words.values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: list[Span], token_pattern: str) -> str:
    """Remove `spans` and their trailing delimiters from `text`. Spans must already be merged."""
    if spans:
        offsets = [
            match.start() for match in re.finditer(token_pattern.encode(), text)
        ] + [len(text)]
        bounds = [
            0,
            *(offsets[position] for span in spans for position in span),
            len(text),
        ]
        text = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    return text.decode(errors="replace")

"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import re
import string
from itertools import chain, product, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventpulse.llm.arrays import lengths_to_offsets, expand_ranges

_PROBE_TEXT = b"It's 12 o'clock,\tand  all\nis (nearly) well ."
_WORD_BATCH_SIZE = 2_000

# Match the punctuation before the lookbehind so the regex engine can skip all other characters.
_PUNCTUATION_AFTER_LETTER = re.compile(
    f"[{re.escape(string.punctuation)}](?<=[a-z].)".encode()
)


class TextEncoder:
    """Caching encoder that returns the same ids as the tokenizer, without adding special tokens.

    A tokenizer that discards whitespace encodes each whitespace-delimited word independently. Most
    words repeat, so the ids of up to about `cache_words` words are cached, which is several times
    faster. If the tokenizer is also case-insensitive and splits punctuation from letters, "Word,"
    is looked up as "word" and ",", so variants share a cache entry. Other tokenizers encode the
    full texts.
    """

    def __init__(self, tokenizer_file: str, cache_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        by_text = self._encode_whole([_PROBE_TEXT])
        by_word = self._encode_whole(_PROBE_TEXT.split())
        self._drops_spaces = np.array_equal(by_text[0], by_word[0])
        self._folds = self._drops_spaces and _is_normalization_invariant(
            self._tokenizer
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode().lower() for token in added_tokens]
        self._cache_words = cache_words
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets into it."""
        return (
            self._encode_by_word(texts)
            if self._drops_spaces
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            map(len, ids)
        )

    def _encode_by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Few words exceed eight tokens; the second limit bounds the cache for text without spaces.
        if (
            len(self._slots) > self._cache_words
            or len(self._ids) > 8 * self._cache_words
        ):
            self._forget()
        normalized = pa.array(
            map(self._folded, texts), pa.large_binary(), size=len(texts)
        )
        words = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
        encoded = words.values.view(pa.large_binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self._slots.get, unique_words, repeat(-1)), np.int64)
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = len(self._slots) + np.arange(len(cache_misses))
        self._learn(unique_words[cache_misses].tolist())

        slots = slots[encoded.indices.to_numpy()]
        starts = self._bounds[slots]
        lengths = self._bounds[slots + 1] - starts
        ids = self._ids[expand_ranges(starts, lengths)]
        return ids, lengths_to_offsets(lengths)[words.offsets.to_numpy()]

    def _folded(self, text: bytes) -> bytes:
        """Normalize `text` if supported, unless doing so could create or break an added token."""
        if self._folds and not any(map(text.lower().__contains__, self._added_tokens)):
            return _normalize_text(text)
        return text

    def _learn(self, words: list[bytes]) -> None:
        ids, offsets = [self._ids], [self._bounds]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = [
                word.decode(errors="replace")
                for word in words[start : start + _WORD_BATCH_SIZE]
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoding.ids, np.uint32))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._slots.update(
            zip(words, range(len(self._slots), len(self._slots) + len(words)))
        )
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase ASCII letters and insert a space before any punctuation that follows one."""
    return _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text.lower())


def _is_normalization_invariant(tokenizer: Tokenizer) -> bool:
    """Check whether `_normalize_text` preserves pre-tokenization of all letter-punctuation pairs."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    pairs = product(string.ascii_uppercase, string.punctuation)
    probe = " ".join(f"{letter}{punct}{letter}{punct}" for letter, punct in pairs)
    return pre_tokenize(probe) == pre_tokenize(_normalize_text(probe.encode()).decode())

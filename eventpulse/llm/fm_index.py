"""A vectorized FM-index over integer symbols (Ferragina and Manzini, 2000)."""

import numpy as np


class BitVector:
    """A bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[blocks] + np.bitwise_count(self._blocks[blocks] & mask)


class WaveletTree:
    """A wavelet tree stored as a wavelet matrix, with one bit vector per level.

    Symbols are partitioned from the least significant bit up, so the leaves are in symbol order. A
    traversal thus yields the symbol's rank plus the count of all smaller symbols, which is the
    LF-mapping that the FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map `positions` to the leaf level along `symbols`, defaulting to the stored symbols."""
        for level, bits in enumerate(self._levels):
            is_set = bits[positions] if symbols is None else symbols & (1 << level) != 0
            ranks = bits.rank(positions)
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A substring index over a text of positive symbols. The text itself is not stored.

    The suffix array is sampled every `sample_rate` text positions, so any other entry can be
    recovered in fewer than `sample_rate` steps.
    """

    def __init__(self, text: np.ndarray, sample_rate: int = 8):
        text = np.append(text, text.dtype.type(0))
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern.

        A pattern is `symbols[start : start + length]`. No symbol may exceed the text's largest.
        """
        rows = np.tile([[0], [self._size]], len(starts))
        pending = np.arange(len(starts))
        matched = 0
        while len(pending):
            matched += 1
            previous_symbols = symbols[starts[pending] + lengths[pending] - matched]
            rows[:, pending] = self._preceding.leaf_rank(
                rows[:, pending], previous_symbols
            )
            pending = pending[
                (rows[0, pending] < rows[1, pending]) & (lengths[pending] > matched)
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.leaf_rank(rows[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `text` must end in a unique smallest symbol.

    Each iteration sorts only the suffixes that are still tied, which quickly narrows to those in
    repeated substrings.
    """
    size = len(text)
    base = max(size, int(text.max()) + 1)
    ranks = text.astype(np.int64)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * base + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.append(is_group_start[1:], True)))
        prefix_length *= 2
    return suffix_array

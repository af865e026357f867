"""Benchmark decontamination of training documents, using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words, runs a backward search for
all benchmark windows, locates the matches and merges them into spans. The corpus is never shuffled,
and words are compared exactly, not by hash.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, when

from eventpulse.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    find_segment_indices,
)
from eventpulse.llm.chunks import (
    CHUNK_BYTES,
    with_chunk_columns,
    broadcast_object,
    get_utf8_texts,
)
from eventpulse.llm.fm_index import FMIndex
from eventpulse.llm.words import (
    PLAIN_WORD_PATTERN,
    SPANS_SCHEMA,
    remove_spans,
    encode_plain_words,
    merge_spans,
)
from eventpulse.operators.lineage import discard, materialize

_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_SCHEMA}, clean_text string"

# Terminates each document in a shard so that matches cannot cross documents. Word ids are larger.
_SEPARATOR = 1


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate `docs` with their overlap with the items in `benchmark` (`item_id`, `text`).

    Texts are compared as plain words. A window is `window` consecutive words of an item, or the
    entire item if it is shorter. Every word inside a matching window counts as a hit. Adds
    `n_words`, `n_hit`, the matched `item_ids` (sorted as strings), the merged `spans` of matched
    words, and `clean_text` with those spans removed.

    The benchmark is broadcast in blocks of at most `block_bytes` plus one item. Each block requires
    one pass over the documents.

    Each input row produces one output row, regardless of ids or duplicates. Null and empty texts
    have no words and are left unchanged; a very long text forms its own shard. Duplicate item ids
    are listed once, and items with a null id are matched but not listed. An empty benchmark matches
    nothing. Other columns are preserved unless an added column has the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    result = docs.withColumns(
        {"item_ids": array().cast("array<string>"), "spans": array().cast(SPANS_SCHEMA)}
    )
    current = result
    for block_index, items in enumerate(_blocks(benchmark, block_bytes)):
        if block_index:
            previous = current
            current = materialize(result.drop("clean_text"))
            discard(previous)
        result = _search_windows(current, _Windows.of(items, window), shard_bytes)
    return result.withColumn(
        "clean_text", when(col("text").isNotNull(), col("clean_text"))
    )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows of a benchmark block, as ranges of `words` (indices into `vocabulary`)."""

    item_ids: list[str | None]
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[Row], window: int) -> "_Windows":
        vocabulary, word_ids, offsets = encode_plain_words(
            [bytes(item.text) for item in items]
        )
        word_counts = np.diff(offsets)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        return cls(
            [item.item_id for item in items],
            vocabulary,
            word_ids,
            starts=expand_ranges(offsets[:-1], window_counts),
            lengths=np.repeat(np.minimum(word_counts, window), window_counts),
            items=np.repeat(np.arange(len(items)), window_counts),
        )


class _ShardIndex:
    """Word-level FM-index over the documents in one shard."""

    def __init__(self, texts: list[bytes]):
        self._vocabulary, word_ids, offsets = encode_plain_words(texts)
        self.word_counts = np.diff(offsets)
        self._bounds = lengths_to_offsets(self.word_counts + 1)
        self._index = FMIndex(
            np.insert(word_ids + _SEPARATOR + 1, offsets[1:], _SEPARATOR)
        )

    def occurrences(
        self, windows: _Windows
    ) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Return the document index, start and end word offsets, and item ids of each match."""
        vocab_map = (
            pc.index_in(windows.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = vocab_map[windows.words]
        oov_cumsum = lengths_to_offsets(word_ids < 0)
        ends = windows.starts + windows.lengths
        candidates = np.flatnonzero(oov_cumsum[windows.starts] == oov_cumsum[ends])
        lengths = windows.lengths[candidates]
        rows, counts = self._index.search(
            word_ids + _SEPARATOR + 1, windows.starts[candidates], lengths
        )

        # Deduplicate windows, such as a preamble shared by many items, to locate each only once.
        item_ids = defaultdict(set)
        for hit in np.flatnonzero(counts):
            item_id = windows.item_ids[windows.items[candidates[hit]]]
            item_ids[rows[hit], counts[hit], lengths[hit]].add(item_id)
        rows, counts, lengths = np.array(list(item_ids), np.int64).reshape(-1, 3).T

        positions = self._index.locate(expand_ranges(rows, counts))
        doc_indices = find_segment_indices(self._bounds, positions)
        starts = positions - self._bounds[doc_indices]
        ends = starts + np.repeat(lengths, counts)
        matched_ids = np.repeat(np.array(list(item_ids.values()), object), counts)
        return zip(doc_indices.tolist(), starts.tolist(), ends.tolist(), matched_ids)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield benchmark items in size-bounded blocks. Always yields at least one block."""
    items = benchmark.filter(col("text").isNotNull()).select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    block, size = [], 0
    for item in items.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + len(item.item_id or "") + 1
    yield block


def _search_windows(docs: DataFrame, windows: _Windows, shard_bytes: int) -> DataFrame:
    """Merge the matches for `windows` into the existing `spans` and `item_ids` columns."""
    broadcast_windows = broadcast_object(docs.sparkSession, windows)

    def search_shard(chunk: pa.RecordBatch) -> dict:
        texts = get_utf8_texts(chunk)
        shard = _ShardIndex(texts)
        spans = [
            [tuple(span.values()) for span in doc_spans]
            for doc_spans in chunk["spans"].to_pylist()
        ]
        item_ids = [set(ids) for ids in chunk["item_ids"].to_pylist()]
        for doc_index, start, end, matched_ids in shard.occurrences(
            broadcast_windows.value
        ):
            spans[doc_index].append((start, end))
            item_ids[doc_index] |= matched_ids
        spans = [merge_spans(doc_spans) for doc_spans in spans]
        return {
            "n_words": shard.word_counts,
            "n_hit": [
                sum(end - start for start, end in doc_spans) for doc_spans in spans
            ],
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
            "spans": spans,
            "clean_text": [
                remove_spans(*pair, PLAIN_WORD_PATTERN) for pair in zip(texts, spans)
            ],
        }

    return with_chunk_columns(docs, _CONTAMINATION_SCHEMA, search_shard, shard_bytes)

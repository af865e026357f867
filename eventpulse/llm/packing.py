"""Shortest-pack-first packing of documents into training sequences (Krell et al., 2021).

The packing plan is computed from the histogram of piece lengths alone. Sequences containing the
same piece lengths are grouped into a pattern with a count and filled together, so the plan size
depends on the sequence length rather than the corpus size. Pieces are assigned to sequences by
rank.
"""

import heapq
import os
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from eventpulse.llm.arrays import lengths_to_offsets, expand_ranges
from eventpulse.llm.chunks import broadcast_object, map_chunks, get_utf8_texts
from eventpulse.llm.tokens import TextEncoder
from eventpulse.operators.lineage import materialize
from eventpulse.operators.ranking import rank_all

SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


class Placement(NamedTuple):
    """An assignment of equal-length, consecutively ranked pieces to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _PackingPattern(NamedTuple):
    """Consecutive sequences with the same piece lengths. The shortest pattern sorts first."""

    filled: int
    first_sequence: int
    sequences: int


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    eos_id: int = 1,
    max_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of up to `max_length` tokens.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids` as bytes. The tokenizer file is read on the driver and defaults to
    `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.

    Each row is treated as a separate document regardless of its id, with no deduplication. Null or
    empty text produces a single piece containing only `eos_id`. Other columns are ignored.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast_object(
        docs_df.sparkSession, TextEncoder(tokenizer_path)
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        token_ids, doc_offsets = broadcast_encoder.value.encode(get_utf8_texts(chunk))
        token_ids = np.insert(token_ids, doc_offsets[1:], eos_id).astype(
            ID_TYPE, copy=False
        )
        token_counts = np.diff(doc_offsets) + 1
        piece_counts = -(-token_counts // max_length)
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = expand_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
        lengths = np.minimum(token_counts[row_indices] - starts, max_length)
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[row_indices],
            "ids": [
                piece.tobytes()
                for piece in np.split(token_ids, lengths_to_offsets(lengths)[1:-1])
            ],
        }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_chunks(docs_df.select("doc_id", "text"), schema, tokenize_chunk)


def pack_pieces(pieces_df: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Pieces are ranked by `length` descending, then by `doc_id` (nulls first) and `start`; ties get
    consecutive ranks in arbitrary order. Raises ValueError if a length is null or outside 1 to
    `max_length`. Empty input produces no sequences. Existing columns are preserved unless an output
    column has the same name.
    """
    materialized_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("number")
        )
    )
    # Sort only the key columns. Token ids are joined back once the pieces have been assigned.
    sort_keys_df = materialized_df.select(
        "piece.length", "piece.doc_id", "piece.start", "number"
    )

    # Map out-of-range lengths to null so at most max_length + 1 rows are collected to the driver.
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(sort_keys_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {max_length}")
    ranked_df = rank_all(sort_keys_df, [desc("length"), "doc_id", "start", "number"])
    assignments_df = _apply_packing_plan(ranked_df, plan_packing(histogram, max_length))
    return materialized_df.join(assignments_df, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def plan_packing(histogram: Mapping[int, int], max_length: int) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths.

    Pieces are processed longest first and added to the shortest pattern while it has capacity. The
    remainder go into new sequences, each holding as many as fit. Each length splits at most one
    pattern or creates at most two, so there are never more than 2 * `max_length` patterns.
    """
    pattern_heap: list[_PackingPattern] = []
    placements: list[Placement] = []
    next_rank = next_sequence_id = 0
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            if pattern_heap and pattern_heap[0].filled + length <= max_length:
                used_tokens, first_sequence, num_available = heapq.heappop(pattern_heap)
                per_sequence = 1
                num_sequences = min(num_available, remaining)
                if num_sequences < num_available:
                    leftover_pattern = _PackingPattern(
                        used_tokens,
                        first_sequence + num_sequences,
                        num_available - num_sequences,
                    )
                    heapq.heappush(pattern_heap, leftover_pattern)
            else:
                per_sequence = min(max_length // length, remaining)
                used_tokens = 0
                first_sequence = next_sequence_id
                num_sequences = remaining // per_sequence
                next_sequence_id += num_sequences
            placements.append(
                Placement(
                    length,
                    next_rank,
                    per_sequence * num_sequences,
                    first_sequence,
                    per_sequence,
                    used_tokens,
                )
            )
            heapq.heappush(
                pattern_heap,
                _PackingPattern(
                    used_tokens + per_sequence * length, first_sequence, num_sequences
                ),
            )
            next_rank += per_sequence * num_sequences
            remaining -= per_sequence * num_sequences
    return placements


def assemble_sequences(
    packed_df: DataFrame, pad_id: int = 0, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with `ids`, `n_tokens` (before padding) and `piece_lengths`.

    Sequences are padded to `max_length`, unless their length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_length
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        rpad(token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.length").alias("piece_lengths"),
    )


def _apply_packing_plan(ranked_df: DataFrame, placements: list[Placement]) -> DataFrame:
    """Compute each piece's `sequence_id` and `offset` from the placement covering its rank.

    Uses a binned range join with roughly one block of ranks per placement, so each piece is
    compared with about two placements on average, however many exist for its length.
    """
    block_size = (
        sum(placement.pieces for placement in placements) // max(len(placements), 1) + 1
    )
    plan_columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan_df = ranked_df.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, plan_columns)))
    )
    blocks_expr = f"sequence(first_rank DIV {block_size}, (first_rank + pieces - 1) DIV {block_size})"
    # The plan size is bounded by the sequence length alone, so it is safe to broadcast.
    return (
        ranked_df.selectExpr(
            "number", "place - 1 AS rank", f"(place - 1) DIV {block_size} AS block"
        )
        .join(
            broadcast(plan_df.withColumn("block", explode(expr(blocks_expr)))), "block"
        )
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .selectExpr(
            "number",
            "first_sequence + nth DIV per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )

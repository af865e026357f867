"""Deduplicate passages across documents by compacting a de Bruijn graph.

Each sequence of `window` words is an edge from its prefix node to its suffix node.

1. Identical windows have the same minimizer, the lowest hash among their shorter n-grams. Windows
   whose minimizer occurs in only one document are pruned before being expanded into rows.
2. Edges shared by multiple documents are joined to their predecessors. Nonbranching edges are
   merged into a path, and every occurrence of that path traverses it from end to end.
3. Each path's occurrences are read back from the texts by coordinate and compared with its source
   (the first occurrence). Spurious paths caused by hash collisions are retried with a new seed, so
   the result is exact at any scale.

A coordinate is a single integer ordered by document id and then by word position.
"""

from collections.abc import Callable
from functools import reduce
from hashlib import sha256
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    min_by,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from eventpulse.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    find_segment_indices,
    mix64,
)
from eventpulse.llm.chunks import with_chunk_columns, map_chunks, get_utf8_texts
from eventpulse.llm.corpus import DOCUMENT_KEY_TYPE, document_key
from eventpulse.llm.words import (
    WHITESPACE_TOKEN_PATTERN,
    SPANS_SCHEMA,
    remove_spans,
    merge_spans,
)
from eventpulse.operators.lineage import (
    discard,
    materialize,
    materialize_and_measure,
    temporary_steps,
)
from eventpulse.operators.ranking import rank_all
from eventpulse.operators.skew import join_groups

_DOCUMENT_FIELD = f"document {DOCUMENT_KEY_TYPE}"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, hash_bits: int = 64
) -> DataFrame:
    """Remove the words of any window that also occurs in a document with a smaller `doc_id`.

    A window is `window` consecutive whitespace-delimited words of the original text. Adds
    `n_words`, `n_removed`, the merged `spans` of removed words, and the remaining `clean_text`.
    Lowering `hash_bits` causes more collision retries but never changes the result.

    Returns one row per input row. Passages are not deduplicated within a document or between rows
    with the same id. Rows with a null id are excluded from matching. Null or empty text has no
    words and is unchanged; long texts are not truncated. Other columns are preserved unless an
    added column has the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        document_key().alias("document"), "text"
    )
    repeats_df = _group_ranges_by_document(
        _find_repeated_windows(texts_df, window, hash_bits)
    )

    def clean_chunk(chunk: pa.RecordBatch) -> dict:
        texts = get_utf8_texts(chunk)
        spans = [
            merge_spans((run["start"], run["end"] + window - 1) for run in runs or ())
            for runs in chunk["spans"].to_pylist()
        ]
        return {
            "n_words": [len(text.split()) for text in texts],
            "n_removed": [
                sum(end - start for start, end in doc_spans) for doc_spans in spans
            ],
            "spans": spans,
            "clean_text": [
                remove_spans(*pair, WHITESPACE_TOKEN_PATTERN)
                for pair in zip(texts, spans)
            ],
        }

    repeats_df = repeats_df.withColumnRenamed("ranges", "spans")
    joined_df = docs.drop("spans").join(
        repeats_df, document_key() == repeats_df["document"], "left"
    )
    cleaned_df = with_chunk_columns(
        joined_df.drop(repeats_df["document"]),
        f"n_words bigint, n_removed bigint, spans {SPANS_SCHEMA}, clean_text string",
        clean_chunk,
    )
    return cleaned_df.withColumn(
        "clean_text", when(col("text").isNotNull(), col("clean_text"))
    )


def _find_repeated_windows(
    texts_df: DataFrame, window: int, hash_bits: int
) -> DataFrame:
    """Find ranges (`document`, `start`, `end`) of windows that occur in an earlier document."""
    candidates_df, stride = _find_candidate_ranges(texts_df, window)
    pending_df = candidates_df
    repeat_dfs = []
    for seed in count():
        edge_occurrences_df = _build_edge_occurrences(
            pending_df, window, seed, hash_bits
        )
        paths_df = _compact_paths(
            _find_repeated_edges(edge_occurrences_df, stride), stride
        )
        digests_df = materialize(
            _hash_path_occurrences(
                candidates_df, edge_occurrences_df, paths_df, window, stride
            )
        )
        verification_df, metrics = materialize_and_measure(
            digests_df.groupBy("source").agg(
                F.count("*").alias("members"),
                F.min("document.doc_id").alias("source_id"),
                (F.min("digest") == F.max("digest")).alias("verified"),
            ),
            collisions=count_if(~col("verified")),
        )
        discard(paths_df)
        checked_df = join_groups(digests_df.drop("digest"), verification_df, ["source"])
        is_later = col("document.doc_id") > col("source_id")
        repeat_dfs.append(checked_df.filter(col("verified") & is_later))
        if not metrics["collisions"]:
            break
        retry_ranges_df = _group_ranges_by_document(checked_df.filter(~col("verified")))
        pending_df = candidates_df.drop("ranges").join(retry_ranges_df, "document")
    discard(candidates_df)
    return reduce(DataFrame.unionByName, repeat_dfs)


def _find_candidate_ranges(texts_df: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return texts with `ranges` of potentially repeated windows and a base coordinate (`origin`).

    Also returns the stride, the distance between consecutive origins.
    """
    is_shared = (F.min("document.doc_id") < F.max("document.doc_id")).alias("shared")
    with temporary_steps() as keep:
        runs_df = materialize(_compute_minimizer_runs(texts_df, window))
        counts_df = runs_df.groupBy("minimizer").agg(
            F.count("*").alias("members"), is_shared
        )
        shared_df = materialize(counts_df.filter("shared"))
        ranges_df, metrics = materialize_and_measure(
            _group_ranges_by_document(join_groups(runs_df, shared_df, ["minimizer"])),
            stride=F.max(array_max("ranges.end")),
        )
        discard(runs_df)
        stride = metrics["stride"] or 1
        origins_df = rank_all(ranges_df, ["document"]).select(
            "document", "ranges", (col("place") * stride).alias("origin")
        )
        return keep(materialize(texts_df.join(origins_df, "document"))), stride


def _compute_minimizer_runs(texts_df: DataFrame, window: int) -> DataFrame:
    """Return one row per run of windows sharing a minimizer, about three per `window` words."""
    ngram_size = max(window // 3, 1)

    def extract_runs(chunk: pa.RecordBatch) -> dict:
        hashes, offsets = _hash_words(chunk, seed=0)
        minimizers = _rolling_reduce(
            _rolling_reduce(hashes, ngram_size, _hash_pair),
            window - ngram_size + 1,
            np.minimum,
        )
        counts = np.maximum(np.diff(offsets) - window + 1, 0)
        positions = expand_ranges(offsets[:-1], counts)
        minimizers = minimizers[positions]
        is_run_start = minimizers != np.roll(minimizers, 1)
        is_run_start[lengths_to_offsets(counts[counts > 0])[:-1]] = True
        run_offsets = np.flatnonzero(is_run_start)
        row_indices = find_segment_indices(offsets, positions[run_offsets])
        starts = positions[run_offsets] - offsets[row_indices]
        return {
            "document": chunk["document"].take(row_indices),
            "minimizer": minimizers[run_offsets].view(np.int64),
            "start": starts,
            "end": starts + np.diff(run_offsets, append=len(positions)),
        }

    return map_chunks(
        texts_df,
        f"{_DOCUMENT_FIELD}, minimizer bigint, start int, end int",
        extract_runs,
    )


def _build_edge_occurrences(
    candidates_df: DataFrame, window: int, seed: int, hash_bits: int
) -> DataFrame:
    """Return each candidate window's `edge`, `coordinate` and predecessor (`before`), if any."""

    def extract_edges(chunk: pa.RecordBatch) -> dict:
        hashes, offsets = _hash_words(chunk, seed)
        edges = (_rolling_reduce(hashes, window, _hash_pair) >> (64 - hash_bits)).view(
            np.int64
        )
        starts, ends = (
            field.to_numpy() for field in chunk["ranges"].flatten().flatten()
        )
        text_starts = np.repeat(
            offsets[:-1], chunk["ranges"].value_lengths().to_numpy()
        )
        positions = np.sort(expand_ranges(text_starts + starts, ends - starts))
        row_indices = find_segment_indices(offsets, positions)
        is_run_start = (positions == offsets[row_indices]) | (
            positions != np.roll(positions, 1) + 1
        )
        return {
            "edge": edges[positions],
            "coordinate": chunk["origin"].to_numpy()[row_indices]
            + positions
            - offsets[row_indices],
            "before": pa.array(edges[positions - 1], mask=is_run_start),
        }

    schema = "edge bigint, coordinate bigint, before bigint"
    return map_chunks(
        candidates_df.select("origin", "ranges", "text"), schema, extract_edges
    )


def _find_repeated_edges(edge_occurrences_df: DataFrame, stride: int) -> DataFrame:
    """Find edges in multiple documents. `before` is null unless all occurrences agree on it."""
    has_single_predecessor = (F.count("before") == F.count("*")) & (
        F.min("before") == F.max("before")
    )
    edges_df = edge_occurrences_df.groupBy("edge").agg(
        F.count("*").alias("members"),
        F.min("coordinate").alias("source"),
        F.max("coordinate").alias("latest"),
        when(has_single_predecessor, F.min("before")).alias("before"),
    )
    return edges_df.filter(
        _document_origin("source", stride) < _document_origin("latest", stride)
    ).drop("latest")


def _compact_paths(edges_df: DataFrame, stride: int) -> DataFrame:
    """Return each nonbranching path's first `edge`, `source` and `length` in edges.

    An edge extends its only predecessor if both have the same occurrence count. Their sources are
    then adjacent, so a path is a contiguous coordinate range in one document and one join suffices.
    """
    edges_df = materialize(edges_df)
    # Give edges without a predecessor a non-matching join key, as null keys would skew one task.
    keyed_df = edges_df.withColumns(
        {
            "traffic": when(col("before").isNull(), 0).otherwise(col("members")),
            "before": coalesce("before", "edge"),
        }
    )
    predecessors_df = edges_df.select("edge", "members", lit(True)).toDF(
        "before", "traffic", "continues"
    )
    joined_df = keyed_df.join(predecessors_df, ["before", "traffic"], "left")
    in_source_order = Window.partitionBy("origin").orderBy("source")
    paths_df = materialize(
        joined_df.withColumn("origin", _document_origin("source", stride))
        .withColumn("path", count_if(col("continues").isNull()).over(in_source_order))
        .groupBy("origin", "path")
        .agg(
            min_by("edge", "source").alias("edge"),
            F.min("source").alias("source"),
            F.count("*").alias("length"),
            F.min("members").alias("members"),
        )
        .drop("origin", "path")
    )
    discard(edges_df)
    return paths_df


def _hash_path_occurrences(
    candidates_df: DataFrame,
    edge_occurrences_df: DataFrame,
    paths_df: DataFrame,
    window: int,
    stride: int,
) -> DataFrame:
    """Return each path occurrence with a `digest` of its words in the original text."""
    start = col("coordinate") % stride
    occurrence = struct(
        "source", start.alias("start"), (start + col("length")).alias("end")
    )
    path_occurrences_df = (
        join_groups(edge_occurrences_df.drop("before"), paths_df, ["edge"])
        .groupBy(_document_origin("coordinate", stride).alias("origin"))
        .agg(collect_set(occurrence).alias("occurrences"))
    )

    def compute_digests(chunk: pa.RecordBatch) -> dict:
        counts = chunk["occurrences"].value_lengths().to_numpy()
        sources, starts, ends = chunk["occurrences"].flatten().flatten()
        spans = np.column_stack([starts, ends.to_numpy() + window - 1])
        digests = []
        for text, doc_spans in zip(
            get_utf8_texts(chunk), np.split(spans, np.cumsum(counts))
        ):
            words = text.split()
            digests += (
                sha256(b" ".join(words[a:b])).digest()[:16]
                for a, b in doc_spans.tolist()
            )
        return {
            "document": chunk["document"].take(
                np.repeat(np.arange(len(chunk)), counts)
            ),
            "source": sources,
            "start": starts,
            "end": ends,
            "digest": digests,
        }

    joined_df = candidates_df.join(path_occurrences_df, "origin").select(
        "document", "text", "occurrences"
    )
    schema = f"{_DOCUMENT_FIELD}, source bigint, start int, end int, digest binary"
    return map_chunks(joined_df, schema, compute_digests)


def _group_ranges_by_document(df: DataFrame) -> DataFrame:
    """Collect each document's distinct ranges. The array size is bounded by its word count."""
    return df.groupBy("document").agg(
        collect_set(struct("start", "end")).alias("ranges")
    )


def _document_origin(coordinate_col: str, stride: int) -> Column:
    return col(coordinate_col) - col(coordinate_col) % stride


def _hash_words(chunk: pa.RecordBatch, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash all whitespace-delimited words, returning a flat array and per-text offsets into it."""
    words = [text.split() for text in get_utf8_texts(chunk)]
    hashes = map(xxh3_64_intdigest, chain.from_iterable(words), repeat(seed))
    return np.fromiter(hashes, np.uint64), lengths_to_offsets(map(len, words))


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. Combined subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)

"""Near-duplicate detection with SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one
segment matches exactly, and the 23 bits after it decode to a common Golay codeword. A bucket key
combines a segment with one of the nearby codewords, giving up to 18 keys of 33 bits per fingerprint
with no false negatives. Fingerprints are self-joined on this key and filtered by Hamming distance.

Identical fingerprints are deduplicated first. Buckets that are still oversized skip the pairwise
join; their members are connected through one-bit neighbours instead, which is also exact.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    shiftleft,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from eventpulse.llm import golay
from eventpulse.llm.chunks import with_chunk_columns, get_utf8_texts
from eventpulse.llm.corpus import document_key
from eventpulse.operators.components import label_components
from eventpulse.operators.lineage import (
    materialize,
    materialize_and_measure,
    temporary_steps,
)
from eventpulse.operators.ranking import top_per_group
from eventpulse.operators.skew import join_groups

_SEED = 42
_SEGMENTS = 3
_SEGMENT_BITS = 64 // _SEGMENTS
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return each row's `document` key, `fingerprint`, `component_id` and `is_first` flag.

    Shingles are `shingle_words` consecutive whitespace-delimited words with ASCII letters
    lowercased; a shorter text is a single shingle. Fingerprints are connected if they differ in at
    most `max_distance` bits. Each connected component is labelled with its smallest `doc_id`, and
    `is_first` marks that canonical document.

    Returns one row per input row, including duplicates. Null or empty text has fingerprint zero and
    is matched normally; long texts are not truncated. Null ids sort last, so `component_id` is null
    only if every id in the component is null. Ties on id are broken by text hash. Other columns are
    ignored.
    """
    fingerprinted_df = with_chunk_columns(
        docs.select(document_key().alias("document"), "text"),
        "fingerprint bigint",
        lambda chunk: {
            "fingerprint": [
                fingerprint(t, shingle_words) for t in get_utf8_texts(chunk)
            ]
        },
    )
    members_df = materialize(fingerprinted_df.drop("text"))
    with temporary_steps() as keep:
        canonical_df = keep(
            materialize(
                _find_canonical_documents(members_df, max_distance, max_bucket_size)
            )
        )
    return join_groups(members_df, canonical_df, ["fingerprint"]).select(
        "document",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("document") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the canonical document of each `find_near_duplicate_groups` group, with all columns.

    Rows with the same id and text are deduplicated using the other columns as a tiebreaker.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_df = groups_df.filter("is_first").select("document").distinct()
    keyed_df = docs.select(document_key().alias("document"), struct("*").alias("row"))
    tie_break = to_json(col("row").dropFields("text"))
    deduplicated_df = top_per_group(keyed_df, ["document"], [tie_break], 1)
    return deduplicated_df.join(canonical_df, "document", "left_semi").select("row.*")


def build_fingerprint_edges(
    df: DataFrame, max_distance: int = 2, max_bucket_size: int = 32
) -> DataFrame:
    """Build edges (`src`, `dst`) that connect all `fingerprint` values within `max_distance` bits.

    Fingerprints in `df` must be unique. Buckets of up to `max_bucket_size` fingerprints are
    compared pairwise; the limit affects cost but not connectivity.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"the keys find distances from 0 to {_SEGMENTS - 1} bits")
    keyed_df = df.select("fingerprint").mapInArrow(
        _generate_golay_keys, "key bigint, fingerprint bigint"
    )
    buckets_df = materialize(
        keyed_df.groupBy("key")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    bucket_members_df = materialize(join_groups(keyed_df, buckets_df, ["key"]))

    is_oversized = col("members") > max_bucket_size
    small_df = bucket_members_df.filter(~is_oversized).select("key", "fingerprint")
    pairs_df = (
        small_df.toDF("key", "src")
        .join(small_df.toDF("key", "dst"), "key")
        .filter("src < dst")
    )
    oversized_df = (
        bucket_members_df.filter(is_oversized).select("fingerprint").distinct()
    )
    candidates_df = pairs_df.drop("key").unionByName(
        _build_star_candidates(oversized_df)
    )
    return candidates_df.filter(
        _hamming_distance("src", "dst").between(1, max_distance)
    ).distinct()


def _find_canonical_documents(
    members_df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each distinct fingerprint's row count (`members`) and canonical document (`first`)."""
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    member_count = count("*").alias("members")
    groups_df = members_df.groupBy("fingerprint").agg(
        member_count, F.min(sort_key).alias("first")
    )
    groups_df = materialize(groups_df)

    edges_df, metrics = materialize_and_measure(
        build_fingerprint_edges(groups_df, max_distance, max_bucket_size),
        links=count("*"),
    )
    components_df = label_components(edges_df, edge_count=metrics["links"]).rows
    clustered_df = materialize(
        groups_df.join(components_df.toDF("fingerprint", "cluster"), "fingerprint")
    )
    clusters_df = materialize(
        clustered_df.groupBy("cluster").agg(
            member_count, F.min("first").alias("earliest")
        )
    )
    canonical_df = join_groups(
        clustered_df.select("fingerprint", "cluster"), clusters_df, ["cluster"]
    )
    return groups_df.join(
        canonical_df.select("fingerprint", "earliest"), "fingerprint", "left"
    ).select(
        "fingerprint",
        "members",
        coalesce("earliest", "first")["document"].alias("first"),
    )


def _generate_golay_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        rotated = fingerprints.view(np.uint64)
        for segment in range(_SEGMENTS):
            prefixes = (rotated % (1 << _SEGMENT_BITS)).astype(
                np.int64
            ) | segment << _SEGMENT_BITS
            rotated = rotated >> _SEGMENT_BITS | rotated << (64 - _SEGMENT_BITS)
            next_bits = (rotated % (1 << golay.WORD_BITS)).astype(np.int32)
            row_indices, codewords = golay.find_nearby_codewords(next_bits)
            keys = prefixes[row_indices] << golay.INDEX_BITS | codewords
            yield pa.record_batch(
                {"key": keys, "fingerprint": fingerprints[row_indices]}
            )


def _build_star_candidates(fingerprints_df: DataFrame) -> DataFrame:
    """Build candidate edges using 65 rows per fingerprint, regardless of bucket density.

    The at most 65 fingerprints within one bit of a centre value are within two bits of each other,
    and every near-duplicate pair has such a centre. Each fingerprint therefore only needs an edge
    to the one nearest the centre.
    """
    flip_masks = array(
        lit(0), *(shiftleft(lit(1).cast("bigint"), bit) for bit in range(64))
    )
    neighbours_df = fingerprints_df.select(
        col("fingerprint").alias("dst"), explode(flip_masks).alias("flip")
    )
    nearest_first = Window.partitionBy(col("dst").bitwiseXOR(col("flip"))).orderBy(
        col("flip") != 0, "dst"
    )
    return neighbours_df.select(first("dst").over(nearest_first).alias("src"), "dst")


def _hamming_distance(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right)))

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from eventpulse.llm import golay, queries
from eventpulse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
)
from eventpulse.session import configured
from tests.duck import to_sorted_rows
from tests.llm.texts import (
    ascii_lower,
    make_dataframe,
    prose,
    read_texts_by_id,
    with_conflicting_columns,
)


def compute_reference_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_words_map_to_one_or_six_codewords_and_share_one_within_distance_two():
    error_masks = np.array(
        [0, *(1 << i | 1 << j for i in range(23) for j in range(i + 1))]
    )
    for word in [0, *random.Random(0).sample(range(2**23), 50)]:
        row_indices, codewords = golay.find_nearby_codewords(word ^ error_masks)
        assert set(np.bincount(row_indices)) <= {1, 6}
        assert set(row_indices[np.isin(codewords, codewords[row_indices == 0])]) == set(
            range(len(error_masks))
        )


def test_query_matches_all_pairs_comparison(spark, folder):
    fingerprints = {
        doc_id: compute_reference_simhash(text)
        for doc_id, text in sorted(read_texts_by_id(folder).items())
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    components = compute_reference_components(fingerprints, edges)
    assert to_sorted_rows(queries.simhash_near_dedup(spark, folder)) == [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]


def test_fingerprint_uses_all_shingles_of_long_text():
    text = "a b c " * 23_000 + "d " * 70_000
    assert fingerprint(text.encode()) % 2**64 == compute_reference_simhash("d d d")


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 10_000), (2, 1), (2, 4), (1, 4)]
)
def test_edges_preserve_connected_components_for_small_and_oversized_buckets(
    spark, max_distance, max_bucket
):
    rng, fingerprints = random.Random(0), set()
    for size in [2] * 200 + [30] * 10:
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
            )
            cluster.append(rng.choice(cluster) ^ flip_mask)
        fingerprints.update(bits - 2**63 for bits in cluster)
    fingerprints_df = make_dataframe(spark, zip(fingerprints), "fingerprint bigint")
    edges = to_sorted_rows(
        build_fingerprint_edges(fingerprints_df, max_distance, max_bucket)
    )
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(fingerprints, expected_edges)


def test_keeps_one_row_per_cluster_and_shuffles_texts_once(spark, capsys):
    text = prose(3_000, 1)
    other_text = prose(80, 2)
    null_id_text = prose(80, 3)
    docs = [
        *[
            (5, text, "en"),
            (5, text, "de"),
            (5, text, "de"),
            (6, f"{text} more"),
            (None, text),
        ],
        *[
            (5, other_text),
            (None, null_id_text),
            (None, null_id_text),
            (8, None),
            (9, " "),
        ],
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_dataframe(spark, docs))
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput.*row#", capsys.readouterr().out)) == 1
    assert to_sorted_rows(
        deduplicated_df.select("doc_id", "lang", "text", "fingerprint")
    ) == [
        (None, None, null_id_text, "extra"),
        (5, None, other_text, "extra"),
        (5, "de", text, "extra"),
        (8, None, None, "extra"),
    ]

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from eventpulse.llm import queries
from eventpulse.llm.sharding import (
    Shard,
    assign_shards,
    build_balanced_tree,
    compute_shard_number,
    write_shards,
)
from tests.duck import to_sorted_rows
from tests.llm.texts import make_dataframe, read_texts_by_id, with_conflicting_columns

NUM_IDS = 60_000


def get_shard_assignments(spark, *trees) -> list[tuple]:
    ids_df = spark.range(NUM_IDS, numPartitions=2)
    return to_sorted_rows(
        ids_df.select(
            *(
                compute_shard_number("id", tree).alias(f"s{i}")
                for i, tree in enumerate(trees)
            )
        )
    )


def test_query_reports_document_sizes_and_assigns_contiguous_slots(spark, folder):
    rows = to_sorted_rows(queries.document_shards(spark, folder))
    texts = read_texts_by_id(folder)
    encoded = ((doc_id, text.encode()) for doc_id, text in sorted(texts.items()))
    assert [row[:4] for row in rows] == [
        (doc_id, len(data) + 8, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    slots_by_shard = defaultdict(list)
    for *_, shard, slot, shard_after_resize in rows:
        assert 0 <= shard < 24 and shard_after_resize in (shard, 24)
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_adding_shard_keeps_balance_and_moves_documents_only_to_new_shard(spark):
    assignments = get_shard_assignments(
        spark, build_balanced_tree(24), build_balanced_tree(25)
    )
    assert all(after in (before, 24) for before, after in assignments)
    shard_sizes = Counter(after for _, after in assignments)
    assert [shard_sizes[shard] for shard in range(25)] == pytest.approx(
        [NUM_IDS / 25] * 25, rel=0.08
    )


def test_increasing_weight_moves_documents_only_to_upweighted_subtrees(spark):
    tree = build_balanced_tree(12, regions=3, racks=2, rack_size=2)
    upweighted_shard = replace(tree[0], weight=3.0)
    assignments = get_shard_assignments(spark, tree, [upweighted_shard, *tree[1:]])
    for before, after in {
        (tree[old], tree[new]) for old, new in assignments if old != new
    }:
        assert after.region == upweighted_shard.region
        if before.region == after.region:
            assert after.rack == upweighted_shard.rack
            assert before.rack != after.rack or after.number == upweighted_shard.number
    assert sum(after == 0 for _, after in assignments) == pytest.approx(
        NUM_IDS * 3 / 14, rel=0.05
    )


def test_preserves_null_ids_duplicate_ids_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [(None, None), (None, "a"), *[(5, "b")] * 3])
    )
    sharded_df = assign_shards(docs_df, build_balanced_tree(1))
    assert to_sorted_rows(sharded_df.select("slot", "doc_id", "shard", "place")) == [
        (slot, doc_id, 0, "extra") for slot, doc_id in enumerate([None, None, 5, 5, 5])
    ]


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    docs_df = make_dataframe(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(40)]
    )
    write_shards(docs_df, build_balanced_tree(3), f"{tmp_path}/shards")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_sorted_rows(written_df.select(docs_df.columns)) == to_sorted_rows(docs_df)


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [Shard(0, "a", "a", spare=True)],
        [Shard(0, "a", "a", 0)],
        [Shard(0, "a", "a")] * 2,
    ],
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError):
        compute_shard_number("doc_id", tree)

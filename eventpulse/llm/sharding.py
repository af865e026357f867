"""Assign documents to shards using a weighted hierarchy of regions, racks and shards.

At each level, every child gets an exponentially distributed score, derived from a hash of the
document id and the child's name and divided by the child's weight. The lowest score is selected
(CRUSH straw buckets; Weil et al., 2006). Scores are independent of sibling nodes, so changing a
weight only moves documents into or out of the reweighted subtrees, never between two others.

A tree may contain spare shards. A document routed to a spare is rehashed and routed again. Active
shards are therefore filled in proportion to their weights, and activating a spare only moves
documents into that shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    pandas_udf,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from eventpulse.llm.arrays import mix64
from eventpulse.operators.ranking import rank_all

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf node. A rack's or region's weight is the sum of its shard weights, including spares."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    spare: bool = False


def build_balanced_tree(
    num_shards: int, regions: int = 4, racks: int = 4, rack_size: int = 4
) -> list[Shard]:
    """Build a tree with `racks` per region, assigning shards 0 to `num_shards` - 1 round-robin.

    The remaining shards are spares, so the tree can grow to capacity with minimal data movement.
    """
    capacity = regions * racks * rack_size
    if not 1 <= num_shards <= capacity:
        raise ValueError(f"a tree of this shape holds 1 to {capacity} shards")
    return [
        Shard(
            n,
            f"region-{n % regions}",
            f"rack-{n // regions % racks}",
            spare=n >= num_shards,
        )
        for n in range(capacity)
    ]


def compute_shard_number(doc_id: Column | str, tree: Sequence[Shard]) -> Column:
    """Return the shard number, which depends only on the id (cast to string) and the tree."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("two shards have the same number")
    if any(shard.weight <= 0 for shard in tree) or all(shard.spare for shard in tree):
        raise ValueError("weights must be positive, and some shard must be in use")
    spare_numbers = [shard.number for shard in tree if shard.spare]

    @pandas_udf("int")
    def shard_number_udf(id_hashes: pd.Series) -> pd.Series:
        keys = id_hashes.to_numpy(np.int64).view(np.uint64)
        shards = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        for attempt in count():
            shards[pending] = _route_to_shards(
                mix64(keys[pending] + np.uint64(attempt)), tree
            )
            pending = pending[np.isin(shards[pending], spare_numbers)]
            if not len(pending):
                return pd.Series(shards)

    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return shard_number_udf(xxhash64(doc_id.cast("string")))


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add `shard` and `slot`, the zero-based position within the shard in `doc_id` order.

    Slots are computed with a distributed sort, so no task has to hold an entire shard. Assignment
    uses only `doc_id` and preserves the row count. Rows with the same id share a shard and get
    consecutive slots in arbitrary order. Null is treated as an id and sorts first. Other columns
    are preserved unless an added column has the same name.
    """
    sharded_df = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        compute_shard_number("doc_id", tree).alias("shard"),
        # Tiebreaker that lets the sort split a skewed id across partitions.
        spark_partition_id().alias("tie"),
    )
    ranked_df = rank_all(sharded_df, ["shard", "row.doc_id", "tie"])
    # One row per shard, so this is safe to broadcast.
    offsets_df = ranked_df.groupBy("shard").agg(F.min("place").alias("first"))
    slot = col("place") - col("first")
    return ranked_df.join(broadcast(offsets_df), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str) -> None:
    """Assign shards and write Parquet partitioned by shard to `path`, which must not exist."""
    sharded_df = assign_shards(docs, tree).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)


def _route_to_shards(
    keys: np.ndarray, subtree: Sequence[Shard], path: tuple = ()
) -> np.ndarray:
    """Route each key down from the node at `path` and return its shard number."""
    if len(path) == len(_LEVELS):
        return np.full(len(keys), subtree[0].number)
    children: dict[tuple, list[Shard]] = {}
    for shard in subtree:
        children.setdefault((*path, getattr(shard, _LEVELS[len(path)])), []).append(
            shard
        )

    scores = [
        _hash_to_exponential(keys, child) / sum(shard.weight for shard in shards)
        for child, shards in children.items()
    ]
    child_indices = np.argmin(scores, axis=0)
    shard_numbers = np.empty(len(keys), np.int32)
    for index, (child, shards) in enumerate(children.items()):
        if (mask := child_indices == index).any():
            shard_numbers[mask] = _route_to_shards(keys[mask], shards, child)
    return shard_numbers


def _hash_to_exponential(keys: np.ndarray, path: tuple) -> np.ndarray:
    node_hash = np.uint64(xxh64_intdigest("/".join(map(str, path)).encode()))
    return -np.log(((mix64(keys ^ node_hash) >> 12) + 0.5) / 2**52)

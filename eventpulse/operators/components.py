"""Connected components of a graph given as an edge list.

At each level, every task contracts its edges into star graphs around randomly chosen roots. A node
seen by several tasks connects their roots, and these connections are the edges of the next level.
Nodes that are not a root in any task drop out, so even a long chain needs only a logarithmic number
of levels. A hub is shuffled once per task, regardless of its degree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from eventpulse.operators.levels import resolve_final_clusters
from eventpulse.operators.lineage import discard
from eventpulse.operators.skew import Materialized, materialize_with_hot_keys

EDGES_PER_CHUNK = 1_000_000


def label_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK, edge_count: int | None = None
) -> Materialized:
    """Label each `node` in `edges` (`src`, `dst`) with `cluster`, its component's representative.

    A task holds about `chunk_size` edges in memory, regardless of partition size. Contraction is
    more effective with more edges per task, so when `edge_count` is known the edges are coalesced
    into only as many partitions as they fill.
    """
    needs_merge = col("root") != col("cluster")
    levels: list[Materialized] = []
    while not levels or edge_count:
        # Range partitioning co-locates a node's edges for better contraction but still splits hubs.
        partitioned = edges.repartitionByRange("src", "dst")
        if edge_count is not None:
            partitioned = partitioned.coalesce(edge_count // chunk_size + 1)
        local_roots = (
            _find_local_components(partitioned, len(levels), chunk_size)
            .repartition("node")
            .distinct()
        )
        clustered = local_roots.withColumn(
            "cluster", F.min("root").over(Window.partitionBy("node"))
        )
        level = materialize_with_hot_keys(
            clustered, ["cluster"], ties=count_if(needs_merge)
        )
        levels.append(level)
        edges = (
            level.rows.filter(needs_merge)
            .select("root", "cluster")
            .toDF("src", "dst")
            .distinct()
        )
        edge_count = level.measures["ties"]

    assignments = [
        level._replace(rows=level.rows.filter(~needs_merge)) for level in levels
    ]
    members = materialize_with_hot_keys(
        resolve_final_clusters(assignments), ["cluster"]
    )
    discard(*(level.rows for level in levels))
    return members


def _find_local_components(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Return (`node`, `root`) for each node in each chunk of edges; connected nodes share a root.

    Row order after a shuffle is nondeterministic, so rows are sorted first: a retried task must
    build the same chunks to stay consistent with output already read from the lost attempt.
    The helpers are nested so they are serialized with the task and executors need no install.
    """

    def find_min_roots(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
        roots = np.arange(node_count)
        while len(src):
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            roots_differ = roots[src] != roots[dst]
            src = roots[src[roots_differ]]
            dst = roots[dst[roots_differ]]
        return roots

    def contract_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.chunked_array(chunk["src"].chunks + chunk["dst"].chunks)
        endpoints = endpoints.combine_chunks().dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([chunk["src_draw"], chunk["dst_draw"]])
        hash_order = np.argsort(hashes, kind="stable")
        nodes = endpoints.dictionary.take(hash_order)
        roots = find_min_roots(*np.split(np.argsort(hash_order)[codes], 2), len(nodes))
        return pa.table({"node": nodes, "root": nodes.take(roots)}).to_batches(10_000)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield from contract_chunk(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield from contract_chunk(pa.Table.from_batches(chunk))

    hash_cols = {
        f"{endpoint}_draw": xxhash64(endpoint, lit(seed)) for endpoint in ("src", "dst")
    }
    sorted_edges = edges.withColumns(hash_cols).sortWithinPartitions(
        *hash_cols, "src", "dst"
    )
    node_type = edges.schema["src"].dataType.simpleString()
    return sorted_edges.mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )

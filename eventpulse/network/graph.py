"""The contribution network: a bipartite graph linking actors to the repos they interacted with."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from eventpulse.operators.events import links
from eventpulse.operators.lineage import discard, materialize_and_measure
from eventpulse.operators.skew import (
    HotKeys,
    materialize_with_hot_columns,
    materialize_with_hot_keys,
    salted_join,
)

# Maps each node kind to the edge column that holds the node's name.
NODE_KIND_COLUMNS = {"actor": "actor_login", "repo": "repo_name"}


@dataclass(frozen=True)
class Graph:
    """A materialized graph with integer node IDs, storing each edge as two directed arcs.

    An arc has `src`, `dst`, a `weight` (link count), and its endpoints' volumes (summed degrees)
    as `src_volume` and `dst_volume`. `hubs` are the high-degree nodes that need skew handling.
    """

    arcs: DataFrame
    size: int
    hubs: HotKeys

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from edges that are listed in one direction only."""
        directions = [
            struct(
                col(src_col).alias("src"),
                col(dst_col).alias("dst"),
                col(f"{src_col}_volume").alias("src_volume"),
                col(f"{dst_col}_volume").alias("dst_volume"),
            )
            for src_col, dst_col in (("src", "dst"), ("dst", "src"))
        ]
        arcs = edges.select(inline(array(*directions)), "weight")
        materialized = materialize_with_hot_keys(arcs, ["src"])
        return cls(materialized.rows, materialized.size, materialized.hot)


@dataclass(frozen=True)
class Network:
    """A graph and its `nodes` table: `node` (the ID), `node_kind`, `node_name` and `degree`."""

    nodes: DataFrame
    node_count: int
    graph: Graph


def materialize_edges(events: DataFrame) -> tuple[DataFrame, dict[str, HotKeys]]:
    """Materialize the actor-repo edges of `events` and find the hot keys of both columns."""
    return materialize_with_hot_columns(links(events), NODE_KIND_COLUMNS.values())


def compute_degrees(edges: DataFrame, output_col: str = "degree") -> DataFrame:
    """Return the `node_kind`, `node_name` and degree of each node."""
    endpoints = [
        struct(lit(kind).alias("node_kind"), col(column).alias("node_name"))
        for kind, column in NODE_KIND_COLUMNS.items()
    ]
    return (
        edges.select(inline(array(*endpoints)))
        .groupBy("node_kind", "node_name")
        .agg(count("*").alias(output_col))
    )


def build_network(events: DataFrame) -> Network:
    """Build the network with integer node IDs, so that iterations avoid shuffling names.

    IDs increase in name order, so breaking ties by ID gives the same result on any cluster.
    """
    named_edges, hot_keys = materialize_edges(events)
    nodes, metrics = materialize_and_measure(
        compute_degrees(named_edges)
        .orderBy("node_name", "node_kind")
        .withColumn("node", monotonically_increasing_id()),
        nodes=count("*"),
    )
    edges = named_edges.withColumn("weight", lit(1).cast("bigint"))
    for (kind, column), endpoint in zip(NODE_KIND_COLUMNS.items(), ("src", "dst")):
        node_ids = nodes.filter(col("node_kind") == kind).select(
            "node_name", "node", "degree"
        )
        node_ids = node_ids.toDF(column, endpoint, f"{endpoint}_volume")
        edges = salted_join(edges, node_ids, [column], hot_keys[column]).drop(column)
    graph = Graph.from_edges(edges)
    discard(named_edges)
    return Network(nodes, metrics["nodes"], graph)

"""Communities by greedy modularity.

At each level every node may join one larger neighbor, and the groups so formed become the nodes of
the next level. The graph shrinks by a constant factor each time, so the first level is most of the
work.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    desc,
    greatest,
    least,
    struct,
    when,
)

from eventpulse.network.graph import Graph, Network
from eventpulse.operators.levels import resolve_final_clusters
from eventpulse.operators.lineage import discard
from eventpulse.operators.ranking import argmax, top_per_group
from eventpulse.operators.skew import (
    Materialized,
    materialize_with_hot_keys,
    salted_join,
)

log = logging.getLogger(__name__)


class Communities(NamedTuple):
    members: DataFrame
    modularity: float


def find_communities(network: Network) -> Communities:
    """Each node with its `community`, which is named after its best connected member.

    The search ends when no node gains from joining a neighbor.
    """
    total_volume = max(network.graph.size, 1)
    graph = network.graph
    levels: list[Materialized] = []
    while True:
        levels.append(_merge_neighbors(graph, total_volume))
        crossing = _build_cluster_edges(graph, levels[-1])
        if not levels[-1].measures["joins"]:
            break
        contracted = Graph.from_edges(crossing)
        if graph is not network.graph:
            discard(graph.arcs)
        graph = contracted

    members = materialize_with_hot_keys(
        network.nodes.join(resolve_final_clusters(levels), "node").drop("node"),
        ["cluster"],
    )
    labeled = members.rows.withColumn("label", concat_ws(":", "node_kind", "node_name"))
    names = labeled.groupBy("cluster").agg(argmax("label", "degree").alias("community"))
    named = salted_join(members.rows, names, ["cluster"], members.hot).drop("cluster")
    modularity = (
        _compute_modularity(members.rows, crossing, total_volume)
        if members.size
        else 0.0
    )
    discard(*(level.rows for level in levels))
    log.info("reached modularity %.4f after %d levels", modularity, len(levels))
    return Communities(named, modularity)


def _merge_neighbors(graph: Graph, total_volume: int) -> Materialized:
    """Each node's `cluster`, with the number of `joins` measured over all of them.

    A node picks the neighbor with which it has the most links beyond what chance would give. It
    joins only a larger one, so that two nodes never swap, and follows if that one moves on too.
    """
    by_chance = col("src_volume") / total_volume * col("dst_volume")
    gain = 2 * (col("weight") - by_chance) / total_volume
    joins = (gain > 0) & (array("dst_volume", "dst") > array("src_volume", "src"))
    # The join below would add this filter to one side only, and the two could not share a shuffle.
    arcs = graph.arcs.filter(col("src").isNotNull())
    choices = top_per_group(arcs, ["src"], [gain.desc(), desc("dst")], 1).select(
        col("src").alias("node"),
        when(joins, col("dst")).otherwise(col("src")).alias("chosen"),
        col("src_volume").alias("own_volume"),
    )
    onward = choices.select("node", "chosen").toDF("chosen", "cluster")
    placed = salted_join(choices, onward, ["chosen"], graph.hubs).drop("chosen")
    moved = count_if(col("cluster") != col("node"))
    return materialize_with_hot_keys(placed, ["cluster"], joins=moved)


def _build_cluster_edges(graph: Graph, level: Materialized) -> DataFrame:
    """The edges of the next level. Those inside a cluster disappear, and parallel ones add up."""
    volumes = level.rows.groupBy("cluster").agg(F.sum("own_volume").alias("volume"))
    clusters = salted_join(
        level.rows.select("node", "cluster"), volumes, ["cluster"], level.hot
    )
    clusters = clusters.select("node", struct("cluster", "volume"))
    edges = graph.arcs.filter(col("src") < col("dst")).select("src", "dst", "weight")
    for end in ("src", "dst"):
        edges = salted_join(
            edges, clusters.toDF(end, f"{end}_in"), [end], graph.hubs
        ).drop(end)
    low = least("src_in", "dst_in")
    high = greatest("src_in", "dst_in")
    return (
        edges.filter(col("src_in.cluster") != col("dst_in.cluster"))
        .groupBy(
            low["cluster"].alias("src"),
            high["cluster"].alias("dst"),
            low["volume"].alias("src_volume"),
            high["volume"].alias("dst_volume"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _compute_modularity(
    members: DataFrame, crossing: DataFrame, total_volume: int
) -> float:
    """One, less the share of links that cross communities, less the share expected inside them."""
    crossing_shares = crossing.select((2 * col("weight") / total_volume).alias("share"))
    expected = (F.sum("degree") / total_volume) ** 2
    expected_shares = (
        members.groupBy("cluster").agg(expected.alias("share")).select("share")
    )
    return 1 - crossing_shares.union(expected_shares).agg(F.sum("share")).first()[0]

"""The k-core of the contribution network."""

from functools import reduce
from itertools import count, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit

from eventpulse.network.components import connected_components
from eventpulse.network.graph import (
    NODE_KIND_COLUMNS,
    compute_degrees,
    materialize_edges,
)
from eventpulse.operators.lineage import (
    discard,
    materialize,
    materialize_and_measure,
    temporary_steps,
)
from eventpulse.operators.skew import HotKeys, materialize_with_hot_keys, salted_join

# Prune whole components once per this many steps, to short-circuit long removal cascades.
_STEPS_PER_SHORTCUT = 8

_NODE_KEYS = ["node_kind", "node_name"]


def k_core(events: DataFrame, min_links: int = 3) -> DataFrame:
    """Return the nodes of the maximal subgraph in which every degree is at least `min_links`.

    Degrees are computed once. Each step then prunes the nodes below `min_links` and subtracts only
    their edges from their neighbors' degrees, so the many late steps that prune few nodes shuffle
    very little data.
    """
    is_low_degree = col("core_degree") < min_links
    metric_exprs = {"weak": count_if(is_low_degree), "nodes": F.count("*")}
    with temporary_steps() as keep:
        edges, hot = materialize_edges(events)
        nodes = compute_degrees(edges).withColumn("core_degree", col("degree"))
        nodes, metrics = materialize_and_measure(nodes, **metric_exprs)
        subgraph_node_count = metrics["nodes"]
        for step in count(1):
            if not metrics["weak"]:
                return keep(nodes)
            should_prune_components = step % _STEPS_PER_SHORTCUT == 0
            if should_prune_components or metrics["nodes"] <= subgraph_node_count / 2:
                edges, subgraph_node_count = (
                    _get_induced_edges(nodes, edges, hot),
                    metrics["nodes"],
                )
            nodes_to_prune = nodes.filter(is_low_degree).select(*_NODE_KEYS)
            if should_prune_components:
                prunable_repos = _find_prunable_repos(edges, nodes, hot, min_links)
                nodes_to_prune = nodes_to_prune.union(
                    prunable_repos.select(lit("repo"), "repo_name")
                ).distinct()

            # Materialize so that Spark has size statistics and can choose a broadcast join.
            nodes_to_prune = materialize(nodes_to_prune)
            remaining = (
                nodes.join(nodes_to_prune, _NODE_KEYS, "anti")
                .join(
                    _count_removed_edges(nodes_to_prune, edges, hot), _NODE_KEYS, "left"
                )
                .withColumn("core_degree", expr("core_degree - coalesce(lost, 0)"))
            )
            remaining, metrics = materialize_and_measure(
                remaining.drop("lost"), **metric_exprs
            )
            discard(nodes, nodes_to_prune)
            nodes = remaining


def _select_nodes_by_kind(nodes: DataFrame, kind: str) -> DataFrame:
    """Select the nodes of one kind, renaming `node_name` to the matching edge join key."""
    return nodes.filter(col("node_kind") == kind).withColumnRenamed(
        "node_name", NODE_KIND_COLUMNS[kind]
    )


def _get_incident_edges(
    nodes: DataFrame, kind: str, edges: DataFrame, hot: dict[str, HotKeys]
) -> DataFrame:
    join_key = NODE_KIND_COLUMNS[kind]
    return salted_join(
        edges,
        _select_nodes_by_kind(nodes, kind).select(join_key),
        [join_key],
        hot[join_key],
        "semi",
    )


def _get_induced_edges(
    nodes: DataFrame, edges: DataFrame, hot: dict[str, HotKeys]
) -> DataFrame:
    remaining = materialize(
        _get_incident_edges(
            nodes, "repo", _get_incident_edges(nodes, "actor", edges, hot), hot
        )
    )
    discard(edges)
    return remaining


def _count_removed_edges(
    weak: DataFrame, edges: DataFrame, hot: dict[str, HotKeys]
) -> DataFrame:
    """Count the edges each neighbor loses when the `weak` nodes are pruned, as column `lost`."""
    neighbors = (
        _get_incident_edges(weak, kind, edges, hot)
        .select(lit(other), NODE_KIND_COLUMNS[other])
        .toDF(*_NODE_KEYS)
        for kind, other in permutations(NODE_KIND_COLUMNS)
    )
    return (
        reduce(DataFrame.union, neighbors)
        .groupBy(*_NODE_KEYS)
        .agg(F.count("*").alias("lost"))
    )


def _find_prunable_repos(
    edges: DataFrame, nodes: DataFrame, hot: dict[str, HotKeys], min_links: int
) -> DataFrame:
    """Find repos that cannot be in the k-core, without propagating removals edge by edge.

    A node with degree at most `min_links` is pruned if any of its neighbors is. A connected
    component of such nodes, whatever its diameter, can therefore be pruned entirely if it contains
    a node below `min_links`.
    """
    candidate_nodes = nodes.filter(col("core_degree") <= min_links)
    candidate_edges = edges
    for kind, join_key in NODE_KIND_COLUMNS.items():
        degrees = _select_nodes_by_kind(candidate_nodes, kind).select(
            join_key, "core_degree"
        )
        candidate_edges = salted_join(
            candidate_edges,
            degrees.toDF(join_key, f"{kind}_links"),
            [join_key],
            hot[join_key],
        )
    candidate_edges = materialize(candidate_edges)
    components = materialize_with_hot_keys(
        connected_components(candidate_edges), ["component"]
    )
    low_degree_edges = candidate_edges.filter(
        least("actor_links", "repo_links") < min_links
    )
    prunable = (
        components.rows.join(low_degree_edges, "repo_name", "semi")
        .select("component")
        .distinct()
    )
    return salted_join(
        components.rows, prunable, ["component"], components.hot, "semi"
    ).select("repo_name")

"""Network jobs that run on a recorded dataset."""

from pyspark.sql import DataFrame, SparkSession

from eventpulse.network import communities, components, core, influence
from eventpulse.network.graph import build_network
from eventpulse.operators.lineage import discard
from eventpulse.sources.dataset import Dataset


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of repos connected, directly or transitively, by shared contributors."""
    return components.connected_components(Dataset(spark, data_dir).events)


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repos and contributors that mostly work with each other."""
    network = build_network(Dataset(spark, data_dir).events)
    result = communities.find_communities(network)
    discard(network.nodes, network.graph.arcs)
    return result.members


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repos and contributors by their PageRank in the contribution network."""
    network = build_network(Dataset(spark, data_dir).events)
    scores = influence.page_rank(network)
    discard(network.graph.arcs)
    return scores


def collaboration_core(
    spark: SparkSession, data_dir: str, min_links: int = 3
) -> DataFrame:
    """Return the k-core left after pruning actors and repos with fewer than `min_links` links."""
    return core.k_core(Dataset(spark, data_dir).events, min_links)

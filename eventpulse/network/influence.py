"""PageRank on the contribution network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from eventpulse.network.graph import Graph, Network
from eventpulse.operators.lineage import discard, materialize
from eventpulse.operators.skew import salted_join

# Checkpoint interval for the scores. Limits recomputation after an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 5
_NEIGHBORS_PER_ROW = 1_000


def page_rank(
    network: Network, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank `score` over a fixed number of iterations. Scores sum to 1.

    Edges are bidirectional, so there are no dangling nodes and every node receives contributions.
    """
    uniform_score = 1 / max(network.node_count, 1)
    neighbors = _build_adjacency_lists(network.graph)
    scores = checkpoint = network.nodes.select(
        "node", lit(uniform_score).alias("score")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
            discard(checkpoint)
            checkpoint = scores
        scores = (
            salted_join(neighbors, scores, ["node"], network.graph.hubs)
            .select(
                explode("neighbors").alias("node"),
                expr("score / degree").alias("passed"),
            )
            .groupBy("node")
            .agg(
                ((1 - damping) * uniform_score + damping * F.sum("passed")).alias(
                    "score"
                )
            )
        )
    return network.nodes.join(scores, "node").select(
        "node_kind", "node_name", "degree", "score"
    )


def _build_adjacency_lists(graph: Graph) -> DataFrame:
    """Group arcs into adjacency lists of bounded length, so each iteration joins far fewer rows."""
    bucket = pmod(xxhash64("dst"), ceil(col("src_volume") / _NEIGHBORS_PER_ROW))
    return materialize(
        graph.arcs.groupBy(
            col("src").alias("node"), col("src_volume").alias("degree"), bucket
        )
        .agg(collect_list("dst").alias("neighbors"))
        .select("node", "degree", "neighbors")
    )

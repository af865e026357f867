"""Resolve cluster assignments across the levels of a repeatedly contracted graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from eventpulse.operators.skew import Materialized, salted_join


def resolve_final_clusters(levels: Sequence[Materialized]) -> DataFrame:
    """Map each `node` of the first level to its final `cluster`.

    Each level maps its nodes to clusters, and clusters that still have edges become the nodes of
    the next level. Working back from the coarsest level joins each level only once.
    """
    *finer_levels, coarsest_level = levels
    assignments = coarsest_level.rows.select("node", "cluster")
    for level in reversed(finer_levels):
        cluster_mapping = assignments.toDF("cluster", "final")
        assignments = salted_join(
            level.rows.select("node", "cluster"),
            cluster_mapping,
            ["cluster"],
            level.hot,
            "left",
        ).select("node", coalesce("final", "cluster").alias("cluster"))
    return assignments

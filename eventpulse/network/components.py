"""Connected components of the contribution network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, substr, when

from eventpulse.operators.components import EDGES_PER_CHUNK, label_components
from eventpulse.operators.events import links
from eventpulse.operators.skew import salted_join

# Node IDs have a one-letter type prefix so that an actor and a repo with the same name differ.
_ACTOR, _REPO = "a", "r"


def connected_components(
    events: DataFrame, edges_at_once: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each repo with its component and that component's repo and actor counts.

    A component is named after its lexicographically first repo. Each task holds about
    `edges_at_once` edges in memory, regardless of partition size.
    """
    edges = links(events).select(
        concat(lit(_ACTOR), "actor_login").alias("src"),
        concat(lit(_REPO), "repo_name").alias("dst"),
    )
    members = label_components(edges, edges_at_once)
    is_repo = col("node").startswith(_REPO)
    name = substr("node", lit(2))
    components = members.rows.groupBy("cluster").agg(
        F.min(when(is_repo, name)).alias("component"),
        count_if(is_repo).alias("component_repos"),
        count_if(~is_repo).alias("component_actors"),
    )
    repos = members.rows.filter(is_repo).select("cluster", name.alias("repo_name"))
    return salted_join(repos, components, ["cluster"], members.hot).drop("cluster")

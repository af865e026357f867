"""Cluster repos by their mix of code, discussion, social and other activity."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, count_if, lit

from eventpulse.functions.names import is_known_name
from eventpulse.operators.events import timed
from eventpulse.operators.lineage import materialize
from eventpulse.reports.categories import get_category_predicates, with_category

log = logging.getLogger(__name__)

SHARE_COLUMNS = ["code_share", "discussion_share", "social_share", "other_share"]


class Segments(NamedTuple):
    """The `segment` assigned to each repo, and each segment's centroid and size."""

    repos: DataFrame
    centers: DataFrame


def compute_activity_shares(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the fraction of each repo's events in each of the four categories."""
    shares = [
        (count_if(predicate) / count("*")).alias(f"{name}_share")
        for name, predicate in get_category_predicates().items()
    ]
    repo_events = timed(events).filter(is_known_name("repo_name"))
    return with_category(repo_events, categories).groupBy("repo_name").agg(*shares)


def segment_repos(
    events: DataFrame,
    categories: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    max_iterations: int = 300,
) -> Segments:
    """Cluster all repos into at most `num_segments` segments using unweighted k-means.

    Most repos share a few feature vectors, so finding distinct initial centroids takes more steps
    than usual. There may still be fewer than `num_segments`, which only MLlib's row solver handles.
    """
    activity_shares = materialize(compute_activity_shares(events, categories))
    if activity_shares.isEmpty():
        repos = activity_shares.withColumn("segment", lit(0))
    else:
        vectors = activity_shares.withColumn(
            "features", array_to_vector(array(*SHARE_COLUMNS))
        )
        kmeans = KMeans(
            k=num_segments,
            initSteps=num_segments,
            maxIter=max_iterations,
            solver="row",
            seed=seed,
        )
        model = kmeans.setPredictionCol("segment").fit(vectors)
        if model.summary.numIter >= max_iterations:
            log.warning(
                "k-means was stopped at its limit of %d iterations", max_iterations
            )
        repos = model.transform(vectors).drop("features")
    means = [avg(column).alias(column) for column in SHARE_COLUMNS]
    return Segments(
        repos, repos.groupBy("segment").agg(*means, count("*").alias("repos"))
    )

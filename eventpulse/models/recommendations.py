"""Recommend repos to contributors based on their interaction history.

Contributors mostly move on to other repos of owners they already work with, and otherwise to
popular repos. Repos are therefore ranked by distinct contributor count within scopes (the `shelf`
column): one per owner, plus a global one. A repo's score for a login is its share of the scope's
summed contributor counts, times the number of the login's repos in that scope. There is no pairwise
comparison of logins or repos, so the cost is linear in the number of interactions.
"""

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from eventpulse.functions.names import repo_owner
from eventpulse.operators.events import filter_attributed_events, links
from eventpulse.operators.lineage import materialize, temporary_steps
from eventpulse.operators.ranking import top_per_group
from eventpulse.operators.running import with_row_number
from eventpulse.operators.skew import (
    materialize_with_hot_columns,
    materialize_with_hot_keys,
    salted_join,
)
from eventpulse.settings import DEFAULT_LIMIT, utc
from eventpulse.sources.table import save

log = logging.getLogger(__name__)

# The scope containing every repo, and its weight relative to an owner scope. Owner names never
# contain a slash, so the key cannot collide with one.
_GLOBAL_SCOPE = "/"
_GLOBAL_SCOPE_WEIGHT = 0.3

_RANKS_PER_BUCKET = 50
_INTERACTION_KEYS = ["actor_login", "repo_name"]
_BUCKET_KEYS = ["shelf", "section"]


class Recommendations(NamedTuple):
    """The saved recommendations, their hit rate, and the hit rate of a popularity baseline."""

    suggestions: DataFrame
    hit_rate: float | None
    baseline_hit_rate: float | None


def recommend(
    events: DataFrame,
    history_until: datetime,
    output_dir: str,
    limit: int = DEFAULT_LIMIT,
) -> Recommendations:
    """Recommend `limit` unseen repos to each login, using the events before `history_until`.

    Later events are held out to measure the hit rate: among logins that go on to interact with an
    eligible repo, the fraction that interact with a recommended one.
    """
    is_history = col("event_time") < utc(history_until)
    holdout = filter_attributed_events(events.filter(~is_history))
    with temporary_steps():
        history = materialize(links(events.filter(is_history)))
        rankings = _rank_repos_by_scope(history)
        recommendations = save(
            _build_recommendations(history, rankings, limit), output_dir
        )
        hit_rates = _compute_hit_rates(
            history, holdout, recommendations, rankings, limit
        )
    log.info("hit rate %s; baseline hit rate %s", *hit_rates)
    return Recommendations(recommendations, *hit_rates)


def _explode_scopes() -> Column:
    owner = repo_owner()
    global_scope = lit(_GLOBAL_SCOPE)
    return explode(
        when(owner.isNull(), array(global_scope)).otherwise(array(global_scope, owner))
    )


def _rank_repos_by_scope(history: DataFrame) -> DataFrame:
    """Compute each repo's `rank` and `share` by contributor count within each of its scopes."""
    contributor_counts = history.groupBy("repo_name").agg(count("*").alias("audience"))
    scoped = materialize_with_hot_keys(
        contributor_counts.withColumn("shelf", _explode_scopes()), ["shelf"]
    )
    order = [desc("audience"), "repo_name"]
    ranked = with_row_number(
        scoped.rows, "rank", keys=["shelf"], order=order, hot=scoped.hot
    )
    totals = scoped.rows.groupBy("shelf").agg(F.sum("audience").alias("shelf_audience"))
    share = (col("audience") / col("shelf_audience")).alias("share")
    rankings = salted_join(ranked, totals, ["shelf"], scoped.hot)
    return materialize(rankings.select("shelf", "rank", "repo_name", share))


def _build_recommendations(
    history: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Return the top-scoring unseen repos for each login.

    If a login has interacted with n repos in a scope, its best unseen repos rank within the top
    n + `limit`, so truncating there is exact. Rankings are joined in rank buckets: most logins need
    only the first, and the many that a bot needs are distributed across tasks before exploding.
    """
    buckets = rankings.groupBy("shelf", _rank_bucket(col("rank")).alias("section")).agg(
        sort_array(collect_list(struct("rank", "repo_name", "share"))).alias("repos")
    )
    max_rank = col("touched") + limit
    login_buckets = materialize_with_hot_keys(
        history.withColumn("shelf", _explode_scopes())
        .groupBy("actor_login", "shelf")
        .agg(count("*").alias("touched"))
        .withColumn("section", explode(sequence(lit(0), _rank_bucket(max_rank)))),
        _BUCKET_KEYS,
    )
    top_repos = F.slice("repos", 1, max_rank - col("section") * _RANKS_PER_BUCKET)
    weight = when(col("shelf") == _GLOBAL_SCOPE, _GLOBAL_SCOPE_WEIGHT).otherwise(1.0)
    candidates = (
        salted_join(
            login_buckets.rows, buckets.hint("merge"), _BUCKET_KEYS, login_buckets.hot
        )
        .select("actor_login", "shelf", "touched", inline(top_repos))
        .select(
            *_INTERACTION_KEYS, (weight * col("touched") * col("share")).alias("score")
        )
    )
    # Union in the history with null scores, so a single shuffle both deduplicates candidates and
    # filters out seen repos.
    unseen = (
        candidates.unionByName(history, allowMissingColumns=True)
        .groupBy(*_INTERACTION_KEYS)
        .agg(
            F.max("score").alias("score"),
            every(isnotnull("score")).alias("is_untouched"),
        )
        .filter("is_untouched")
    )
    recommendations = top_per_group(
        unseen, ["actor_login"], [desc("score"), "repo_name"], limit
    )
    return recommendations.select("actor_login", "place", "repo_name")


def _rank_bucket(rank: Column) -> Column:
    return floor((rank - 1) / _RANKS_PER_BUCKET)


def _compute_hit_rates(
    history: DataFrame,
    holdout: DataFrame,
    recommendations: DataFrame,
    rankings: DataFrame,
    limit: int,
) -> tuple[float | None, float | None]:
    """Compute hit rates for the recommendations and for the `limit` most popular unseen repos.

    The baseline list is never built. A repo's global rank minus its rank among the login's own
    repos is the number of more popular repos that the login has never interacted with.
    """
    sources = {
        "in_history": history,
        "touched_later": holdout,
        "suggested": recommendations,
    }
    tagged = (
        df.select(*_INTERACTION_KEYS, lit(name).alias("source"))
        for name, df in sources.items()
    )
    interactions, hot_keys = materialize_with_hot_columns(
        reduce(DataFrame.union, tagged)
        .groupBy(*_INTERACTION_KEYS)
        .agg(*(bool_or(col("source") == name).alias(name) for name in sources))
        .filter(col("in_history") | col("touched_later")),
        _INTERACTION_KEYS,
    )
    global_ranks = rankings.filter(col("shelf") == _GLOBAL_SCOPE).select(
        "repo_name", "rank"
    )
    ranked = salted_join(
        interactions, global_ranks, ["repo_name"], hot_keys["repo_name"]
    )
    is_new = ~col("in_history")
    is_popular = col("rank") - col("own") < limit
    hits_by_login = (
        with_row_number(
            ranked,
            "own",
            keys=["actor_login"],
            order=["rank"],
            hot=hot_keys["actor_login"],
        )
        .groupBy("actor_login")
        .agg(
            (bool_or("in_history") & bool_or(is_new)).alias("moved_on"),
            bool_or("suggested").cast("int").alias("model"),
            bool_or(is_new & is_popular).cast("int").alias("baseline"),
        )
    )
    return tuple(
        hits_by_login.filter("moved_on").agg(avg("model"), avg("baseline")).first()
    )

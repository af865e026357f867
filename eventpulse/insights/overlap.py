"""Audience overlap between repos and detection of lockstep starring.

Both analyses exclude oversized groups by definition: automated accounts linked to many repos, and
bursts of stars on one repo. These groups are detected without being collected in full, so the
number of generated pairs stays within a constant factor of the input size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from eventpulse.functions.clock import MINUTE, floor_time
from eventpulse.operators.events import filter_attributed_events, links, timed
from eventpulse.operators.lineage import materialize
from eventpulse.operators.ranking import top_per_group
from eventpulse.operators.skew import HotKeys, materialize_with_hot_keys, salted_join
from eventpulse.reports.categories import STAR


def related_repos(
    events: DataFrame,
    limit: int = 5,
    min_shared_actors: int = 2,
    automation_repos: int = 50,
) -> DataFrame:
    """Return each repo's top related repos, ranked by the Jaccard similarity of their actor sets.

    Logins linked to more than `automation_repos` repos are excluded. Pairs far outnumber repos, so
    they are aggregated on surrogate ids, and names are joined back only for qualifying pairs.
    """
    repos_by_actor = _collect_bounded_groups(
        links(events), ["actor_login"], "repo_name", automation_repos
    )
    repos_by_actor_id = _assign_surrogate_ids(
        repos_by_actor.select("members"), "person"
    )
    repo = explode("members").alias("repo")
    memberships = repos_by_actor_id.select(repo)
    # Prune repos with too few actors and actors with only one repo; neither can produce a pair.
    actor_counts = (
        memberships.groupBy("repo").count().filter(col("count") >= min_shared_actors)
    )
    actor_counts = _assign_surrogate_ids(actor_counts, "repo_no")
    candidate_links = repos_by_actor_id.filter(size("members") > 1).select(
        "person", repo
    )
    repo_id_groups = (
        salted_join(
            candidate_links, actor_counts, ["repo"], HotKeys.find(memberships, ["repo"])
        )
        .groupBy("person")
        .agg(sort_array(collect_list("repo_no")).alias("members"))
    )

    pairs = (
        _ordered_pairs(repo_id_groups)
        .groupBy("low", "high")
        .agg(count("*").alias("shared_actors"))
        .filter(col("shared_actors") >= min_shared_actors)
    )
    hot_repos = HotKeys.from_counts(actor_counts, ["repo_no"], "count")
    for side in ("low", "high"):
        repo_lookup = actor_counts.toDF(side, f"{side}_name", f"{side}_actors")
        pairs = salted_join(pairs, repo_lookup, [side], hot_repos)
    union_size = col("low_actors") + col("high_actors") - col("shared_actors")
    directed_pairs = [
        struct(
            col(source_col).alias("repo_name"), col(target_col).alias("related_repo")
        )
        for source_col, target_col in (
            ("low_name", "high_name"),
            ("high_name", "low_name"),
        )
    ]
    scored_pairs = pairs.select(
        inline(array(*directed_pairs)),
        "shared_actors",
        (col("shared_actors") / union_size).alias("similarity"),
    )
    order = [desc("similarity"), desc("shared_actors"), "related_repo"]
    return top_per_group(scored_pairs, ["repo_name"], order, limit)


def find_lockstep_pairs(
    events: DataFrame, min_repos: int = 3, crowd_logins: int = 100
) -> DataFrame:
    """Find login pairs that starred at least `min_repos` repos in the same minute as each other.

    (repo, minute) buckets with more than `crowd_logins` logins are excluded, because co-occurrence
    during a burst is not evidence of coordination.
    """
    bucket_key = ["repo_name", "minute"]
    stars = (
        filter_attributed_events(timed(events))
        .filter(col("event_type") == STAR)
        .select(
            "repo_name", floor_time("event_time", MINUTE).alias("minute"), "actor_login"
        )
        .distinct()
    )
    cooccurring_stars = materialize_with_hot_keys(
        _collect_bounded_groups(stars, bucket_key, "actor_login", crowd_logins)
        .filter(size("members") > 1)
        .select(*bucket_key, explode("members").alias("actor_login")),
        ["actor_login"],
    )
    # Prune logins with co-occurring stars on too few repos to qualify. This removes nearly all.
    candidate_actors = (
        cooccurring_stars.rows.groupBy("actor_login")
        .agg(count_distinct("repo_name").alias("repos"))
        .filter(col("repos") >= min_repos)
    )
    actors_by_bucket = (
        salted_join(
            cooccurring_stars.rows,
            candidate_actors,
            ["actor_login"],
            cooccurring_stars.hot,
            "semi",
        )
        .groupBy(*bucket_key)
        .agg(sort_array(collect_list("actor_login")).alias("members"))
    )
    return (
        _ordered_pairs(actors_by_bucket, *bucket_key)
        .groupBy(col("low").alias("actor_a"), col("high").alias("actor_b"))
        .agg(
            count_distinct("repo_name").alias("shared_repos"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
        .filter(col("shared_repos") >= min_repos)
    )


def _collect_bounded_groups(
    rows: DataFrame, keys: Sequence[str], member_col: str, max_size: int
) -> DataFrame:
    """Collect a sorted `members` array for each group with at most `max_size` rows.

    `max_size + 1` rows are enough to detect an oversized group, so no task emits more per group.
    """
    return (
        top_per_group(rows, keys, [member_col], max_size + 1)
        .groupBy(*keys)
        .agg(sort_array(collect_list(member_col)).alias("members"))
        .filter(size("members") <= max_size)
    )


def _assign_surrogate_ids(rows: DataFrame, name: str) -> DataFrame:
    """Prepend a unique id column and materialize the result so the ids are stable across reads."""
    return materialize(rows.select(monotonically_increasing_id().alias(name), "*"))


def _ordered_pairs(groups: DataFrame, *kept: str) -> DataFrame:
    """Return one (`low`, `high`) row for each pair in a group's sorted `members` array."""
    exploded = groups.select(
        *kept, "members", posexplode("members").alias("index", "low")
    )
    remaining_members = F.slice("members", col("index") + 2, size("members"))
    return exploded.select(*kept, "low", explode(remaining_members).alias("high"))

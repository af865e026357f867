import re
from datetime import date

from eventpulse.insights import overlap, queries, sql
from eventpulse.reports.categories import FORK, PULL_REQUEST, STAR
from tests.duck import assert_matches_sql, parametrize_queries, to_sorted_rows
from tests.rows import at, event


@parametrize_queries(
    {
        queries.repo_profiles: sql.REPO_PROFILES,
        queries.owner_activity: sql.OWNER_ACTIVITY,
        queries.repo_activity_spikes: sql.REPO_ACTIVITY_SPIKES,
        queries.repo_contributor_concentration: sql.CONTRIBUTOR_CONCENTRATION,
        queries.contributor_profiles: sql.CONTRIBUTOR_PROFILES,
        queries.active_contributors: sql.ACTIVE_CONTRIBUTORS,
        queries.contributor_retention: sql.CONTRIBUTOR_RETENTION,
        queries.star_fork_pull_funnel: sql.STAR_FORK_PULL_FUNNEL,
        queries.related_repos: sql.RELATED_REPOS,
        queries.lockstep_stars: sql.LOCKSTEP_STARS,
    }
)
def test_query_matches_reference_sql(spark, data, query, sql):
    assert_matches_sql(query(spark, data.folder), sql, data.folder)


def test_repo_minute_aggregation_shuffles_only_keys_and_count(spark, odd, capsys):
    queries.repo_profiles(spark, odd.folder).explain("formatted")
    shuffle_pattern = r"Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning\(repo_name#\d+, _group"
    assert re.findall(shuffle_pattern, capsys.readouterr().out) == ["3"]


def test_profiles_count_duplicates_and_null_types_and_pick_earliest_peak_minute(
    spark, record
):
    duplicate = event("10:05:10", None, None, "busy")
    before_1970 = at("10:00:59.5").replace(year=1969)
    events = [
        *(event(time, repo="busy") for time in ("10:00", "10:07", "10:07:59", None)),
        duplicate,
        duplicate,
        event("09:00", STAR, "unknown", ""),
        event(before_1970, STAR, None, ""),
        *(event("10:00", repo=repo) for repo in (None, "unknown") * 2),
        event(None, repo="untimed"),
    ]
    assert to_sorted_rows(
        queries.repo_profiles(spark, record(events=events).folder)
    ) == [
        (
            "",
            2,
            0,
            2,
            before_1970,
            at("09:00"),
            0,
            0,
            2,
            0,
            at("10:00").replace(year=1969),
            1,
        ),
        ("busy", 5, 1, 1, at("10:00"), at("10:07:59"), 3, 0, 0, 2, at("10:05"), 2),
    ]


def test_spike_threshold_is_inclusive(spark, record):
    # Hourly counts alternating between 6 and 0 have a mean of 3 and a standard deviation of 3.
    baseline = [at(f"{hour:02d}:00", 19) for hour in range(0, 24, 2)] * 6
    events = [
        event(time, repo=repo)
        for repo, burst_size in (("on", 15), ("below", 14))
        for time in baseline + [at("00:30")] * burst_size
    ]
    assert to_sorted_rows(
        queries.repo_activity_spikes(spark, record(events=events).folder)
    ) == [("on", at("00:00"), 15, 3.0, 4.0)]


def test_longest_streak_ties_resolve_to_earliest(spark, record):
    events = [event(at("23:59", day), repo="unknown") for day in (1, 3, 4, 6, 7)]
    assert to_sorted_rows(
        queries.contributor_profiles(spark, record(events=events).folder)
    ) == [("ann", 5, 0, None, 5, 2, date(2025, 3, 3))]


def test_each_funnel_step_requires_previous_step(spark, record):
    steps_by_actor = {
        "in order": [("10:00", STAR), ("10:01", FORK), ("10:02", PULL_REQUEST)],
        "at once": [("10:00", PULL_REQUEST), ("10:00", FORK), ("10:00", STAR)],
        "pulled too early": [("10:00", STAR), ("10:01", PULL_REQUEST), ("10:02", FORK)],
        "forked too early": [("10:00", FORK), ("10:01", STAR), ("10:02", PULL_REQUEST)],
    }
    events = [
        event(*step, actor) for actor, steps in steps_by_actor.items() for step in steps
    ]
    funnel_df = queries.star_fork_pull_funnel(spark, record(events=events).folder)
    assert to_sorted_rows(funnel_df) == [("acme/api", 4, 3, 2, 60.0)]


def test_related_repos_excludes_automated_actors(record):
    repos = {"ann": "ab", "bob": "abc", "cy": "a", "robot": "abcd"}
    events = [
        event(None, actor=actor, repo=repo) for actor in repos for repo in repos[actor]
    ]
    related_df = overlap.related_repos(record(events=events).events, automation_repos=3)
    assert to_sorted_rows(related_df) == [
        ("a", 1, "b", 2, 2 / 3),
        ("b", 1, "a", 2, 2 / 3),
    ]


def test_candidate_pairs_use_numeric_ids_and_only_eligible_repos(record, monkeypatch):
    ordered_pairs = overlap._ordered_pairs
    captured_dfs = []

    def spy_ordered_pairs(groups_df):
        captured_dfs.append(ordered_pairs(groups_df))
        return captured_dfs[-1]

    monkeypatch.setattr(overlap, "_ordered_pairs", spy_ordered_pairs)
    repos = {"ann": "abcd", "bob": "abef"}
    events = [
        event(None, actor=actor, repo=repo) for actor in repos for repo in repos[actor]
    ]
    related_df = overlap.related_repos(record(events=events).events)
    assert to_sorted_rows(related_df) == [("a", 1, "b", 2, 1.0), ("b", 1, "a", 2, 1.0)]
    [pairs_df] = captured_dfs
    assert (
        pairs_df.dtypes == [("low", "bigint"), ("high", "bigint")]
        and pairs_df.count() == 2
    )


def test_related_repos_breaks_ties_by_name_and_ignores_duplicates_and_missing_names(
    record, split_small_keys
):
    shared_repos = ["z", "", "Z", "z", None, "unknown"]
    repos = {
        "ann": shared_repos,
        "": shared_repos,
        None: shared_repos,
        "unknown": shared_repos,
        "cy": ["z"],
    }
    events = [
        event(None, actor=actor, repo=repo) for actor in repos for repo in repos[actor]
    ]
    assert to_sorted_rows(
        overlap.related_repos(record(events=events * 2).events, limit=1)
    ) == [
        ("", 1, "Z", 2, 1.0),
        ("Z", 1, "", 2, 1.0),
        ("z", 1, "", 2, 2 / 3),
    ]


def test_lockstep_detection_skips_groups_above_login_limit(record):
    stars = [
        event("10:00", STAR, actor, repo) for actor in ("ann", "bob") for repo in "abc"
    ]
    events_df = record(events=[*stars, event("10:00:59", STAR, "cy", "c")]).events
    assert overlap.find_lockstep_pairs(events_df, crowd_logins=2).isEmpty()
    assert to_sorted_rows(overlap.find_lockstep_pairs(events_df, crowd_logins=3)) == [
        ("ann", "bob", 3, at("10:00"), at("10:00"))
    ]

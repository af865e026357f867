"""Tests for model quality on held-out data and for data leakage."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from eventpulse.models import bots, queries, survival
from eventpulse.models.forecast import forecast_day
from eventpulse.models.recommendations import recommend
from eventpulse.models.segments import SHARE_COLUMNS
from eventpulse.reports.categories import CODE, STAR
from tests.duck import to_sorted_rows
from tests.rows import at, event, registered, make_bot_label


def area_under_roc(scored_df) -> float:
    rows = to_sorted_rows(scored_df)
    positive_scores = np.array([score for label, score in rows if label])
    negative_scores = np.array([score for label, score in rows if not label])
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def test_bot_model_meets_min_auc_and_saved_model_reproduces_scores(sample, tmp_path):
    data, model_dir = sample("sf0.1"), str(tmp_path)
    trained = bots.train_bot_model(
        data.events, data.actor_labels, at("00:00", 16), model_dir
    )
    auc = area_under_roc(
        trained.scored.filter("split = 'test'").select("label", "score")
    )
    assert auc >= 0.85
    assert trained.test_auc == pytest.approx(auc)
    scores = dict(to_sorted_rows(trained.scored.select("actor_login", "score")))
    assert dict(
        to_sorted_rows(bots.score_accounts(data.events, model_dir))
    ) == pytest.approx(scores)


def test_held_out_labels_do_not_affect_scores(spark, odd, tmp_path):
    scored_df = queries.bot_classifier(spark, odd.folder).select(
        "actor_login", "bot_score"
    )
    is_held_out = col("labeled_at") >= queries.BOT_LABELS_TEST_FROM
    flipped_df = odd.actor_labels.withColumn("is_bot", col("is_bot") != is_held_out)
    retrained = bots.train_bot_model(
        odd.events, flipped_df, queries.BOT_LABELS_TEST_FROM, str(tmp_path)
    )
    scores = dict(to_sorted_rows(scored_df))
    assert all(0 <= score <= 1 for score in scores.values())
    assert dict(
        to_sorted_rows(retrained.scored.select("actor_login", "score"))
    ) == pytest.approx(scores)


def test_uses_latest_non_null_label_and_prefers_true_on_ties(spark, record):
    train_time = at("23:59", 15)
    test_time = at("00:00", 16)
    labels = [
        *(
            make_bot_label("tied", is_bot, train_time)
            for is_bot in (False, True, False)
        ),
        make_bot_label("tied", None, test_time),
        make_bot_label("revised", True, train_time),
        make_bot_label("revised", False, test_time),
        make_bot_label("no events", True, train_time),
    ]
    events = [
        event("10:00", actor=actor)
        for actor in ("tied", "revised", "", "unknown", None)
    ]
    data = record(events=[*events, event(None, actor="no time")], labels=labels)
    assert to_sorted_rows(queries.bot_classifier(spark, data.folder)) == [
        ("", "unlabeled", None, 0.5),
        ("revised", "test", False, 0.5),
        ("tied", "train", True, 0.5),
    ]


def test_top_human_contributors_excludes_labeled_and_predicted_bots(spark, odd):
    humans = {
        actor
        for actor, _, label, score in to_sorted_rows(
            queries.bot_classifier(spark, odd.folder)
        )
        if label is False or (label is None and score <= bots.BOT_THRESHOLD)
    }
    events = to_sorted_rows(odd.events.select("actor_login", "event_time").dropna())
    event_counts = Counter(
        actor for actor, time in events if actor in humans and time >= at("11:30")
    )
    ranking_df = queries.top_human_contributors(spark, odd.folder).drop("bot_score")
    assert (
        [row[1:] for row in to_sorted_rows(ranking_df)]
        == event_counts.most_common(10)
        != []
    )


def test_survival_model_meets_min_auc_using_only_first_day_events(
    spark, sample, tmp_path
):
    data = sample("sf0.1")
    scored_df = queries.new_repo_survival(spark, data.folder, str(tmp_path))
    test_df = scored_df.filter("split = 'test'")
    assert area_under_roc(test_df.select("survived", "survival_score")) >= 0.7

    first_day_df = data.events.join(scored_df, "repo_name").filter(
        "event_time < first_event_at + INTERVAL 24 HOURS"
    )
    rescored_df = survival.score_new_repos(first_day_df, data.registry, str(tmp_path))
    scores = dict(to_sorted_rows(scored_df.select("repo_name", "survival_score")))
    assert dict(
        to_sorted_rows(rescored_df.select("repo_name", "score"))
    ) == pytest.approx(scores)


@pytest.mark.usefixtures("split_small_keys")
def test_survival_label_requires_event_from_24h_to_before_96h(spark, record):
    times_by_repo = {
        "just after a day": [at("00:00", 9), at("00:00", 10)],
        "just before": [at("00:00", 9), at("23:59:59", 9)],
        "too long after": [at("00:00", 10), at("00:00", 14)],
        "tested": [at("00:00", 13), at("23:59:59", 16), None],
        "too young": [at("00:00", 16)],
        **dict.fromkeys(["registered", "unknown", None], [at("00:00", 9)]),
    }
    events = [
        event(time, repo=repo)
        for repo, times in times_by_repo.items()
        for time in times * 2
    ]
    data = record(events=events, registry=[registered("registered", "10:00")])
    scored_df = queries.new_repo_survival(spark, data.folder)
    assert to_sorted_rows(scored_df.select("repo_name", "split", "survived")) == [
        ("just after a day", "train", True),
        ("just before", "train", False),
        ("tested", "test", True),
        ("too long after", "gap", False),
    ]


def test_forecast_beats_flat_baseline_without_leakage(sample):
    data, day = sample("sf0.1"), queries.FORECAST_DAY
    forecast = forecast_day(data.events, data.categories, day)
    rows = to_sorted_rows(forecast.hours)
    assert forecast.error == pytest.approx(sum(abs(row[2] - row[3]) for row in rows))
    assert forecast.error <= 0.6 * forecast.flat_error
    history_only = forecast_day(
        data.events.filter(col("event_time") < day), data.categories, day
    )
    assert [row[3] for row in to_sorted_rows(history_only.hours)] == pytest.approx(
        [row[3] for row in rows]
    )


def test_forecast_covers_every_hour_for_categories_with_history(record):
    events = [event(at("08:00", 18))] * 312 + [
        event(at("09:59", 19)),
        event(None),
        event("10:00"),
    ]
    data = record(events=[*events, event(at("09:00", 19), STAR)])
    forecast = forecast_day(data.events, data.categories, queries.FORECAST_DAY)
    assert [row[:3] for row in to_sorted_rows(forecast.hours)] == [
        (at(f"{hour:02d}:00", 19), CODE, int(hour == 9)) for hour in range(24)
    ]
    assert forecast.flat_error == 23


def test_segments_have_low_inertia_and_centroids_are_saved(spark, sample, tmp_path):
    segments_df = queries.repo_segments(spark, sample("sf0.01").folder, str(tmp_path))
    rows = np.array(to_sorted_rows(segments_df.select("segment", *SHARE_COLUMNS)))
    segments = rows[:, 0].astype(int)
    points = rows[:, 1:]
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    centroids_df = spark.read.parquet(str(tmp_path))
    saved_rows = np.array(
        to_sorted_rows(centroids_df.select("segment", "repos", *SHARE_COLUMNS))
    )
    assert np.allclose(
        saved_rows[:, 1:], np.column_stack([np.bincount(segments), centroids])
    )


def test_identical_points_share_segment_on_small_input(spark, record):
    types_by_repo = {
        "a": [STAR],
        "b": [STAR, STAR],
        "c": ["PushEvent", None],
        "unknown": [STAR],
    }
    events = [
        event("10:00", event_type, repo=repo)
        for repo in types_by_repo
        for event_type in types_by_repo[repo]
    ]
    a, b, c = to_sorted_rows(queries.repo_segments(spark, record(events=events).folder))
    assert a[1:] == b[1:]
    assert c[:5] == ("c", 0.5, 0, 0, 0.5) and c[5] != a[5]


def test_single_repo_forms_one_segment(spark, record):
    segments_df = queries.repo_segments(spark, record(events=[event("10:00")]).folder)
    assert to_sorted_rows(segments_df) == [("acme/api", 1, 0, 0, 0, 0)]


def check_hit_rates(data, output_dir) -> tuple[float, float]:
    """Validate recommendations and hit rates against a pure-Python reference.

    Return the reported model and popularity baseline hit rates.
    """
    train_repos = defaultdict(set)
    test_repos = defaultdict(set)
    events_df = data.events.select("actor_login", "repo_name", "event_time")
    for actor, repo, time in to_sorted_rows(events_df):
        if {actor, repo, time}.isdisjoint({None, "unknown"}):
            (train_repos if time < at("00:00", 17) else test_repos)[actor].add(repo)
    actor_counts = Counter(repo for repos in train_repos.values() for repo in repos)
    popular_repos = sorted(actor_counts, key=lambda repo: (-actor_counts[repo], repo))

    result = recommend(data.events, queries.RECOMMEND_AT, str(output_dir))
    recommended = defaultdict(set)
    for actor, rank, repo in to_sorted_rows(result.suggestions):
        recommended[actor].add(repo)
        assert rank == len(recommended[actor])
        assert repo in actor_counts and repo not in train_repos[actor]

    hits = []
    for actor, seen_repos in train_repos.items():
        assert len(recommended[actor]) == min(10, len(popular_repos) - len(seen_repos))
        if new_repos := {
            repo for repo in test_repos[actor] - seen_repos if repo in actor_counts
        }:
            baseline = set(
                islice((repo for repo in popular_repos if repo not in seen_repos), 10)
            )
            hits.append(
                (bool(new_repos & recommended[actor]), bool(new_repos & baseline))
            )
    assert result[1:] == pytest.approx(tuple(np.mean(hits, axis=0)))
    return result[1:]


def test_recommendations_beat_popularity_baseline(sample, tmp_path):
    hit_rate, baseline_hit_rate = check_hit_rates(sample("sf0.1"), tmp_path)
    assert hit_rate >= 1.2 * baseline_hit_rate


@pytest.mark.usefixtures("split_small_keys")
def test_recommends_all_unseen_repos_when_few_remain(odd, tmp_path):
    check_hit_rates(odd, tmp_path)

"""Test small inputs against hand-calculated results, independently of the reference SQL."""

from datetime import date

import pytest

from eventpulse.catalog import discover_queries
from eventpulse.reports.categories import CODE, DISCUSSION, OTHER, PUSH, SOCIAL, STAR
from eventpulse.stats.windows import ACTOR, EVENT_TYPE, REPO
from tests.duck import to_sorted_rows
from tests.rows import (
    at,
    event,
    message,
    make_poll,
    make_poll_from_ids,
    make_raw_message,
    registered,
    make_stat_write,
)


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


@pytest.fixture(scope="module")
def result(spark):
    return lambda query_name, data: to_sorted_rows(
        discover_queries()[query_name](spark, data.folder)
    )


@pytest.fixture(scope="module")
def two_days(record):
    """Return a dataset with two days of activity.

    March 19 has two pushes by ann and a star by bob. March 20 has two pushes by bob and one
    with a null actor.
    """
    return record(
        events=[
            event(at("11:40", 19)),
            event(at("11:40:30", 19)),
            event(at("11:50", 19), STAR, "bob"),
            event("10:00", actor="bob"),
            event("11:56", actor="bob", repo="acme/web"),
            event("11:57", actor=None),
            event(None, repo="no/time"),
        ],
        registry=[
            registered("acme/api", at("08:00", 1)),
            registered("idle", at("09:00", 1)),
        ],
    )


def test_daily_distinct_repo_count_is_not_sum_of_hourly_counts(result, two_days):
    assert result("hourly_daily_rollups", two_days) == [
        ("day", at("00:00", 19), PUSH, 2, 1, 1),
        ("day", at("00:00", 19), STAR, 1, 1, 1),
        ("day", at("00:00"), PUSH, 3, 2, 1),
        ("hour", at("11:00", 19), PUSH, 2, 1, 1),
        ("hour", at("11:00", 19), STAR, 1, 1, 1),
        ("hour", at("10:00"), PUSH, 1, 1, 1),
        ("hour", at("11:00"), PUSH, 2, 2, 1),
    ]


def test_only_longest_lookback_includes_two_hour_old_event(result, two_days):
    rows = result("lookback_sweep", two_days)
    assert [row for row in rows if row[0] >= 115 and row[1] == ACTOR] == [
        (115, ACTOR, 1, None, 1),
        (115, ACTOR, 2, "bob", 1),
        (120, ACTOR, 1, "bob", 2),
        (120, ACTOR, 2, None, 1),
    ]
    assert len(rows) == 24 * (1 + 2 + 2)


def test_trending_history_compares_consecutive_15_minute_windows(result, two_days):
    assert result("trending_history", two_days) == [
        (at("11:45", 19), 1, "acme/api", 2, 0, "new"),
        (at("12:00", 19), 1, "acme/api", 1, 2, "-50.0%"),
        (at("10:15"), 1, "acme/api", 1, 0, "new"),
        (at("12:00"), 1, "acme/api", 1, 0, "new"),
        (at("12:00"), 2, "acme/web", 1, 0, "new"),
    ]


def test_rank_changes_are_relative_to_previous_day(result, two_days):
    assert result("contributor_rank_moves", two_days) == [
        (day(19), 1, "ann", 2, None, 0),
        (day(19), 2, "bob", 1, None, 0),
        (day(20), 1, "bob", 2, 2, 1),
        (day(20), 2, None, 1, None, 0),
    ]


def test_top_repos_report_share_of_category_events(result, two_days):
    assert result("top_repos_per_category", two_days) == [
        (day(19), CODE, 1, "acme/api", 2, 1.0),
        (day(19), SOCIAL, 1, "acme/api", 1, 1.0),
        (day(20), CODE, 1, "acme/api", 2, 2 / 3),
        (day(20), CODE, 2, "acme/web", 1, 1 / 3),
    ]


def test_hourly_category_share_includes_categories_without_events(result, two_days):
    rows = result("category_share_by_hour", two_days)
    hour = at("11:00", 19)
    assert len(rows) == 3 * 4
    assert rows[:4] == [
        (hour, CODE, 2, 2 / 3),
        (hour, DISCUSSION, 0, 0.0),
        (hour, OTHER, 0, 0.0),
        (hour, SOCIAL, 1, 1 / 3),
    ]


def test_registry_growth_adds_unregistered_repos_with_timestamped_events(
    result, two_days
):
    assert result("registry_growth", two_days) == [(day(1), 2, 2), (day(20), 1, 3)]


def test_repo_profiles(result, two_days):
    api_first_event_time = at("11:40", 19)
    web_event_time = at("11:56")
    assert result("repo_profiles", two_days) == [
        (
            "acme/api",
            5,
            2,
            2,
            api_first_event_time,
            at("11:57"),
            4,
            0,
            1,
            0,
            api_first_event_time,
            2,
        ),
        (
            "acme/web",
            1,
            1,
            1,
            web_event_time,
            web_event_time,
            1,
            0,
            0,
            0,
            web_event_time,
            1,
        ),
    ]


def test_owner_activity_aggregates_across_repos(result, two_days):
    assert result("owner_activity", two_days) == [("acme", 6, 2, 2, "acme/api", 5 / 6)]


def test_concentration_counts_only_code_events_with_known_actors(result, two_days):
    assert result("repo_contributor_concentration", two_days) == [
        ("acme/api", 3, 2, "ann", 2 / 3, 1),
        ("acme/web", 1, 1, "bob", 1.0, 1),
    ]


def test_returning_contributor_is_active_but_not_new(result, two_days):
    assert result("active_contributors", two_days) == [
        (day(19), 2, 2, 2),
        (day(20), 1, 2, 0),
    ]
    assert result("contributor_retention", two_days) == [
        (day(19), 0, 2, 2, 1.0),
        (day(19), 1, 2, 1, 0.5),
    ]


def test_influence_rank_for_repo_with_two_contributors(result, record):
    # Each iteration updates the repo's score r to 0.05 + 0.85 * (1 - r), converging to 18 / 37.
    repo_score = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**10
    data = record(events=[event(None), event(None), event(None, actor="bob")])
    assert result("repo_influence_rank", data) == [
        ("actor", "ann", 1, pytest.approx((1 - repo_score) / 2)),
        ("actor", "bob", 1, pytest.approx((1 - repo_score) / 2)),
        ("repo", "acme/api", 2, pytest.approx(repo_score)),
    ]


def test_write_counters_distinguish_inserted_updated_and_unchanged_rows(result, record):
    batches = [{"known": 1, None: 1}, {"known": 1, None: 2, "fresh": 1}]
    writes = [
        make_stat_write(REPO, "10:00", repo_name, event_count, batch_id=batch_id)
        for batch_id, counts in enumerate(batches)
        for repo_name, event_count in counts.items()
    ]
    data = record(writes=writes, registry=[registered("known", "09:00")])
    assert result("upsert_write_counters", data) == [
        (1, 0, REPO, 2, 0, 0, 2, 1),
        (1, 1, REPO, 1, 1, 1, 2, 1),
    ]


def test_totals_check_passes_only_when_all_three_tables_match(result, record):
    writes = [
        make_stat_write(kind, "10:00", "a", 2) for kind in (EVENT_TYPE, REPO, ACTOR)
    ]
    writes += [
        make_stat_write(REPO, "10:01", "a", event_count) for event_count in (7, 3)
    ]
    assert result("stats_totals_check", record(writes=writes)) == [
        (at("10:00"), 2, 2, 2, True),
        (at("10:01"), 0, 3, 0, False),
    ]


def test_poll_health_measures_gap_between_successful_polls_across_hours(result, record):
    # The truncated response body is synthetic test data.
    polls = [
        make_poll([], time="09:59:30"),
        make_poll("[{", time="10:00", rate_remaining=7),
        *(make_poll(None, status=status, time="10:01") for status in (304, 503, None)),
        make_poll([], time="10:02:00.5", rate_remaining=9),
    ]
    assert result("poll_health", record(polls=polls)) == [
        (1, at("09:00"), 1, 1, 0, 0, 0, 0, None, None),
        (1, at("10:00"), 5, 1, 1, 1, 1, 1, 7, 150.5),
    ]


def test_delivery_audit_matches_by_event_id_regardless_of_publisher(result, record):
    polls = [
        make_poll_from_ids(3, 2, 2, 1),
        make_poll_from_ids(3, poller=2),
        make_poll(None, poller=3, status=503),
    ]
    data = record(
        polls=polls, messages=[message("10:00", id=3), message("10:00", id="1")]
    )
    assert result("poll_delivery_audit", data) == [
        (1, 3, 2, 1, 2),
        (2, 1, 1, 0, 0),
        (3, 0, 0, 0, 0),
    ]


def test_partition_load_includes_malformed_messages(result, record):
    # The malformed messages are synthetic test data.
    input_rows = [
        (0, b"k", b"12345"),
        (0, b"k", None),
        (0, None, b"1"),
        (1, b"j", b"12"),
    ]
    messages = [
        make_raw_message(value, key) | {"partition_no": partition}
        for partition, key, value in input_rows
    ]
    assert result("queue_partition_load", record(messages=messages)) == [
        (at("10:00"), 0, 3, 6, 0.75, 2, 2),
        (at("10:00"), 1, 1, 2, 0.25, 1, 1),
    ]


def test_field_usage_shows_undeclared_and_null_fields(result, record):
    # The malformed message is synthetic test data.
    payloads = {
        "10:00": b'{"id": "1", "org": {"id": 2}}',
        "10:05": b'{"id": null}',
        "10:09": b"{",
    }
    data = record(
        messages=[
            make_raw_message(payload, enqueued=time)
            for time, payload in payloads.items()
        ]
    )
    assert result("message_field_usage", data) == [
        ("id", True, 2, 1, at("10:00"), at("10:05")),
        ("org", False, 1, 0, at("10:00"), at("10:00")),
    ]


def test_most_frequent_spelling_is_canonical(result, record):
    repo_names = ["Acme/API", "Acme/API", "acme/api ", "acme/api", "acme/web"]
    data = record(events=[event("10:00", repo=name) for name in repo_names])
    assert result("name_spelling_variants", data) == [
        (REPO, "acme/api", 3, "Acme/API", 4, 2)
    ]

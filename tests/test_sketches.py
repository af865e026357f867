import math
from datetime import date
from statistics import mean

import pytest
from pyspark.sql.functions import explode, lit, sequence

from eventpulse.sketches import distinct, queries, sql
from tests.duck import to_sorted_rows, fetch_sql_rows
from tests.rows import at, event


@pytest.fixture(params=["sample", "odd"])
def data(request, sample, odd):
    """Return the largest sample dataset or the edge-case dataset.

    The largest sample is needed because sketches are exact until they reach capacity.
    """
    return sample("sf0.1") if request.param == "sample" else odd


def pair_estimates_with_exact(estimates_df, exact_sql, data) -> list[tuple[int, int]]:
    """Return (estimate, exact) pairs from the last column, asserting all other columns match."""
    estimated_rows = to_sorted_rows(estimates_df)
    exact_rows = fetch_sql_rows(exact_sql, data.folder)
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    return [(left[-1], right[-1]) for left, right in zip(estimated_rows, exact_rows)]


def test_distinct_repo_estimates_are_within_tolerance(spark, data):
    estimates_df = queries.approx_distinct_repos_rollup(spark, data.folder)
    pairs = pair_estimates_with_exact(estimates_df, sql.EXACT_REPOS_PER_PERIOD, data)
    assert all(
        abs(estimate - exact) <= max(4, exact / 4) if exact else estimate == 0
        for estimate, exact in pairs
    )
    assert (
        mean(abs(estimate - exact) / exact for estimate, exact in pairs if exact)
        <= 0.06
    )


def test_weekly_audience_estimates_are_within_tolerance(spark, data):
    estimates_df = queries.approx_repo_audience(spark, data.folder)
    pairs = pair_estimates_with_exact(estimates_df, sql.EXACT_WEEKLY_AUDIENCE, data)
    assert all(
        estimate >= 1 and abs(estimate - exact) <= max(2, 0.15 * exact)
        for estimate, exact in pairs
    )


def test_audience_updates_incrementally_from_stored_sketches(spark, record, tmp_path):
    table = distinct.audience_sketch_table(spark, str(tmp_path))
    history = [
        event(at("10:00", 13), actor="too early"),
        event(at("10:00", 14), actor=""),
    ]
    distinct.write_audience_sketches(table, record(events=history).events)
    distinct.write_audience_sketches(table, record(events=[event("10:00")] * 2).events)
    audience_df = distinct.estimate_trailing_audience(table, since=at("00:00"))
    assert to_sorted_rows(audience_df) == [("acme/api", date(2025, 3, 20), 2)]


def test_late_events_merge_into_stored_sketches_idempotently(spark, record, tmp_path):
    yesterday = at("10:00", 19)
    on_time_events = [event(yesterday), event(yesterday, repo="other/repo")]
    late_events = [event(yesterday, actor="late", received_at=at("09:00"))]
    for batch in (on_time_events, late_events, late_events):
        data_dir = record(events=batch).folder
        rollup_df = queries.approx_distinct_repos_rollup(
            spark, data_dir, f"{tmp_path}/minutes"
        )
        audience_df = queries.approx_repo_audience(spark, data_dir, f"{tmp_path}/days")
    assert (
        to_sorted_rows(rollup_df.select("event_count", "distinct_repos"))
        == [(3, 2)] * 3
    )
    assert to_sorted_rows(audience_df.drop("event_date")) == [
        ("acme/api", 2),
        ("other/repo", 1),
    ]


def test_repo_is_counted_once_across_minute_sketches(spark, record, tmp_path):
    repo_by_time = {
        "09:58": "early",
        "09:59": "a",
        "10:00": "a",
        "10:00:59": "b",
        "10:01": "late",
    }
    table = distinct.minute_sketch_table(spark, str(tmp_path))
    events = [event(time, repo=repo) for time, repo in repo_by_time.items()]
    distinct.write_minute_sketches(table, record(events=events).events)
    estimates_df = distinct.estimate_repos_between(table, at("09:59"), at("10:01"))
    assert to_sorted_rows(estimates_df) == [("PushEvent", 3, 2)]


def test_sketch_size_is_bounded_at_high_cardinality(spark, record, tmp_path):
    repo_name_col = explode(sequence(lit(1), lit(50_000)).cast("array<string>"))
    events_df = record(events=[event("10:00")]).events.withColumn(
        "repo_name", repo_name_col
    )
    table = distinct.minute_sketch_table(spark, str(tmp_path))
    distinct.write_minute_sketches(table, events_df)
    [(sketch,)] = to_sorted_rows(table.read().select("repos"))
    assert len(sketch) < 2_200


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data):
    heavy_hitters_df = queries.approx_heavy_hitters(spark, data.folder)
    estimates = {row[:2]: row[2:] for row in to_sorted_rows(heavy_hitters_df)}
    exact = {
        row[:2]: row[2:] for row in fetch_sql_rows(sql.EXACT_NAME_COUNTS, data.folder)
    }
    assert all(
        key in estimates
        for key, (event_count, total) in exact.items()
        if event_count >= 0.002 * total
    )
    for key, (estimate, reported_total) in estimates.items():
        event_count, total = exact[key]
        assert reported_total == total
        assert abs(estimate - event_count) <= 0.001 * total <= event_count


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data):
    hourly_rows = to_sorted_rows(
        queries.approx_arrival_lag_quantiles(spark, data.folder)
    )
    sorted_lags = dict(fetch_sql_rows(sql.SORTED_LAGS_PER_HOUR, data.folder))
    assert [row[0] for row in hourly_rows] == list(sorted_lags)
    for hour, event_count, *quantiles, max_lag in hourly_rows:
        lags = sorted_lags[hour]
        assert (event_count, max_lag) == (len(lags), lags[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * event_count), 1)
            max_rank = min(
                math.ceil((probability + 0.005) * event_count + 1), event_count
            )
            assert lags[min_rank - 1] <= value <= lags[max_rank - 1]

"""Test streaming jobs against complete recorded datasets."""

from statistics import mean

from eventpulse.streaming import queries, sql
from tests.duck import (
    assert_matches_sql,
    parametrize_queries,
    to_sorted_rows,
    fetch_sql_rows,
)


@parametrize_queries(
    {
        queries.stream_ingest_polls: sql.PUBLISHED_EVENTS,
        queries.stream_stats_job: sql.QUEUE_STATS,
        queries.stream_write_ledger: sql.WRITE_LEDGER,
        queries.stream_repo_stats_and_registry: sql.REPO_STATS_WITH_FIRST_SEEN,
        queries.stream_actor_stats_resume: sql.RESUMED_ACTOR_STATS,
        queries.stream_restart_lost_checkpoint: sql.RESTARTED_TYPE_STATS,
        queries.stream_sliding_repo_totals: sql.SLIDING_REPO_TOTALS,
        queries.stream_category_stats: sql.CATEGORY_STATS,
        queries.stream_trending_repos: sql.LIVE_TRENDING,
        queries.stream_contributor_sessions: sql.CONTRIBUTOR_SESSIONS,
        queries.stream_fork_to_pull_request: sql.FORKS_WITH_PULL_REQUEST,
        queries.stream_actor_rate_alerts: sql.ACTOR_RATE_ALERTS,
    }
)
def test_query_matches_reference_sql(spark, data, query, sql):
    assert_matches_sql(query(spark, data.folder), sql, data.folder)


def test_event_type_stats_have_exact_event_counts_and_repo_estimates_within_tolerance(
    spark, data
):
    actual_rows = to_sorted_rows(queries.stream_event_type_stats(spark, data.folder))
    expected_rows = fetch_sql_rows(sql.EXACT_TYPE_STATS, data.folder)
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
    errors = [
        (abs(actual[-1] - expected[-1]), expected[-1])
        for actual, expected in zip(actual_rows, expected_rows)
    ]
    assert all(
        error <= max(4, repo_count / 4) if repo_count else error == 0
        for error, repo_count in errors
    )
    assert (
        mean(error / repo_count for error, repo_count in errors if repo_count) <= 0.06
    )


def test_events_are_counted_only_while_window_is_open(spark, data):
    counts_df = queries.stream_late_cutoff(spark, data.folder)
    assert_matches_sql(counts_df, sql.REPO_COUNTS_WITHOUT_LATE_EVENTS, data.folder)


def test_deduplication_emits_one_source_row_per_event_id(spark, data):
    deduplicated_rows = to_sorted_rows(queries.stream_dedupe_events(spark, data.folder))
    source_rows = set(fetch_sql_rows(sql.IDENTIFIED_EVENTS, data.folder))
    assert [row[0] for row in deduplicated_rows] == sorted(
        {row[0] for row in source_rows}
    )
    assert source_rows.issuperset(deduplicated_rows)


def test_rerunning_completed_replay_is_idempotent(spark, odd, tmp_path):
    first_run_rows = to_sorted_rows(
        queries.stream_trending_repos(spark, odd.folder, str(tmp_path))
    )
    assert (
        to_sorted_rows(queries.stream_trending_repos(spark, odd.folder, str(tmp_path)))
        == first_run_rows
    )

"""DuckDB views of the recorded tables with plain UTC timestamps, shared by the `sql` modules.

Each package's `sql` module states its queries a second time, as simply as SQL allows and with no
regard for scale. The tests compare the two.
"""

EVENT_VIEWS = """
events_utc AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(received_at)) AS received_at)
    FROM activity_events),
timed AS (
    SELECT events_utc.*, coalesce(category, 'Other') AS category,
        date_trunc('minute', event_time) AS minute_start,
        date_trunc('hour', event_time) AS hour_start,
        event_time::DATE AS event_date
    FROM events_utc LEFT JOIN event_categories USING (event_type)
    WHERE event_time IS NOT NULL),
attributed AS (FROM timed WHERE actor_login <> 'unknown' AND repo_name <> 'unknown'),
links AS (
    SELECT DISTINCT actor_login, repo_name FROM activity_events
    WHERE actor_login <> 'unknown' AND repo_name <> 'unknown')
"""

REGISTRY_VIEW = """
registry AS (
    SELECT repo_name, make_timestamp(epoch_us(first_seen_at)) AS first_seen_at FROM repo_registry)
"""

WRITE_VIEWS = """
writes AS (
    SELECT * REPLACE (
            make_timestamp(epoch_us(window_start)) AS window_start,
            make_timestamp(epoch_us(window_end)) AS window_end),
        row_number() OVER (ORDER BY written_at, batch_id, write_id) AS write_no
    FROM stat_writes),
stored AS (
    FROM writes
    QUALIFY write_no = max(write_no) OVER (PARTITION BY stat_kind, window_start, stat_key))
"""


def explode_by_kind_sql(events: str) -> str:
    """A subquery that repeats each row of `events` with its `stat_kind` and `stat_key`."""
    return f"""(
    SELECT 'event_type' AS stat_kind, event_type AS stat_key, * FROM {events}
    UNION ALL SELECT 'repo', repo_name, * FROM {events}
    UNION ALL SELECT 'actor', actor_login, * FROM {events})"""

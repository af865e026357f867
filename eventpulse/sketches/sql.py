"""DuckDB reference queries that compute exact values for testing the sketch estimates."""

from eventpulse.sources.sql import EVENT_VIEWS, explode_by_kind_sql

EXACT_REPOS_PER_PERIOD = f"""
WITH {EVENT_VIEWS}
SELECT grain,
    CASE grain WHEN 'hour' THEN hour_start WHEN 'day' THEN event_date END AS period_start,
    event_type, count(*) AS event_count, count(DISTINCT repo_name) AS distinct_repos
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM timed) GROUP BY ALL
"""

EXACT_WEEKLY_AUDIENCE = f"""
WITH {EVENT_VIEWS}
SELECT repo_name, event_date,
    (SELECT count(DISTINCT actor_login) FROM attributed earlier
        WHERE earlier.repo_name = active.repo_name
            AND earlier.event_date BETWEEN active.event_date - 6 AND active.event_date
    ) AS weekly_actors
FROM (SELECT DISTINCT repo_name, event_date FROM attributed) active
"""

EXACT_NAME_COUNTS = f"""
SELECT stat_kind, stat_key, count(*) AS events,
    sum(count(*)) OVER (PARTITION BY stat_kind)::BIGINT AS kind_events
FROM {explode_by_kind_sql("activity_events")}
WHERE stat_kind <> 'event_type' AND stat_key IS NOT NULL GROUP BY stat_kind, stat_key
"""

SORTED_LAGS_PER_HOUR = f"""
WITH {EVENT_VIEWS}
SELECT date_trunc('hour', received_at) AS hour_start,
    list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1e6)) AS lags
FROM timed GROUP BY 1
"""

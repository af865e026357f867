"""DuckDB SQL reference implementations of the stats queries, used by the tests."""

from eventpulse.ingest.sql import MESSAGE_VIEWS
from eventpulse.sources.sql import (
    EVENT_VIEWS,
    REGISTRY_VIEW,
    WRITE_VIEWS,
    explode_by_kind_sql,
)

_WINDOW_COLUMNS = (
    "minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end"
)

STATS_BY_EVENT_TYPE = f"""
WITH {EVENT_VIEWS}
SELECT {_WINDOW_COLUMNS}, event_type, count(*) AS event_count,
    count(DISTINCT repo_name) AS distinct_repo_count
FROM timed GROUP BY ALL
"""

STATS_BY_REPO = f"""
WITH {EVENT_VIEWS} SELECT {_WINDOW_COLUMNS}, repo_name, count(*) AS event_count FROM timed GROUP BY ALL
"""

STATS_BY_ACTOR = f"""
WITH {EVENT_VIEWS} SELECT {_WINDOW_COLUMNS}, actor_login, count(*) AS event_count FROM timed GROUP BY ALL
"""

MINUTE_STATS = f"""
WITH {EVENT_VIEWS}
SELECT stat_kind, {_WINDOW_COLUMNS}, stat_key, count(*) AS event_count,
    CASE WHEN stat_kind = 'event_type' THEN count(DISTINCT repo_name) END AS distinct_repo_count
FROM {explode_by_kind_sql("timed")} GROUP BY stat_kind, minute_start, stat_key
"""

LATEST_STATS = f"""
WITH {WRITE_VIEWS}
SELECT stat_kind, window_start, stat_key, window_end, event_count, distinct_repo_count FROM stored
"""

WRITE_COUNTERS = f"""
WITH {WRITE_VIEWS}, {REGISTRY_VIEW},
applied AS (
    SELECT *, row_number() OVER same_key = 1 AS is_first,
        window_end IS DISTINCT FROM lag(window_end) OVER same_key
            OR event_count IS DISTINCT FROM lag(event_count) OVER same_key
            OR distinct_repo_count IS DISTINCT FROM lag(distinct_repo_count) OVER same_key
            AS differs,
        stat_kind = 'repo'
            AND write_no = min(write_no) OVER (PARTITION BY stat_kind, stat_key)
            AND NOT EXISTS (FROM registry WHERE repo_name IS NOT DISTINCT FROM stat_key) AS is_new
    FROM writes
    WINDOW same_key AS (PARTITION BY stat_kind, window_start, stat_key ORDER BY write_no))
SELECT run_id, batch_id, stat_kind,
    count(*) FILTER (is_first) AS inserted,
    count(*) FILTER (NOT is_first AND differs) AS changed,
    count(*) FILTER (NOT is_first AND NOT differs) AS unchanged,
    inserted + changed AS rows_written,
    count(*) FILTER (is_new) AS new_repos
FROM applied GROUP BY run_id, batch_id, stat_kind
"""

FIRST_SEEN_REGISTRY = f"""
WITH {EVENT_VIEWS}, {REGISTRY_VIEW}
SELECT repo_name, min(first_seen_at) AS first_seen_at, false AS is_new FROM registry GROUP BY 1
UNION ALL
SELECT repo_name, min(received_at), true FROM timed
WHERE NOT EXISTS (FROM registry WHERE registry.repo_name IS NOT DISTINCT FROM timed.repo_name)
GROUP BY 1
"""

MERGED_RECOUNT = f"""
WITH {WRITE_VIEWS}, {MESSAGE_VIEWS},
recount AS (
    SELECT stat_kind, window_start, stat_key, count(*) AS event_count
    FROM {explode_by_kind_sql("queued")} GROUP BY ALL)
SELECT coalesce(s.stat_kind, r.stat_kind) AS stat_kind,
    coalesce(s.window_start, r.window_start) AS window_start,
    coalesce(s.stat_key, r.stat_key) AS stat_key,
    s.event_count AS old_count, coalesce(r.event_count, s.event_count) AS event_count,
    CASE WHEN s.event_count IS NULL THEN 'inserted' WHEN r.event_count IS NULL THEN 'kept'
        WHEN s.event_count <> r.event_count THEN 'changed' ELSE 'unchanged' END AS outcome
FROM stored s FULL JOIN recount r ON s.stat_kind = r.stat_kind
    AND s.window_start = r.window_start AND s.stat_key IS NOT DISTINCT FROM r.stat_key
"""

DOWNSAMPLED_STATS = f"""
WITH {WRITE_VIEWS}
SELECT stat_kind, window_start, stat_key, 'minute' AS grain, event_count
FROM stored WHERE window_start >= '2025-03-20 10:00'
UNION ALL
SELECT stat_kind, date_trunc('hour', window_start), stat_key, 'hour', sum(event_count)::BIGINT
FROM stored WHERE window_start < '2025-03-20 10:00' GROUP BY ALL
"""

HOURLY_DAILY_ROLLUPS = f"""
WITH {EVENT_VIEWS}
SELECT grain, date_trunc(grain, event_time) AS period_start, event_type, count(*) AS event_count,
    count(DISTINCT repo_name) AS distinct_repos, count(DISTINCT actor_login) AS distinct_actors
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM timed) GROUP BY ALL
"""

STORED_DAYS_BY_RUN = f"""
WITH {EVENT_VIEWS},
by_run AS (
    SELECT *, unnest([1, 2, 3, 4]) AS run_no,
        1 + (received_at >= '2025-03-19')::INT + (received_at >= '2025-03-20')::INT AS first_run
    FROM {explode_by_kind_sql("timed")}),
stored AS (
    SELECT run_no, stat_kind, event_date, count(*) AS events,
        count(*) FILTER (first_run = run_no) AS added,
        CASE WHEN stat_kind = 'event_type' THEN count(DISTINCT repo_name) END AS repos
    FROM by_run WHERE first_run <= run_no
    GROUP BY run_no, stat_kind, event_date, minute_start, stat_key)
SELECT run_no, stat_kind, event_date, count(*) AS stored_rows, sum(events)::BIGINT AS stored_events,
    sum(added)::BIGINT AS added_events, sum(repos)::BIGINT AS repo_minutes
FROM stored GROUP BY ALL
"""

LEADER_HISTORIES = f"""
WITH {WRITE_VIEWS},
leaders AS (
    SELECT stat_kind AS kind, stat_key AS leader FROM stored
    WHERE stat_kind IN ('repo', 'actor') AND window_start >= '2025-03-20 11:30'
    GROUP BY stat_kind, stat_key
    QUALIFY 10 >= row_number() OVER (
        PARTITION BY stat_kind ORDER BY sum(event_count) DESC, stat_key NULLS FIRST))
SELECT stat_kind, stat_key, window_start, window_end, event_count
FROM stored JOIN leaders ON stat_kind = kind AND stat_key IS NOT DISTINCT FROM leader
"""

REGISTRY_ANSWERS = f"""
WITH {WRITE_VIEWS}, {REGISTRY_VIEW},
first_sights AS (SELECT repo_name, min(first_seen_at) AS first_seen_at FROM registry GROUP BY 1),
asked AS (
    SELECT DISTINCT stat_key FROM writes
    WHERE stat_kind = 'repo' AND window_start >= '2025-03-20 11:30')
SELECT 'by_name' AS lookup, stat_key AS repo_name, first_seen_at
FROM asked LEFT JOIN first_sights ON repo_name IS NOT DISTINCT FROM stat_key
UNION ALL
SELECT 'by_first_sight', * FROM first_sights WHERE first_seen_at >= '2025-03-20 10:00'
"""

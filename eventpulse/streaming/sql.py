"""DuckDB reference queries used in tests to verify each streaming job's final output."""

from eventpulse.ingest.sql import MESSAGE_VIEWS, PAGE_VIEWS
from eventpulse.reports.sql import TREND_ORDER
from eventpulse.sources.sql import REGISTRY_VIEW, explode_by_kind_sql

PUBLISHED_EVENTS = f"""
WITH {PAGE_VIEWS}
SELECT poller_id, poll_seq, page_pos, event_id, event_type, actor_login, repo_name, created_at
FROM published
"""

QUEUE_STATS = f"""
WITH {MESSAGE_VIEWS}
SELECT stat_kind, window_start, window_end, stat_key, count(*) AS event_count
FROM {explode_by_kind_sql("queued")} GROUP BY ALL
"""

EXACT_TYPE_STATS = f"""
WITH {MESSAGE_VIEWS}
SELECT window_start, window_end, event_type, count(*) AS event_count,
    count(DISTINCT repo_name) AS distinct_repo_count
FROM queued GROUP BY ALL
"""

REPO_STATS_WITH_FIRST_SEEN = f"""
WITH {MESSAGE_VIEWS}, {REGISTRY_VIEW}
SELECT window_start, window_end, repo_name, count(*) AS event_count,
    coalesce(
        (SELECT min(first_seen_at) FROM registry
            WHERE registry.repo_name IS NOT DISTINCT FROM queued.repo_name),
        TIMESTAMP '2025-03-20 12:05:30') AS first_seen_at
FROM queued GROUP BY window_start, window_end, repo_name
"""

RESUMED_ACTOR_STATS = f"""
WITH {MESSAGE_VIEWS},
stop AS (
    SELECT max(event_time) - INTERVAL 2 MINUTE AS watermark FROM queued
    WHERE enqueued_at < '2025-03-20 10:30')
SELECT window_start, window_end, actor_login, count(*) AS event_count FROM queued
WHERE enqueued_at < '2025-03-20 10:30' OR coalesce(window_end > (FROM stop), true) GROUP BY ALL
"""

RESTARTED_TYPE_STATS = f"""
WITH {MESSAGE_VIEWS},
runs AS (
    SELECT window_start, event_type, count(*) AS event_count,
        CASE WHEN enqueued_at < '2025-03-20 10:30:00' THEN 1
            WHEN enqueued_at >= '2025-03-20 10:30:20' THEN 2 END AS last_run
    FROM queued GROUP BY ALL)
FROM runs QUALIFY last_run = max(last_run) OVER (PARTITION BY window_start, event_type)
"""

REPO_COUNTS_WITHOUT_LATE_EVENTS = f"""
WITH {MESSAGE_VIEWS},
batched AS (
    SELECT *, max(event_time) OVER (ORDER BY epoch_ms(enqueued_at) // 1800000
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS watermark
    FROM queued)
SELECT window_start, repo_name, count(*) AS event_count FROM batched
WHERE coalesce(window_end > watermark, true) GROUP BY ALL
"""

IDENTIFIED_EVENTS = f"""
WITH {MESSAGE_VIEWS}
SELECT event_id, event_type, actor_login, repo_name, event_time FROM queued
WHERE event_id IS NOT NULL
"""

SLIDING_REPO_TOTALS = f"""
WITH {MESSAGE_VIEWS},
slid AS (
    SELECT repo_name,
        time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest(range(0, 30, 5))) AS opens
    FROM queued)
SELECT opens AS window_start, opens + INTERVAL 30 MINUTE AS window_end, repo_name,
    count(*) AS event_count
FROM slid GROUP BY ALL
"""

CATEGORY_STATS = f"""
WITH {MESSAGE_VIEWS}
SELECT window_start, window_end, coalesce(category, 'Other') AS category, count(*) AS event_count
FROM queued LEFT JOIN event_categories USING (event_type) GROUP BY ALL
"""

LIVE_TRENDING = f"""
WITH {MESSAGE_VIEWS},
clocked AS (
    SELECT *, (SELECT date_trunc('minute', max(enqueued_at)) FROM texts) AS as_of FROM queued),
halves AS (
    SELECT as_of, repo_name,
        count(*) FILTER (event_time >= as_of - INTERVAL 15 MINUTE) AS recent_events,
        count(*) FILTER (event_time < as_of - INTERVAL 15 MINUTE) AS prior_events
    FROM clocked WHERE event_time >= as_of - INTERVAL 30 MINUTE GROUP BY ALL)
SELECT row_number() OVER (ORDER BY {TREND_ORDER})::INT AS place, *, prior_events = 0 AS is_new
FROM halves WHERE recent_events > 0 QUALIFY place <= 10
"""

CONTRIBUTOR_SESSIONS = f"""
WITH {MESSAGE_VIEWS},
paused AS (
    SELECT *, event_time > INTERVAL 30 MINUTE
        + lag(event_time) OVER (PARTITION BY actor_login ORDER BY event_time) AS after_pause
    FROM queued WHERE actor_login <> 'unknown'),
numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY actor_login ORDER BY event_time) AS session_no
    FROM paused)
SELECT actor_login, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, count(*) FILTER (event_type = 'PushEvent') AS push_events
FROM numbered GROUP BY actor_login, session_no
"""

FORKS_WITH_PULL_REQUEST = f"""
WITH {MESSAGE_VIEWS}
SELECT actor_login, repo_name, fork.event_time AS forked_at, min(pull.event_time) AS pulled_at
FROM queued fork JOIN queued pull USING (actor_login, repo_name)
WHERE actor_login <> 'unknown' AND repo_name <> 'unknown'
    AND fork.event_type = 'ForkEvent' AND pull.event_type = 'PullRequestEvent'
    AND pull.event_time BETWEEN fork.event_time AND fork.event_time + INTERVAL 60 MINUTE
GROUP BY ALL
"""

ACTOR_RATE_ALERTS = f"""
WITH {MESSAGE_VIEWS},
hot AS (
    SELECT actor_login, window_start, window_end, count(*) AS events,
        window_start - to_minutes(
            row_number() OVER (PARTITION BY actor_login ORDER BY window_start)) AS episode
    FROM queued WHERE actor_login <> 'unknown' GROUP BY 1, 2, 3 HAVING events >= 20)
SELECT actor_login, min(window_start) AS episode_start, max(window_end) AS episode_end,
    sum(events)::BIGINT AS event_count, max(events) AS peak_events
FROM hot GROUP BY actor_login, episode
"""

WRITE_LEDGER = f"""
WITH {MESSAGE_VIEWS}, {REGISTRY_VIEW},
offered AS (
    SELECT DISTINCT stat_kind, window_start, stat_key,
        1 + (enqueued_at >= '2025-03-20 10:00')::INT + (enqueued_at >= '2025-03-20 11:00')::INT
            AS send_no
    FROM {explode_by_kind_sql("queued")}),
effects AS (
    SELECT *,
        send_no = min(send_no) OVER (PARTITION BY stat_kind, window_start, stat_key) AS inserts,
        stat_kind = 'repo'
            AND 1 = row_number() OVER (PARTITION BY stat_kind, stat_key ORDER BY send_no)
            AND NOT EXISTS (FROM registry WHERE repo_name IS NOT DISTINCT FROM stat_key) AS is_new
    FROM (FROM offered UNION ALL SELECT * REPLACE (4 AS send_no) FROM offered WHERE send_no = 3)),
sends AS (
    SELECT unnest([1, 2, 3, 4]) AS send_no, stat_kind
    FROM (SELECT unnest(['event_type', 'repo', 'actor']) AS stat_kind))
SELECT send_no, stat_kind, count(inserts) AS offered, count(*) FILTER (inserts) AS inserted,
    count(*) FILTER (NOT inserts AND send_no < 4) AS modified, count(*) FILTER (is_new) AS new_repos
FROM sends LEFT JOIN effects USING (send_no, stat_kind) GROUP BY send_no, stat_kind
"""

"""DuckDB reference queries that the tests compare the reports against."""

import re

from eventpulse.reports.categories import EVENT_TYPES
from eventpulse.sources.sql import (
    EVENT_VIEWS,
    REGISTRY_VIEW,
    WRITE_VIEWS,
    explode_by_kind_sql,
)
from eventpulse.stats.sql import FIRST_SEEN_REGISTRY

TREND_ORDER = (
    "prior_events = 0 DESC, recent_events - prior_events DESC, repo_name NULLS FIRST"
)
CHANGE_EXPR = """
CASE WHEN prior_events = 0 THEN 'new'
    ELSE printf('%+.1f%%', (recent_events - prior_events) / prior_events * 100) END AS change
"""

_LOOKBACK_CTE = f"WITH {EVENT_VIEWS}, recent AS (FROM timed WHERE minute_start >= '2025-03-20 11:30')"


def trend_ranking_sql(events: str, start: str, midpoint: str) -> str:
    """Build a query that ranks all repos in `events` with at least one recent event."""
    return f"""
SELECT row_number() OVER (ORDER BY {TREND_ORDER}) AS place, *, {CHANGE_EXPR}
FROM (
    SELECT repo_name, count(*) FILTER (event_time >= '{midpoint}') AS recent_events,
        count(*) FILTER (event_time < '{midpoint}') AS prior_events
    FROM {events} WHERE event_time >= '{start}' GROUP BY ALL HAVING recent_events > 0)
"""


def _top_ten_sql(key: str) -> str:
    return f"""
{_LOOKBACK_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, {key} NULLS FIRST)::INT AS place, {key},
    count(*) AS total_events
FROM recent GROUP BY {key} QUALIFY place <= 10
"""


TOP_EVENT_TYPES = _top_ten_sql("event_type")
TOP_ACTIVE_REPOS = _top_ten_sql("repo_name")
TOP_CONTRIBUTORS = _top_ten_sql("actor_login")

TOTAL_EVENT_COUNT = f"{_LOOKBACK_CTE} SELECT count(*) AS total_events FROM recent"

EVENT_COUNTS_OVER_TIME = f"""
{_LOOKBACK_CTE}
SELECT minute_start AS window_start, event_type, count(*) AS event_count FROM recent GROUP BY ALL
"""

_TYPE_COLUMNS = ", ".join(
    f"count(*) FILTER (event_type = '{name}') AS "
    + "_".join(re.findall("[A-Z][a-z]+", name)).lower()
    for name in EVENT_TYPES
)

EVENT_VOLUME_PIVOT = f"""
{_LOOKBACK_CTE}
SELECT minute_start AS window_start, {_TYPE_COLUMNS}
FROM recent WHERE event_type IS NOT NULL GROUP BY ALL
"""

TRENDING_REPOS = f"""
WITH {EVENT_VIEWS}
SELECT * REPLACE (place::INT AS place)
FROM ({trend_ranking_sql("timed", "2025-03-20 11:30", "2025-03-20 11:45")}) WHERE place <= 10
"""

REPO_TREND_TABLE = f"""
WITH {EVENT_VIEWS} {trend_ranking_sql("timed", "2025-03-20 10:00", "2025-03-20 11:00")}
"""

NEW_REPOS = f"""
SELECT row_number() OVER (ORDER BY first_seen_at DESC, repo_name NULLS FIRST)::INT AS place,
    repo_name, first_seen_at
FROM ({FIRST_SEEN_REGISTRY}) WHERE first_seen_at >= '2025-03-20 11:30' QUALIFY place <= 10
"""

ACTIVITY_BY_CATEGORY = f"""
{_LOOKBACK_CTE},
frequent AS (
    SELECT event_type, category, count(*) AS events FROM recent GROUP BY ALL
    ORDER BY events DESC, event_type NULLS FIRST LIMIT 1000)
SELECT row_number() OVER (ORDER BY sum(events) DESC, category)::INT AS place, category,
    sum(events)::BIGINT AS total_events
FROM frequent GROUP BY category
"""

CATEGORIZED_EVENTS = f"""
WITH {EVENT_VIEWS}
SELECT event_id, event_type, actor_login, repo_name, event_time,
    coalesce(category, 'Other') AS category
FROM events_utc LEFT JOIN event_categories USING (event_type)
"""

DASHBOARD_PANELS = f"""
WITH {WRITE_VIEWS}, {REGISTRY_VIEW},
recent AS (FROM stored WHERE window_start >= '2025-03-20 11:30'),
contenders AS (
    SELECT CASE stat_kind WHEN 'event_type' THEN 'top_types' WHEN 'repo' THEN 'top_repos'
            WHEN 'actor' THEN 'top_contributors' END AS panel,
        stat_key AS label, NULL::TIMESTAMP AS moment, sum(event_count) AS amount, false AS is_new
    FROM recent GROUP BY stat_kind, stat_key
    UNION ALL
    SELECT 'categories', coalesce(category, 'Other'), NULL, sum(event_count), false
    FROM recent LEFT JOIN event_categories ON stat_key = event_type
    WHERE stat_kind = 'event_type' GROUP BY 2
    UNION ALL
    SELECT 'trending', stat_key, NULL,
        sum(if(window_start >= '2025-03-20 11:45', event_count, -event_count)),
        sum(if(window_start >= '2025-03-20 11:45', 0, event_count)) = 0
    FROM recent WHERE stat_kind = 'repo' GROUP BY 2 HAVING max(window_start) >= '2025-03-20 11:45'
    UNION ALL
    SELECT 'new_repos', repo_name, first_seen_at, NULL, false
    FROM registry WHERE first_seen_at >= '2025-03-20 11:30')
SELECT panel,
    row_number() OVER (PARTITION BY panel
        ORDER BY is_new DESC, moment DESC, amount DESC, label NULLS FIRST)::INT AS place,
    label, moment, amount::BIGINT AS amount
FROM contenders WHERE panel IS NOT NULL QUALIFY place <= 10 OR panel = 'categories'
UNION ALL
SELECT 'total', NULL, NULL, NULL, coalesce(sum(event_count), 0)::BIGINT
FROM recent WHERE stat_kind = 'event_type'
UNION ALL
SELECT 'volume', NULL, stat_key, window_start, event_count
FROM recent WHERE stat_kind = 'event_type'
"""

LOOKBACK_SWEEP = f"""
WITH {EVENT_VIEWS},
swept AS (
    SELECT *, unnest(range(5, 121, 5))::INT AS lookback_minutes
    FROM timed WHERE event_time >= '2025-03-20 10:00')
SELECT lookback_minutes, stat_kind,
    row_number() OVER (PARTITION BY lookback_minutes, stat_kind
        ORDER BY count(*) DESC, stat_key NULLS FIRST)::INT AS place,
    stat_key, count(*) AS total_events
FROM {explode_by_kind_sql("swept")}
WHERE event_time >= TIMESTAMP '2025-03-20 12:00' - to_minutes(lookback_minutes)
GROUP BY lookback_minutes, stat_kind, stat_key QUALIFY place <= 10
"""

TRENDING_HISTORY = f"""
WITH {EVENT_VIEWS},
quarters AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS as_of, repo_name,
        count(*) AS events
    FROM timed GROUP BY ALL),
halves AS (
    SELECT later.as_of, later.repo_name, later.events AS recent_events,
        coalesce(earlier.events, 0) AS prior_events
    FROM quarters later LEFT JOIN quarters earlier
        ON earlier.as_of = later.as_of - INTERVAL 15 MINUTE
        AND earlier.repo_name IS NOT DISTINCT FROM later.repo_name)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY {TREND_ORDER})::INT AS place,
    repo_name, recent_events, prior_events, {CHANGE_EXPR}
FROM halves QUALIFY place <= 10
"""

CONTRIBUTOR_RANK_MOVES = f"""
WITH {EVENT_VIEWS},
ranked AS (
    SELECT event_date,
        row_number() OVER (PARTITION BY event_date
            ORDER BY count(*) DESC, actor_login NULLS FIRST) AS place,
        actor_login, count(*) AS total_events
    FROM timed GROUP BY event_date, actor_login)
SELECT later.event_date, later.place::INT AS place, later.actor_login, later.total_events,
    earlier.place AS previous_place, coalesce(earlier.total_events, 0) AS previous_events
FROM ranked later LEFT JOIN ranked earlier ON earlier.event_date = later.event_date - 1
    AND earlier.actor_login IS NOT DISTINCT FROM later.actor_login
WHERE later.place <= 10
"""

TOP_REPOS_PER_CATEGORY = f"""
WITH {EVENT_VIEWS}
SELECT event_date, category,
    row_number() OVER (same ORDER BY count(*) DESC, repo_name NULLS FIRST)::INT AS place,
    repo_name, count(*) AS total_events, count(*) / sum(count(*)) OVER same AS share
FROM timed GROUP BY event_date, category, repo_name
WINDOW same AS (PARTITION BY event_date, category) QUALIFY place <= 10
"""

CATEGORY_SHARE_BY_HOUR = f"""
WITH {EVENT_VIEWS},
known AS (SELECT category FROM event_categories UNION SELECT 'Other'),
grid AS (
    SELECT *, unnest((SELECT list(category) FROM known)) AS category
    FROM (SELECT hour_start, count(*) AS hour_events FROM timed GROUP BY ALL))
SELECT hour_start, category, count(event_time) AS event_count,
    count(event_time) / hour_events AS share
FROM grid LEFT JOIN timed USING (hour_start, category) GROUP BY hour_start, category, hour_events
"""

REGISTRY_GROWTH = f"""
SELECT first_seen_at::DATE AS seen_date, count(*) AS new_repos,
    sum(count(*)) OVER (ORDER BY seen_date)::BIGINT AS known_repos
FROM ({FIRST_SEEN_REGISTRY}) GROUP BY seen_date
"""

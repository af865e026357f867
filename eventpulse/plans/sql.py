"""DuckDB reference queries that the tests compare with the end-to-end pipeline results."""

from eventpulse.ingest.sql import EVENT_TIME, PAGE_VIEWS
from eventpulse.reports.sql import trend_ranking_sql
from eventpulse.sources.sql import explode_by_kind_sql

_SENT_CTE = (
    f"WITH {PAGE_VIEWS}, sent AS (SELECT *, {EVENT_TIME} AS event_time FROM published)"
)

TRENDING_FROM_POLLS = f"""
{_SENT_CTE}
SELECT * REPLACE (place::INT AS place)
FROM ({trend_ranking_sql("sent", "2025-03-20 11:30", "2025-03-20 11:45")}) WHERE place <= 10
"""

STATS_FROM_POLLS = f"""
{_SENT_CTE}
SELECT stat_kind, date_trunc('minute', event_time) AS window_start,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, stat_key,
    count(*) AS event_count
FROM {explode_by_kind_sql("sent")} WHERE event_time IS NOT NULL GROUP BY ALL
"""

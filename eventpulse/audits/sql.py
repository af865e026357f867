"""DuckDB SQL reference implementations that the tests compare the audits against."""

from eventpulse.ingest.sql import MESSAGE_VIEWS, PAGE_VIEWS
from eventpulse.sources.sql import EVENT_VIEWS, WRITE_VIEWS, explode_by_kind_sql

POLL_HEALTH = f"""
WITH {PAGE_VIEWS},
waits AS (
    SELECT poll_seq, (epoch_us(polled_at)
        - lag(epoch_us(polled_at)) OVER (PARTITION BY poller_id ORDER BY poll_seq)) / 1e6 AS wait
    FROM polled WHERE page IS NOT NULL)
SELECT poller_id, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
    count(page) AS good_pages,
    count(*) FILTER (http_status = 200 AND page IS NULL) AS bad_bodies,
    count(*) FILTER (http_status = 304) AS not_modified,
    count(*) FILTER (http_status NOT IN (200, 304)) AS http_errors,
    count(*) FILTER (http_status IS NULL) AS no_answer,
    min(rate_remaining) AS min_rate_remaining, max(wait) AS longest_wait_seconds
FROM polled LEFT JOIN waits USING (poll_seq) GROUP BY ALL
"""

HIGH_WATER_MARK_SKIPPED_EVENTS = f"""
WITH {PAGE_VIEWS}
SELECT poller_id, id_number AS event_id, poll_seq, mark_before, event_type, created_at FROM marked
QUALIFY row_number() OVER (PARTITION BY poller_id, id_number ORDER BY poll_seq, page_pos) = 1
    AND id_number < mark_before
"""

POLL_COVERAGE_GAPS = f"""
WITH {PAGE_VIEWS},
met AS (
    SELECT *, poll_seq > min(poll_seq) OVER (PARTITION BY poller_id, id_number) AS seen_before
    FROM marked WHERE id_number IS NOT NULL)
SELECT poller_id, poll_seq, mark_before,
    min(id_number) FILTER (id_number > mark_before) AS lowest_id,
    lowest_id - mark_before - 1 AS unseen_ids
FROM met GROUP BY poller_id, poll_seq, mark_before
HAVING unseen_ids > 0 AND NOT bool_or(seen_before)
"""

POLL_DELIVERY_AUDIT = f"""
WITH {PAGE_VIEWS}, {MESSAGE_VIEWS},
fetched AS (
    SELECT poller_id, event_id, count(*) OVER (PARTITION BY event_id) AS pollers,
        EXISTS (FROM decoded WHERE decoded.event_id = ids.event_id) AS delivered
    FROM (SELECT DISTINCT poller_id, event_id FROM entries WHERE event_id IS NOT NULL) ids)
SELECT poller_id, count(event_id) AS fetched_ids, count(*) FILTER (delivered) AS delivered_ids,
    count(*) FILTER (NOT delivered) AS missing_ids, count(*) FILTER (pollers = 1) AS sole_ids
FROM (SELECT DISTINCT poller_id FROM api_polls) LEFT JOIN fetched USING (poller_id) GROUP BY ALL
"""

QUEUE_PARTITION_LOAD = f"""
WITH {MESSAGE_VIEWS},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY minute_start) AS in_minute,
        count(*) OVER (PARTITION BY minute_start, partition_no, msg_key) AS under_key
    FROM (SELECT *, date_trunc('minute', enqueued_at) AS minute_start FROM texts))
SELECT minute_start, partition_no, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) / max(in_minute) AS share, count(DISTINCT [msg_key]) AS distinct_keys,
    max(under_key) AS top_key_messages
FROM counted GROUP BY ALL
"""

FIELD_USAGE = f"""
WITH {MESSAGE_VIEWS}
SELECT field_name,
    field_name IN ('id', 'type', 'actor_login', 'repo_name', 'created_at') AS declared,
    count(*) AS occurrences, count(*) FILTER ((object ->> field_name) IS NULL) AS null_values,
    min(enqueued_at) AS first_enqueued_at, max(enqueued_at) AS last_enqueued_at
FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM objects) GROUP BY ALL
"""

DUPLICATE_DELIVERIES = f"""
WITH {EVENT_VIEWS}
SELECT event_id, count(*) AS deliveries,
    count(DISTINCT (event_type, actor_login, repo_name, event_time)) AS versions,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM events_utc WHERE event_id IS NOT NULL GROUP BY ALL HAVING deliveries > 1
"""

REPO_RENAMES = f"""
WITH {EVENT_VIEWS},
redelivered AS (
    SELECT first(repo_name ORDER BY received_at, repo_name) AS old_name,
        last(repo_name ORDER BY received_at, repo_name) AS new_name, max(received_at) AS noticed_at
    FROM (SELECT * REPLACE (trim(repo_name, ' ') AS repo_name) FROM events_utc)
    WHERE event_id IS NOT NULL AND repo_name NOT IN ('unknown', '')
    GROUP BY event_id HAVING min(received_at) < max(received_at))
SELECT old_name, new_name, count(*) AS events, min(noticed_at) AS noticed_at
FROM redelivered WHERE old_name <> new_name GROUP BY ALL
"""

SPELLING_VARIANTS = f"""
WITH spelled AS (
    SELECT stat_kind, stat_key, count(*) AS events FROM {explode_by_kind_sql("activity_events")}
    WHERE stat_kind <> 'event_type' AND stat_key <> 'unknown' GROUP BY ALL)
SELECT stat_kind, lower(trim(stat_key, ' ')) AS plain_name, count(*) AS spellings,
    first(stat_key ORDER BY events DESC, stat_key) AS main_spelling,
    sum(events)::BIGINT AS total_events, total_events - max(events) AS stray_events
FROM spelled GROUP BY 1, 2 HAVING spellings > 1
"""

WATERMARK_LOSS_BY_DELAY = f"""
WITH {EVENT_VIEWS},
batched AS (SELECT *, time_bucket(INTERVAL 30 SECOND, received_at) AS batch FROM timed),
fronts AS (
    SELECT batch, max(max(event_time)) OVER (ORDER BY batch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM batched GROUP BY batch),
losses AS (
    SELECT delay_minutes, (SELECT count(*) FROM timed) AS total_events,
        (SELECT count(*) FROM batched JOIN fronts USING (batch)
            WHERE minute_start + INTERVAL 1 MINUTE <= front - to_minutes(delay_minutes)
        ) AS late_events
    FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 120]) AS delay_minutes))
SELECT *, late_events / nullif(total_events, 0) AS late_share FROM losses
"""

FEED_GAPS = f"""
WITH {EVENT_VIEWS}
SELECT *, date_diff('minute', silent_from, silent_until) AS silent_minutes
FROM (
    SELECT event_type, minute_start + INTERVAL 1 MINUTE AS silent_from,
        lead(minute_start) OVER (PARTITION BY event_type ORDER BY minute_start) AS silent_until
    FROM timed WHERE event_type IS NOT NULL)
WHERE silent_minutes >= 5
"""

STATS_TOTALS = f"""
WITH {WRITE_VIEWS}
SELECT window_start,
    sum(if(stat_kind = 'event_type', event_count, 0))::BIGINT AS type_total,
    sum(if(stat_kind = 'repo', event_count, 0))::BIGINT AS repo_total,
    sum(if(stat_kind = 'actor', event_count, 0))::BIGINT AS actor_total,
    type_total = repo_total AND repo_total = actor_total AS agrees
FROM stored GROUP BY window_start
"""

OVERWRITTEN_COUNTS = f"""
WITH {WRITE_VIEWS}
SELECT stat_kind, window_start, stat_key, arg_max(event_count, write_no) AS stored_count,
    max(event_count) AS peak_count, arg_max(run_id, write_no) AS last_run_id,
    first(run_id ORDER BY event_count DESC, write_no) AS peak_run_id, count(*) AS writes
FROM writes GROUP BY ALL HAVING stored_count < peak_count
"""

FAULTY_BATCHES = """
SELECT run_id, batch_id, make_timestamp(epoch_us(min(written_at))) AS first_written_at,
    concat_ws(',',
        if('event_type' IN list(stat_kind), NULL, 'event_type'),
        if('repo' IN list(stat_kind), NULL, 'repo'),
        if('actor' IN list(stat_kind), NULL, 'actor')) AS missing_kinds,
    count(*) - count(DISTINCT (stat_kind, window_start, stat_key)) AS repeated_writes
FROM stat_writes GROUP BY 1, 2 HAVING missing_kinds <> '' OR repeated_writes > 0
"""

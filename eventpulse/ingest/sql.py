"""DuckDB SQL reference implementations used to test the ingest queries."""

from eventpulse.sources.sql import EVENT_VIEWS

EVENT_TIME = r"""
CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(created_at AS TIMESTAMP)
    WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END
"""

MESSAGE_VIEWS = f"""
texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(enqueued_at)) AS enqueued_at),
        try(decode(msg_value)) AS content
    FROM queue_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(content) AND regexp_matches(content, '^\\s*[{{]')
        THEN content END AS object
    FROM texts),
fields AS (
    SELECT *, object ->> 'id' AS event_id, object ->> 'type' AS event_type,
        object ->> 'actor_login' AS actor_login, object ->> 'repo_name' AS repo_name,
        object ->> 'created_at' AS created_at
    FROM objects),
decoded AS (SELECT *, {EVENT_TIME} AS event_time FROM fields),
queued AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
    FROM decoded WHERE event_time IS NOT NULL)
"""

PAGE_VIEWS = r"""
polled AS (
    SELECT * REPLACE (make_timestamp(epoch_us(polled_at)) AS polled_at),
        CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\[')
            THEN body END AS page
    FROM api_polls),
listed AS (SELECT poller_id, poll_seq, json_extract(page, '$[*]') AS items FROM polled),
entries AS (
    SELECT poller_id, poll_seq, page_pos::INT AS page_pos,
        entry ->> '$.id' AS event_id, entry ->> '$.type' AS event_type,
        coalesce(entry ->> '$.actor.login', 'unknown') AS actor_login,
        coalesce(entry ->> '$.repo.name', 'unknown') AS repo_name,
        entry ->> '$.created_at' AS created_at,
        CASE WHEN regexp_full_match(event_id, '\s*[+-]?\d+\s*')
            THEN try_cast(event_id AS BIGINT) END AS id_number
    FROM (
        SELECT poller_id, poll_seq, unnest(items) AS entry, unnest(range(len(items))) AS page_pos
        FROM listed)),
marks AS (
    SELECT poller_id, poll_seq,
        max(max(id_number)) OVER (PARTITION BY poller_id ORDER BY poll_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before,
        max(max(id_number)) OVER (PARTITION BY poller_id ORDER BY poll_seq) AS mark_after
    FROM polled LEFT JOIN entries USING (poller_id, poll_seq)
    GROUP BY poller_id, poll_seq),
marked AS (
    SELECT *, id_number IS NOT NULL AND (mark_before IS NULL OR id_number > mark_before) AS is_new
    FROM entries JOIN marks USING (poller_id, poll_seq)),
published AS (FROM marked WHERE is_new AND event_type IS NOT NULL AND created_at IS NOT NULL)
"""

_MESSAGE_COLUMNS = """
event_type AS msg_key,
json_object('id', event_id, 'type', event_type, 'actor_login', actor_login,
    'repo_name', repo_name, 'created_at', created_at)::VARCHAR AS msg_value
"""

PUBLISHED_MESSAGES = f"""
WITH {PAGE_VIEWS}
SELECT poller_id,
    row_number() OVER (PARTITION BY poller_id ORDER BY poll_seq, page_pos DESC) AS publish_no,
    poll_seq, event_id, {_MESSAGE_COLUMNS}
FROM published
"""

NORMALIZED_PAGES = f"""
WITH {PAGE_VIEWS}
SELECT poll_seq, page_pos,
    row_number() OVER (PARTITION BY poll_seq ORDER BY page_pos DESC)::INT AS replay_no,
    event_id, event_type, actor_login, repo_name, created_at
FROM entries WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND created_at IS NOT NULL
"""

HIGH_WATER_MARKS = f"""
WITH {PAGE_VIEWS}
SELECT poll_seq, poller_id,
    (SELECT count(*) FROM marked WHERE poll_seq = marks.poll_seq) AS entry_count,
    (SELECT count(*) FROM marked WHERE poll_seq = marks.poll_seq AND is_new) AS new_count,
    mark_before, mark_after
FROM marks
"""

ENCODED_MESSAGES = f"""
WITH {EVENT_VIEWS}
SELECT event_id, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS created_at, {_MESSAGE_COLUMNS}
FROM timed WHERE event_id IS NOT NULL AND event_type IS NOT NULL
"""

DECODED_MESSAGES = f"""
WITH {MESSAGE_VIEWS}
SELECT partition_no, msg_offset, event_id, event_type, actor_login, repo_name, created_at,
    event_time
FROM decoded
"""

QUARANTINED_MESSAGES = f"""
WITH {MESSAGE_VIEWS}
SELECT partition_no, msg_offset,
    CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_value'
        WHEN object IS NULL THEN 'not_json_object'
        WHEN event_id IS NULL THEN 'missing_id'
        WHEN event_type IS NULL THEN 'missing_type'
        WHEN created_at IS NULL THEN 'missing_created_at'
        WHEN event_time IS NULL THEN 'bad_created_at'
        WHEN msg_key IS DISTINCT FROM encode(event_type) THEN 'key_mismatch' END AS reason,
    octet_length(msg_value)::BIGINT AS value_bytes
FROM decoded WHERE reason IS NOT NULL
"""

MERGED_ARCHIVE = f"""
WITH {EVENT_VIEWS}, {MESSAGE_VIEWS}
SELECT *, 'archive' AS origin FROM events_utc WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_time NULLS FIRST,
    event_type NULLS FIRST, actor_login NULLS FIRST, repo_name NULLS FIRST)
UNION ALL
SELECT event_id, event_type, actor_login, repo_name, event_time, enqueued_at, 'queue'
FROM decoded ANTI JOIN events_utc USING (event_id) WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at, partition_no, msg_offset)
"""

INGEST_PROGRESS_BY_RUN = f"""
WITH {PAGE_VIEWS},
first_runs AS (
    SELECT poller_id, poll_seq,
        min(CASE WHEN polled_at < '2025-03-20 11:00' THEN 1
                WHEN polled_at < '2025-03-20 11:56' THEN 2 ELSE 3 END)
            OVER (PARTITION BY poller_id ORDER BY poll_seq DESC) AS first_run,
        (SELECT count(*) FROM published WHERE poll_seq = polled.poll_seq) AS messages
    FROM polled)
SELECT run_no, poller_id, count(*) FILTER (first_run = run_no) AS new_polls,
    sum(if(first_run = run_no, messages, 0))::BIGINT AS published,
    max(poll_seq) AS last_poll_seq, max(mark_after) AS mark,
    (sum(sum(messages)) OVER (PARTITION BY run_no))::BIGINT AS queue_size
FROM (SELECT *, unnest([1, 2, 3, 4]) AS run_no FROM first_runs)
JOIN marks USING (poller_id, poll_seq) WHERE first_run <= run_no GROUP BY run_no, poller_id
"""

"""Explicit schemas. Nothing is inferred, so empty or corrupt input cannot change a query plan."""

# One row per poller request to the events API.
POLLS = (
    "poll_seq bigint, poller_id bigint, polled_at timestamp, http_status int, etag string,"
    " rate_remaining int, body string"
)

# Fields parsed from each entry in a response page. Other fields, such as the payload, are ignored.
PAGE_ENTRY = (
    "struct<id: string, type: string, actor: struct<login: string>, repo: struct<name: string>,"
    " created_at: string>"
)

# One row per queue message, followed by the schema of its JSON value.
MESSAGES = "msg_offset bigint, partition_no int, enqueued_at timestamp, msg_key binary, msg_value binary"
MESSAGE_VALUE = "struct<id: string, type: string, actor_login: string, repo_name: string, created_at: string>"

# The archive of decoded events, one row per delivery.
EVENTS = (
    "event_id string, event_type string, actor_login string, repo_name string,"
    " event_time timestamp, received_at timestamp"
)

# Counts per window. `stat_key` is an event type, repo name or login, depending on `stat_kind`.
STATS = (
    "stat_kind string, window_start timestamp, window_end timestamp, stat_key string,"
    " event_count bigint, distinct_repo_count bigint"
)

# Write log of the stats rows that previous streaming runs upserted into a store.
STAT_WRITES = (
    f"write_id bigint, run_id bigint, batch_id bigint, written_at timestamp, {STATS}"
)

REGISTRY = "repo_name string, first_seen_at timestamp"
ACTOR_LABELS = "actor_login string, is_bot boolean, labeled_at timestamp"
CATEGORIES = "event_type string, category string"

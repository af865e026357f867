"""Row builders for small test datasets. All logins and repos in the tests are fictitious."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from eventpulse.reports.categories import DEFAULT_TYPES, OTHER, PUSH
from eventpulse.sources import schemas

Time = datetime | str | None

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TABLES = {
    "events": ("activity_events", schemas.EVENTS),
    "messages": ("queue_messages", schemas.MESSAGES),
    "polls": ("api_polls", schemas.POLLS),
    "writes": ("stat_writes", schemas.STAT_WRITES),
    "registry": ("repo_registry", schemas.REGISTRY),
    "labels": ("actor_labels", schemas.ACTOR_LABELS),
    "categories": ("event_categories", schemas.CATEGORIES),
}
_CATEGORIES = [
    {"event_type": event_type, "category": category}
    for category, types in DEFAULT_TYPES.items()
    if category != OTHER
    for event_type in types
]

# IDs, offsets and sequence numbers increase monotonically in row creation order.
_id_counter = count(1)


def at(time: Time, day: int = 20) -> datetime | None:
    """Convert a time of day such as "11:45:30" to a naive UTC datetime in March 2025."""
    return (
        datetime.fromisoformat(f"2025-03-{day:02d}T{time}")
        if isinstance(time, str)
        else time
    )


def event(time: Time, kind=PUSH, actor="ann", repo="acme/api", **columns) -> dict:
    return {
        "event_id": str(next(_id_counter)),
        "event_type": kind,
        "actor_login": actor,
        "repo_name": repo,
        "event_time": at(time),
        "received_at": at(time or "12:00"),
        **columns,
    }


def message(
    time: Time, kind=PUSH, actor="ann", repo="acme/api", enqueued=None, **fields
) -> dict:
    payload = {
        "id": str(next(_id_counter)),
        "type": kind,
        "actor_login": actor,
        "repo_name": repo,
        "created_at": f"{at(time).isoformat()}Z",
        **fields,
    }
    return make_raw_message(
        json.dumps(payload).encode(), kind and kind.encode(), enqueued or time
    )


def make_raw_message(
    value: bytes | None, key=PUSH.encode(), enqueued: Time = "10:00"
) -> dict:
    offset = next(_id_counter)
    return {
        "msg_offset": offset,
        "partition_no": offset % 2,
        "enqueued_at": at(enqueued),
        "msg_key": key,
        "msg_value": value,
    }


def entry(event_id: int, time: Time = "11:50", repo_name="acme/api", **fields) -> dict:
    """Build a page entry in the events API response format."""
    return {
        "id": str(event_id),
        "type": PUSH,
        "actor": {"login": "ann"},
        "repo": {"name": repo_name},
        "created_at": f"{at(time).isoformat()}Z",
        **fields,
    }


def make_poll(
    page: list | str | None, poller=1, status=200, time: Time = "10:00", **columns
) -> dict:
    """Build a poll row whose body is the given text, or the given entries serialized as JSON."""
    return {
        "poll_seq": next(_id_counter),
        "poller_id": poller,
        "polled_at": at(time),
        "http_status": status,
        "body": json.dumps(page) if isinstance(page, list) else page,
        **columns,
    }


def make_poll_from_ids(*ids: int, poller: int = 1) -> dict:
    return make_poll([entry(event_id) for event_id in ids], poller)


def make_stat_write(
    kind: str, window: Time, key, events: int, write_time: Time = "12:00", **columns
):
    return {
        "write_id": next(_id_counter),
        "run_id": 1,
        "batch_id": 0,
        "written_at": at(write_time),
        "stat_kind": kind,
        "window_start": at(window),
        "window_end": at(window) + timedelta(minutes=1),
        "stat_key": key,
        "event_count": events,
        **columns,
    }


def registered(repo: str | None, time: Time) -> dict:
    return {"repo_name": repo, "first_seen_at": at(time)}


def make_bot_label(actor: str, is_bot: bool | None, time: Time) -> dict:
    return {"actor_login": actor, "is_bot": is_bot, "labeled_at": at(time)}


def write_recording(directory: Path, **tables: list[dict]) -> str:
    """Write all tables of a recording. Omitted tables are empty, except for the categories."""
    rows_by_table = {**dict.fromkeys(_TABLES, ()), "categories": _CATEGORIES, **tables}
    for table, rows in rows_by_table.items():
        name, schema = _TABLES[table]
        _write(directory / f"{name}.parquet", schema, rows)
    return str(directory)


def write_stream_file(directory: Path, schema: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    directory.mkdir(exist_ok=True)
    filename = f"{next(_id_counter)}.parquet"
    _write(directory / f".{filename}", schema, rows)
    (directory / f".{filename}").rename(directory / filename)


def _write(path: Path, schema: str, rows: Iterable[dict]) -> None:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)

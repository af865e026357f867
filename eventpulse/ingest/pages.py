"""Parse the pages that pollers fetched from the events API.

A page is an HTTP 200 response body containing a complete JSON array, with entries ordered newest
first. The API limits a page to a few dozen entries, so they are exploded as late as possible and
per-page operations need no shuffle.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    posexplode,
    reverse,
    struct,
    transform,
    try_variant_get,
    when,
)

from eventpulse.functions.names import coalesce_unknown
from eventpulse.functions.parsing import evaluate_once, parse_json
from eventpulse.sources.schemas import PAGE_ENTRY

EVENT_FIELDS = ["event_id", "event_type", "actor_login", "repo_name", "created_at"]


def parse_pages(polls: DataFrame) -> DataFrame:
    """Return one row per poll with its flattened `entries` (null if there is no valid page)."""
    entries = transform(parse_raw_entries(), _flatten_entry)
    return polls.select(
        "poller_id", "poll_seq", evaluate_once(entries).alias("entries")
    )


def parse_raw_entries() -> Column:
    """Parse the response body as an array of `PAGE_ENTRY`, or null if it is not a valid page.

    A schema mismatch in one entry fails the typed parse of the whole page. Only those pages are
    reparsed as variant arrays, and their entries are then cast individually.
    """
    body = col("body")
    fallback_entries = transform(
        parse_json(body, "array<variant>"),
        lambda entry: try_variant_get(entry, "$", PAGE_ENTRY),
    )
    page = coalesce(parse_json(body, f"array<{PAGE_ENTRY}>"), fallback_entries)
    return when(col("http_status") == HTTPStatus.OK.value, page)


def is_complete(entry: Column) -> Column:
    """Check whether an entry has all required event fields."""
    return (
        entry["event_id"].isNotNull()
        & entry["event_type"].isNotNull()
        & entry["created_at"].isNotNull()
    )


def explode_oldest_first(
    pages: DataFrame, entries: Column | str, *passthrough_cols: str
) -> DataFrame:
    """Explode `entries` in reverse page order, adding a 1-based `replay_no`."""
    exploded = pages.select(
        *passthrough_cols, posexplode(reverse(entries)).alias("index", "entry")
    )
    return exploded.select(
        *passthrough_cols, (col("index") + 1).alias("replay_no"), "entry.*"
    )


def flatten_pages(polls: DataFrame) -> DataFrame:
    """Flatten pages into one event row per complete entry, without deduplicating."""
    events = explode_oldest_first(
        parse_pages(polls), F.filter("entries", is_complete), "poll_seq"
    )
    return events.select("poll_seq", "page_pos", "replay_no", *EVENT_FIELDS)


def _flatten_entry(entry: Column, position: Column) -> Column:
    return struct(
        position.alias("page_pos"),
        entry["id"].try_cast("bigint").alias("id_number"),
        entry["id"].alias("event_id"),
        entry["type"].alias("event_type"),
        coalesce_unknown(entry["actor"]["login"]).alias("actor_login"),
        coalesce_unknown(entry["repo"]["name"]).alias("repo_name"),
        entry["created_at"].alias("created_at"),
    )

"""Poller audits: health metrics and events missed because of high-water marks."""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    inline,
    struct,
    try_subtract,
    when,
)

from eventpulse.functions.clock import HOUR, floor_time, seconds_between
from eventpulse.ingest.marks import POLLER_KEY, find_hot_pollers, with_high_water_marks
from eventpulse.ingest.messages import decode
from eventpulse.ingest.pages import parse_pages, parse_raw_entries
from eventpulse.operators.ranking import top_per_group
from eventpulse.operators.running import MAX, with_running_aggregate
from eventpulse.operators.skew import materialize_with_hot_keys, salted_join

_OUTCOMES = ("good_pages", "bad_bodies", "not_modified", "http_errors", "no_answer")


def compute_hourly_health(polls: DataFrame) -> DataFrame:
    """Compute request outcome counts, minimum quota and longest wait per poller and hour."""
    status = col("http_status")
    outcome = (
        when(parse_raw_entries().isNotNull(), "good_pages")
        .when(status == HTTPStatus.OK.value, "bad_bodies")
        .when(status == HTTPStatus.NOT_MODIFIED.value, "not_modified")
        .when(status.isNotNull(), "http_errors")
        .otherwise("no_answer")
    )
    classified = materialize_with_hot_keys(
        polls.withColumn("outcome", outcome).drop("http_status", "etag", "body"),
        POLLER_KEY,
    )
    is_success = col("outcome") == "good_pages"
    successful_poll = when(is_success, struct("poll_seq", "polled_at"))
    wait_seconds = when(is_success, seconds_between("previous.polled_at", "polled_at"))
    return (
        with_running_aggregate(
            classified.rows,
            "previous",
            MAX,
            successful_poll,
            keys=POLLER_KEY,
            order=["poll_seq"],
            hot=classified.hot,
        )
        .groupBy("poller_id", floor_time("polled_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("polls"),
            *(count_if(col("outcome") == name).alias(name) for name in _OUTCOMES),
            F.min("rate_remaining").alias("min_rate_remaining"),
            F.max(wait_seconds).alias("longest_wait_seconds"),
        )
    )


def find_events_skipped_by_high_water_mark(polls: DataFrame) -> DataFrame:
    """Find entries never published because they first appeared below the high-water mark."""
    first_seen = _get_first_seen_entries(_parse_pages_with_high_water_marks(polls))
    return first_seen.filter(col("id_number") < col("mark_before")).select(
        "poller_id",
        col("id_number").alias("event_id"),
        "poll_seq",
        "mark_before",
        "event_type",
        "created_at",
    )


def find_coverage_gaps(polls: DataFrame) -> DataFrame:
    """Find pages that share no ids with the poller's earlier pages, suggesting missed events.

    An id below the high-water mark does not prove overlap, since low ids can arrive late.
    `lowest_id` is the page's lowest id above the mark, and `unseen_ids` counts the ids in between.
    """
    id_count = array_size(array_distinct(array_compact("entries.id_number")))
    id_above_mark = when(col("id_number") > col("mark_before"), col("id_number"))
    gap_size = try_subtract(col("lowest_id"), col("mark_before")) - 1
    return (
        _get_first_seen_entries(
            _parse_pages_with_high_water_marks(polls).withColumn("ids", id_count)
        )
        .groupBy("poller_id", "poll_seq", "mark_before", "ids")
        .agg(
            count("*").alias("first_seen_here"), F.min(id_above_mark).alias("lowest_id")
        )
        .filter((col("first_seen_here") == col("ids")) & (gap_size > 0))
        .select(
            "poller_id",
            "poll_seq",
            "mark_before",
            "lowest_id",
            gap_size.alias("unseen_ids"),
        )
    )


def audit_delivery_by_poller(polls: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each poller's fetched ids, those that reached the queue, and those unique to it."""
    # Polls without entries keep a row with a null id, so that their poller is still reported.
    exploded_id = explode_outer("entries.event_id").alias("event_id")
    polled_ids = parse_pages(polls).select("poller_id", exploded_id)
    fetched = materialize_with_hot_keys(polled_ids.distinct(), ["event_id"])
    queued = decode(messages).select("event_id")
    delivery_flags = (
        fetched.rows.unionByName(queued, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            bool_or(col("poller_id").isNull()).alias("delivered"),
            (count("poller_id") == 1).alias("sole"),
        )
    )
    return (
        salted_join(fetched.rows, delivery_flags, ["event_id"], fetched.hot, "left")
        .groupBy("poller_id")
        .agg(
            count("event_id").alias("fetched_ids"),
            count_if("delivered").alias("delivered_ids"),
            count_if(~col("delivered")).alias("missing_ids"),
            count_if("sole").alias("sole_ids"),
        )
    )


def _parse_pages_with_high_water_marks(polls: DataFrame) -> DataFrame:
    return with_high_water_marks(parse_pages(polls), find_hot_pollers(polls))


def _get_first_seen_entries(pages: DataFrame) -> DataFrame:
    """Return the earliest entry per poller and id, along with its page-level columns."""
    entries = pages.select(*pages.drop("entries").columns, inline("entries"))
    valid_entries = entries.filter(col("id_number").isNotNull())
    return top_per_group(
        valid_entries, ["poller_id", "id_number"], ["poll_seq", "page_pos"], 1
    )

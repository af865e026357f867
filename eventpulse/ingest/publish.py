"""Incrementally publish new events from landed polls, resuming from each poller's checkpoint."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    every,
    isnotnull,
    lit,
    xxhash64,
)

from eventpulse.ingest.marks import (
    POLLER_KEY,
    entries_to_publish,
    max_entry_id,
    compute_high_water_marks,
)
from eventpulse.ingest.messages import message_columns
from eventpulse.ingest.pages import explode_oldest_first, parse_pages
from eventpulse.operators.lineage import materialize, temporary_steps
from eventpulse.operators.running import MAX, SUM, with_running_aggregate
from eventpulse.operators.skew import HotKeys, salted_join
from eventpulse.sources.queue import Queue
from eventpulse.sources.table import Table

log = logging.getLogger(__name__)

# Per-poller checkpoint: last processed poll, high-water mark, and total poll and message counts.
_POSITIONS_SCHEMA = "poller_id bigint, last_poll_seq bigint, mark bigint, polls bigint, published bigint"

# Per-poller `poll_seq` range (`after`, `until`] that a run intends to publish.
_PENDING_RANGES_SCHEMA = "poller_id bigint, after bigint, until bigint, polls bigint"

_HIGH_WATER_MARKS_SCHEMA = (
    "poll_seq bigint, poller_id bigint, entry_count bigint, new_count bigint, mark_before bigint,"
    " mark_after bigint"
)


class PollBatch(NamedTuple):
    """A deterministic identifier (`name`) and the hot pollers (`busy`) for a batch of polls."""

    name: str
    busy: HotKeys

    @classmethod
    def of(cls, polls: DataFrame) -> "PollBatch":
        min_seq, max_seq, count = polls.agg(
            F.min("poll_seq"), F.max("poll_seq"), F.count("*")
        ).first()
        return cls(
            f"polls-{min_seq}-to-{max_seq}-count-{count}",
            HotKeys.find(polls, POLLER_KEY, count),
        )


def get_position_table(spark: SparkSession, progress_dir: str) -> Table:
    return Table(spark, f"{progress_dir}/positions", _POSITIONS_SCHEMA)


def publish_new_events(polls: DataFrame, queue: Queue, progress_dir: str) -> int:
    """Publish new events from unprocessed polls and return the number published.

    `polls` may include already processed polls; their pages are not reparsed. Each run records its
    poll ranges in a write-ahead log before publishing. After a failure, the next run first retries
    that exact batch, even if more polls have landed. A folder queue deduplicates it by batch name.
    """
    positions = get_position_table(polls.sparkSession, progress_dir)
    pending_ranges = Table(
        polls.sparkSession, f"{progress_dir}/claim", _PENDING_RANGES_SCHEMA
    )

    def publish_pending() -> int:
        batch, pending_polls = _load_pending_polls(polls, pending_ranges.read())
        return (
            publish_pages(parse_pages(pending_polls), batch, queue, positions)
            if batch
            else 0
        )

    published_count = publish_pending() if pending_ranges.is_written() else 0
    pending_ranges.replace(_find_pending_ranges(polls, positions.read()))
    published_count += publish_pending()
    log.info("published %d events", published_count)
    return published_count


def publish_pages(
    pages: DataFrame, batch: PollBatch, queue: Queue, positions: Table
) -> int:
    """Publish entries above the saved marks, checkpoint positions and return the message count.

    Messages are sent in order of `publish_no`, a per-poller sequence number that continues across
    runs. Offsets are computed per poll before exploding the entries, so the shuffle operates on
    polls rather than individual events.
    """
    if positions.note().get("batch") == batch.name:
        return 0
    window_args = {"keys": POLLER_KEY, "order": ["poll_seq"], "hot": batch.busy}
    with temporary_steps():
        # Union in each saved position as a seed row that sorts before its poller's polls.
        page_marks = pages.withColumn("mark", max_entry_id())
        page_marks = page_marks.unionByName(positions.read(), allowMissingColumns=True)
        filtered_pages = (
            with_running_aggregate(
                page_marks, "mark_before", MAX, "mark", **window_args
            )
            .withColumn("entries", entries_to_publish())
            .withColumn(
                "published", coalesce("published", array_size("entries"), lit(0))
            )
        )
        pages_with_offsets = materialize(
            with_running_aggregate(
                filtered_pages, "earlier", SUM, "published", **window_args
            )
        )
        published_count = queue.publish(
            _build_numbered_messages(pages_with_offsets), batch.name
        )
        new_positions = pages_with_offsets.groupBy("poller_id").agg(
            F.max(coalesce("poll_seq", "last_poll_seq")).alias("last_poll_seq"),
            F.max("mark").alias("mark"),
            F.sum(coalesce("polls", lit(1))).alias("polls"),
            F.sum("published").alias("published"),
        )
        positions.replace(new_positions, note={"batch": batch.name})
    return published_count


def write_high_water_marks(polls: DataFrame, path: str) -> DataFrame:
    """Append high-water marks for new polls to the table at `path` and return the full table."""
    table = Table(polls.sparkSession, path, _HIGH_WATER_MARKS_SCHEMA)
    with temporary_steps():
        if not table.is_written():
            table.append(compute_high_water_marks(polls))
            return table.read()
        position_aggs = [
            F.max("poll_seq").alias("last_poll_seq"),
            F.max("mark_after").alias("mark"),
        ]
        positions = materialize(table.read().groupBy("poller_id").agg(*position_aggs))
        batch, pending_polls = _load_pending_polls(
            polls, materialize(_find_pending_ranges(polls, positions))
        )
        if batch:
            table.append(
                compute_high_water_marks(pending_polls, positions.drop("last_poll_seq"))
            )
    return table.read()


def _find_pending_ranges(polls: DataFrame, positions: DataFrame) -> DataFrame:
    """Find each poller's range of polls after `last_poll_seq`, without reading page bodies."""
    poller_stats = polls.groupBy("poller_id").agg(
        F.max("poll_seq").alias("until"), F.count("*").alias("polls")
    )
    last_processed = positions.select("poller_id", col("last_poll_seq").alias("after"))
    return poller_stats.join(last_processed, "poller_id", "left").filter(
        "after IS NULL OR after < until"
    )


def _load_pending_polls(
    polls: DataFrame, pending_ranges: DataFrame
) -> tuple[PollBatch | None, DataFrame]:
    """Return the batch metadata (None if nothing is pending) and the polls in `pending_ranges`."""
    checksum, max_seq, max_poll_count, all_checkpointed, min_checkpoint_seq = (
        pending_ranges.agg(
            bit_xor(xxhash64("poller_id", "after", "until")),
            F.max("until"),
            F.max("polls"),
            every(isnotnull("after")),
            F.min("after"),
        ).first()
    )
    if max_seq is None:
        return None, polls.limit(0)
    hot_pollers = HotKeys.from_counts(
        pending_ranges, POLLER_KEY, "polls", largest=max_poll_count
    )
    # Unlike the join, this filter is pushed down to the scan, which skips already processed files.
    recent_polls = (
        polls.filter(col("poll_seq") > min_checkpoint_seq)
        if all_checkpointed
        else polls
    )
    pending_polls = salted_join(
        recent_polls, pending_ranges, POLLER_KEY, hot_pollers
    ).filter("(after IS NULL OR poll_seq > after) AND poll_seq <= until")
    batch_name = f"polls-to-{max_seq}-{checksum % 2**64:016x}"
    return PollBatch(batch_name, hot_pollers), pending_polls.select(*polls.columns)


def _build_numbered_messages(pages_with_offsets: DataFrame) -> DataFrame:
    """Explode pages into messages with a per-poller `publish_no`.

    A range-partitioned sort orders each poller's polls while splitting hot pollers across tasks.
    """
    sorted_pages = pages_with_offsets.filter(array_size("entries") > 0).orderBy(
        "poller_id", "poll_seq"
    )
    return explode_oldest_first(
        sorted_pages, "entries", "poller_id", "poll_seq", "earlier"
    ).select(
        "poller_id",
        (coalesce("earlier", lit(0)) + col("replay_no")).alias("publish_no"),
        "poll_seq",
        "page_pos",
        "event_id",
        *message_columns(),
    )

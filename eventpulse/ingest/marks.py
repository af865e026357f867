"""High-water marks for incremental extraction of page entries.

Event ids increase over time, so each poller only needs to track the highest id it has seen. Any
entry with an integer id can advance the mark, even if it is incomplete and cannot be published.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    greatest,
    lit,
)

from eventpulse.ingest.pages import is_complete, parse_pages
from eventpulse.operators.running import MAX, with_running_aggregate
from eventpulse.operators.skew import HotKeys

POLLER_KEY = ["poller_id"]


def find_hot_pollers(polls: DataFrame) -> HotKeys:
    """Find pollers with too many polls for one task, without reading page bodies."""
    return HotKeys.find(polls, POLLER_KEY)


def with_high_water_marks(
    pages: DataFrame, hot_pollers: HotKeys, saved_marks: DataFrame | None = None
) -> DataFrame:
    """Add `mark_before` and `mark_after`: the poller's highest id before and after each poll.

    Pass `saved_marks` (`poller_id`, `mark`) to resume from a previous run. Each mark is unioned in
    as a seed row that sorts before its poller's polls, avoiding a join on the skewed poller id.
    """
    page_marks = pages.withColumn("mark", max_entry_id())
    if saved_marks is not None:
        page_marks = page_marks.unionByName(saved_marks, allowMissingColumns=True)
    running_marks = with_running_aggregate(
        page_marks,
        "mark_before",
        MAX,
        "mark",
        keys=POLLER_KEY,
        order=["poll_seq"],
        hot=hot_pollers,
    )
    return (
        running_marks.filter(col("poll_seq").isNotNull())
        .withColumn("mark_after", greatest("mark_before", "mark"))
        .drop("mark")
    )


def max_entry_id() -> Column:
    return array_max("entries.id_number")


def is_new(entry: Column) -> Column:
    """Check whether an entry's id exceeds `mark_before`. With no mark, any integer id is new."""
    return coalesce(
        entry["id_number"] > col("mark_before"), entry["id_number"].isNotNull()
    )


def entries_to_publish() -> Column:
    """Return a page's new, complete entries. Needs `mark_before` from `with_high_water_marks`."""
    return F.filter("entries", lambda entry: is_new(entry) & is_complete(entry))


def compute_high_water_marks(
    polls: DataFrame, saved_marks: DataFrame | None = None
) -> DataFrame:
    """Return total and new entry counts and high-water marks per poll, including failed polls."""

    def count_entries(entries: Column | str) -> Column:
        return coalesce(array_size(entries), lit(0)).cast("bigint")

    entry_ids = arrays_zip(col("entries.id_number").alias("id_number"))
    pages = parse_pages(polls).withColumn("entries", entry_ids)
    return with_high_water_marks(pages, find_hot_pollers(polls), saved_marks).select(
        "poll_seq",
        "poller_id",
        count_entries("entries").alias("entry_count"),
        count_entries(F.filter("entries", is_new)).alias("new_count"),
        "mark_before",
        "mark_after",
    )

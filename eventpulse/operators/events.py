"""Common row filters for jobs that read the event archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventpulse.functions.names import is_known_name


def timed(events: DataFrame) -> DataFrame:
    """Return the events with a non-null `event_time`."""
    return events.filter(col("event_time").isNotNull())


def filter_attributed_events(events: DataFrame) -> DataFrame:
    """Return the events with both a known actor and a known repo."""
    return events.filter(is_known_name("actor_login") & is_known_name("repo_name"))


def links(events: DataFrame) -> DataFrame:
    """Return the distinct (`actor_login`, `repo_name`) pairs of attributed events."""
    return (
        filter_attributed_events(events).select("actor_login", "repo_name").distinct()
    )

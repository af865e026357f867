"""Insert-only registry of the first-seen timestamp of each repo name."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from eventpulse.operators.lineage import materialize
from eventpulse.operators.lookup import lookup_with_pushdown, filter_by_keys
from eventpulse.settings import utc
from eventpulse.sources import schemas
from eventpulse.sources.table import Table

log = logging.getLogger(__name__)

_REGISTRY_KEYS = ["repo_name"]


def registry_table(spark: SparkSession, path: str) -> Table:
    """Return the registry table.

    It is partitioned by first-seen month for time range scans and sorted by name for key lookups.
    """
    layout = {
        "time_column": "first_seen_at",
        "period": "month",
        "order": _REGISTRY_KEYS,
    }
    return Table(spark, path, schemas.REGISTRY, keys=_REGISTRY_KEYS, **layout)


def lookup_first_seen(registry: Table, repo_names: DataFrame) -> DataFrame:
    """Return each distinct `repo_name` with its first-seen timestamp, or null if unregistered."""
    lookup_keys = materialize(repo_names.select(*_REGISTRY_KEYS).distinct())
    matches = lookup_with_pushdown(registry.read(), lookup_keys, _REGISTRY_KEYS)
    return earliest(matches.unionByName(lookup_keys, allowMissingColumns=True))


def to_registry_entries(events: DataFrame) -> DataFrame:
    """Return one registry row per timestamped event.

    As in the streaming job, `first_seen_at` is the arrival time rather than the event time.
    """
    timestamped_events = events.filter(col("event_time").isNotNull())
    return timestamped_events.select(
        "repo_name", col("received_at").alias("first_seen_at")
    )


def earliest(entries: DataFrame) -> DataFrame:
    return entries.groupBy("repo_name").agg(
        F.min("first_seen_at").alias("first_seen_at")
    )


def extend_registry(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the registry with unregistered repos from `entries` added and flagged by `is_new`.

    A registered repo keeps its timestamp even if `entries` contains an earlier one.
    """
    existing = registry.withColumnRenamed("first_seen_at", "registered_at")
    return (
        existing.unionByName(entries, allowMissingColumns=True)
        .groupBy("repo_name")
        .agg(
            coalesce(F.min("registered_at"), F.min("first_seen_at")).alias(
                "first_seen_at"
            ),
            F.min("registered_at").isNull().alias("is_new"),
        )
    )


def find_new_repos(
    registry: DataFrame, entries: DataFrame, since: datetime
) -> DataFrame:
    """Return the rows from `extend_registry` that were first seen at or after `since`.

    Only repos with an entry in that range can qualify. These candidates are found with predicate
    pushdown, and older rows are filtered to them before aggregation.
    """
    is_recent = col("first_seen_at") >= utc(since)
    recent_entries = registry.unionByName(entries).filter(is_recent)
    candidates = materialize(recent_entries.select(*_REGISTRY_KEYS).distinct())
    filtered_inputs = (
        filter_by_keys(df, candidates, _REGISTRY_KEYS) for df in (registry, entries)
    )
    return extend_registry(*filtered_inputs).filter(is_recent)


def register_repos(registry: Table, events: DataFrame) -> int:
    """Insert unregistered repos from `events` into the registry and return the number inserted."""
    inserted_count = registry.insert_missing(earliest(to_registry_entries(events)))
    log.info("registered %d new repos", inserted_count)
    return inserted_count

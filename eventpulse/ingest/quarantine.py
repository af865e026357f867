"""Validate queue messages and quarantine invalid ones for investigation."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from eventpulse.ingest.messages import DECODED_COLUMNS, decode
from eventpulse.sources.table import Table, write_tables
from eventpulse.sources.versions import WriteMode

log = logging.getLogger(__name__)

_POSITION_COLUMNS = ["partition_no", "msg_offset", "enqueued_at"]
_OUTPUT_COLUMNS = {
    "clean": [*_POSITION_COLUMNS, *DECODED_COLUMNS],
    "quarantine": [*_POSITION_COLUMNS, "reason", "msg_key", "msg_value"],
}


class ValidationResult(NamedTuple):
    clean: DataFrame
    quarantined: DataFrame


def quarantine_reason() -> Column:
    """Return the first validation failure for a decoded message, or null if it is valid."""
    return (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "no_value")
        .when(~col("is_object"), "not_json_object")
        .when(col("event_id").isNull(), "missing_id")
        .when(col("event_type").isNull(), "missing_type")
        .when(col("created_at").isNull(), "missing_created_at")
        .when(col("event_time").isNull(), "bad_created_at")
        .when(
            ~col("msg_key").eqNullSafe(col("event_type").cast("binary")), "key_mismatch"
        )
    )


def validate_and_route_messages(
    messages: DataFrame, output_dir: str
) -> ValidationResult:
    """Write decoded valid messages to `clean` and raw invalid messages to `quarantine`."""
    is_invalid = col("reason").isNotNull()
    validated = (
        decode(messages)
        .withColumn("reason", quarantine_reason())
        .withColumns(
            {name: when(is_invalid, col(name)) for name in ("msg_key", "msg_value")}
        )
    )
    tables = {
        name: Table(
            messages.sparkSession,
            f"{output_dir}/{name}",
            validated.select(columns).schema,
        )
        for name, columns in _OUTPUT_COLUMNS.items()
    }
    target_table = when(is_invalid, "quarantine").otherwise("clean")
    log.info(
        "screened messages: %s",
        write_tables(tables, validated, WriteMode.REPLACE, target_table),
    )
    return ValidationResult(tables["clean"].read(), tables["quarantine"].read())

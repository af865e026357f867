"""Queue message serialization: the key is the event type, the value a JSON object of five strings.

All functions support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, try_validate_utf8

from eventpulse.functions.clock import format_iso, parse_iso
from eventpulse.functions.parsing import evaluate_once, with_parsed_json
from eventpulse.sources.schemas import MESSAGE_VALUE

# Maps payload fields to column names, in serialization order.
FIELD_COLUMNS = {
    "id": "event_id",
    "type": "event_type",
    "actor_login": "actor_login",
    "repo_name": "repo_name",
    "created_at": "created_at",
}
DECODED_COLUMNS = [*FIELD_COLUMNS.values(), "event_time"]


def message_columns() -> list[Column]:
    """Serialize an event to `msg_key` and `msg_value` strings. Null fields become JSON null."""
    fields = struct(
        *(col(column).alias(field) for field, column in FIELD_COLUMNS.items())
    )
    payload = to_json(fields, {"ignoreNullFields": "false"})
    return [col("event_type").alias("msg_key"), payload.alias("msg_value")]


def encode_archive(events: DataFrame) -> DataFrame:
    """Encode archived events as messages, dropping those with a null id, type or event time."""
    return (
        events.dropna(subset=["event_id", "event_type", "event_time"])
        .withColumn("created_at", format_iso("event_time"))
        .select("event_id", "created_at", *message_columns())
    )


def decode_message_value() -> Column:
    """Decode `msg_value` to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def decode(messages: DataFrame) -> DataFrame:
    """Add `DECODED_COLUMNS` and `is_object` to every message.

    Unless the value is one complete JSON object in UTF-8, `is_object` is false and the decoded
    columns are null. `event_time` is also null if `created_at` is not a valid timestamp.
    """
    payload = col("_value")
    return (
        with_parsed_json(messages, "_value", decode_message_value(), MESSAGE_VALUE)
        .withColumns(
            {column: payload[field] for field, column in FIELD_COLUMNS.items()}
        )
        .withColumn("event_time", evaluate_once(parse_iso(col("created_at"))))
        .withColumn("is_object", payload.isNotNull())
        .drop("_value")
    )


def decode_timestamped_events(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode messages and keep those with a valid event time, even if other fields are null."""
    return (
        decode(messages)
        .filter(col("event_time").isNotNull())
        .select(*DECODED_COLUMNS, *passthrough_cols)
    )

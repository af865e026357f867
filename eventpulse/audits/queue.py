"""Queue audits: partition skew and producer schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
)

from eventpulse.functions.clock import MINUTE, floor_time
from eventpulse.functions.parsing import with_parsed_json
from eventpulse.ingest.messages import FIELD_COLUMNS, decode_message_value


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's message count, bytes, traffic share and key stats per minute."""
    minute = floor_time("enqueued_at", MINUTE).alias("minute_start")
    per_key = messages.groupBy(minute, "partition_no", "msg_key").agg(
        count("*").alias("key_messages"),
        F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("key_bytes"),
    )
    per_partition = per_key.groupBy("minute_start", "partition_no").agg(
        F.sum("key_messages").alias("messages"),
        F.sum("key_bytes").alias("value_bytes"),
        count("*").alias("distinct_keys"),
        F.max("key_messages").alias("top_key_messages"),
    )
    share = col("messages") / F.sum("messages").over(Window.partitionBy("minute_start"))
    return per_partition.select(
        "minute_start",
        "partition_no",
        "messages",
        "value_bytes",
        share.alias("share"),
        "distinct_keys",
        "top_key_messages",
    )


def compute_field_usage(messages: DataFrame) -> DataFrame:
    """Profile each top-level message field: occurrences, nulls, and first and last enqueue time.

    Fields that are not `declared` are ignored during decoding.
    """
    return (
        with_parsed_json(
            messages, "fields", decode_message_value(), "map<string, string>"
        )
        .select("enqueued_at", explode("fields").alias("field_name", "value"))
        .groupBy("field_name")
        .agg(
            col("field_name").isin(*FIELD_COLUMNS).alias("declared"),
            count("*").alias("occurrences"),
            count_if(col("value").isNull()).alias("null_values"),
            F.min("enqueued_at").alias("first_enqueued_at"),
            F.max("enqueued_at").alias("last_enqueued_at"),
        )
    )

"""Helpers to start and await streaming queries and report micro-batch metrics."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventpulse.operators.lineage import temporary_steps
from eventpulse.session import configured, is_local
from eventpulse.settings import StreamSettings
from eventpulse.sources.files import PARQUET_TIMESTAMP_OPTIONS, Folder
from eventpulse.streaming.watermark import log_lateness

log = logging.getLogger(__name__)

# RocksDB keeps the state of a large backlog off-heap. Row count tracking costs a read per write.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For queries that only emit rows on new input, state eviction can wait until the next batch.
NO_IDLE_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Update-mode queries have a single stateful operator. Disabling allowMultiple closes a window as
# soon as the watermark passes it, rather than one batch later.
_UPDATE_OPTIONS = {
    **NO_IDLE_BATCHES,
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}

# On a mounted filesystem, Spark's default checkpoint file manager spawns several processes per
# rename, and Hadoop already writes a checksum alongside every file.
_MOUNTED_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class BatchReport(NamedTuple):
    """Write metrics for one micro-batch and one output. `offered` counts the rows submitted."""

    output: str
    batch_id: int
    offered: int
    inserted: int = 0
    modified: int = 0
    new_repos: int = 0


Reporter = Callable[[BatchReport], None]


def log_report(report: BatchReport) -> None:
    log.info(
        "%s, batch %d: %d rows offered, %d inserted, %d modified, %d new repos", *report
    )


def start_updates(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    progress_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start an update-mode query passing each batch to `write_batch`, which must be idempotent."""

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            write_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(write_and_clean_up)
    return _start_query(
        df.sparkSession, writer, progress_dir, settings, _UPDATE_OPTIONS
    )


def start_appends(
    df: DataFrame,
    path: str,
    progress_dir: str,
    settings: StreamSettings,
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that appends finalized rows to a Parquet table exactly once."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start_query(df.sparkSession, writer, progress_dir, settings, options or {})


@contextmanager
def all_or_none() -> Iterator[list[StreamingQuery]]:
    """Yield a list for tracking started queries, and stop them all if the block raises."""
    started_queries: list[StreamingQuery] = []
    try:
        yield started_queries
    except BaseException:
        for query in started_queries:
            query.stop()
        raise


def checkpoint_path(progress_dir: str) -> str:
    return f"{progress_dir}/checkpoint"


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[None]:
    """Stop all `queries` on exit and log how many late rows they dropped."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()
            log_lateness(query)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging late-data warnings per batch.

    If one fails, stop the others and propagate its exception.
    """
    with stopping(queries):
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(0.5)
            ]
            for query in active_queries:
                log_lateness(query)


def await_caught_up(query: StreamingQuery) -> None:
    """Block until `query` has processed all data currently available in its source.

    `processAllAvailable` is called twice because the first call can return early, based on a
    source poll that started before the latest data arrived.
    """
    query.processAllAvailable()
    query.processAllAvailable()
    log_lateness(query)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress_dir: str,
    settings: StreamSettings,
    options: Mapping[str, str],
) -> StreamingQuery:
    """Start the query, setting options only temporarily since it copies the config at startup."""
    if settings.trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.trigger)
    with configured(spark, {**_get_default_options(spark, progress_dir), **options}):
        return writer.option(
            "checkpointLocation", checkpoint_path(progress_dir)
        ).start()


def _get_default_options(spark: SparkSession, progress_dir: str) -> dict[str, str]:
    """Return streaming defaults for options not already set on the session."""
    defaults = {**PARQUET_TIMESTAMP_OPTIONS, **_STATE_OPTIONS}
    if Folder(spark, progress_dir).is_mounted():
        defaults.update(_MOUNTED_CHECKPOINT_OPTIONS)
    if is_local(spark):
        # Every partition has a state store, and Spark's default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }

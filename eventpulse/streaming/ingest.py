"""Streaming ingestion: publish new events as polls arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventpulse.ingest.pages import parse_pages
from eventpulse.ingest.publish import PollBatch, get_position_table, publish_pages
from eventpulse.operators.lineage import cached
from eventpulse.settings import StreamSettings
from eventpulse.sources.queue import Queue
from eventpulse.streaming.runner import BatchReport, Reporter, log_report, start_updates


def start_ingest(
    polls: DataFrame,
    queue: Queue,
    progress_dir: str,
    settings: StreamSettings = StreamSettings(),
    *,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Publish new entries from a stream of polls, which must arrive in order for each poller.

    The only state between batches is one row per poller, in a table next to the checkpoint. Each
    batch is published before its positions are committed. If it is replayed between those steps,
    a folder queue detects the duplicate by its polls; after the commit, the position table does.
    """
    positions = get_position_table(polls.sparkSession, progress_dir)

    def write_batch(pages: DataFrame, batch_id: int) -> None:
        with cached(pages):
            num_published = publish_pages(pages, PollBatch.of(pages), queue, positions)
        report(
            BatchReport(
                "queue", batch_id, offered=num_published, inserted=num_published
            )
        )

    return start_updates(parse_pages(polls), write_batch, progress_dir, settings)

"""Test how streaming jobs handle restarts, late events and replayed batches."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from eventpulse.ingest.messages import decode, decode_timestamped_events
from eventpulse.reports.categories import (
    CODE,
    FORK,
    OTHER,
    PULL_REQUEST,
    default_categories,
)
from eventpulse.session import configured
from eventpulse.settings import BACKLOG_SETTINGS
from eventpulse.sources import schemas
from eventpulse.sources.queue import FolderQueue, stream_parquet
from eventpulse.sources.table import Table
from eventpulse.stats.store import StatsStore
from eventpulse.stats.windows import ACTOR, EVENT_TYPE, KINDS, REPO, count_by_window
from eventpulse.streaming import counts, dedupe, queries
from eventpulse.streaming.alerts import RateAlerts
from eventpulse.streaming.forks import ForkMatcher
from eventpulse.streaming.ingest import start_ingest
from eventpulse.streaming.replay import IMMEDIATE_TRIGGER_SETTINGS
from eventpulse.streaming.runner import (
    BatchReport,
    await_all,
    await_caught_up,
    checkpoint_path,
    stopping,
)
from eventpulse.streaming.sessions import SessionizationJob
from eventpulse.streaming.trending import LiveTrending
from tests.duck import to_sorted_rows
from tests.rows import (
    at,
    write_stream_file,
    message,
    make_poll_from_ids,
    make_raw_message,
)


class StreamHarness:
    """Write input files to a stream's source directory and restart the stream for each batch."""

    def __init__(self, spark, base_dir: Path):
        self.inbox = base_dir / "inbox"
        self.queue = FolderQueue(spark, str(self.inbox))
        self.output = str(base_dir / "output")
        self.progress = str(base_dir / "progress")

    def run(self, start_stream, *rows: dict, schema: str = schemas.MESSAGES):
        write_stream_file(self.inbox, schema, rows)
        await_all(stream := start_stream())
        return stream

    def repeat_last_batch(self, start_stream) -> None:
        """Replay the last batch, simulating a crash between the sink write and checkpoint commit."""
        commits_dir = Path(checkpoint_path(self.progress), "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.strip(".").partition(".")[0] == str(last_batch_id):
                path.unlink()
        await_all(start_stream())


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def fail(*_):
    raise RuntimeError("made-up failure")


def test_stats_resume_open_windows_drop_late_events_and_replay_idempotently(
    spark, rig, caplog
):
    store, reports = StatsStore(spark, rig.output), []
    clock = iter(map(at, ["12:00", "12:01", "12:02"])).__next__

    def start_stream():
        return counts.start_stats(
            rig.queue,
            store,
            rig.progress,
            BACKLOG_SETTINGS,
            KINDS,
            clock=clock,
            report=reports.append,
        )

    rig.run(start_stream, message("10:00"), message("10:01"), message("10:03"))
    with caplog.at_level(logging.WARNING):
        stream = rig.run(
            start_stream,
            message("10:00:59"),
            message("10:01"),
            message("10:03", repo=None),
        )
    rig.repeat_last_batch(start_stream)

    assert to_sorted_rows(store.read(REPO).drop("window_end")) == [
        (at("10:00"), "acme/api", 1),
        (at("10:01"), "acme/api", 2),
        (at("10:03"), None, 1),
        (at("10:03"), "acme/api", 1),
    ]
    assert to_sorted_rows(store.registry.read()) == [
        (None, at("12:01")),
        ("acme/api", at("12:00")),
    ]
    assert reports == [
        BatchReport(EVENT_TYPE, 0, offered=3, inserted=3),
        BatchReport(REPO, 0, offered=3, inserted=3, new_repos=1),
        BatchReport(ACTOR, 0, offered=3, inserted=3),
        BatchReport(EVENT_TYPE, 1, offered=2, modified=2),
        BatchReport(REPO, 1, offered=2, inserted=1, modified=1, new_repos=1),
        BatchReport(ACTOR, 1, offered=2, modified=2),
        *(BatchReport(kind, 1, offered=2) for kind in KINDS),
    ]
    assert "batch 1: dropped 3 late rows" in caplog.text
    assert stream.lastProgress.stateOperators[0].numRowsRemoved == 3


def test_running_stream_warns_on_late_rows_and_watermark_ahead_of_queue(
    spark, rig, caplog
):
    table = counts.count_table(spark, rig.output, "repo_name")
    write_stream_file(
        rig.inbox,
        schemas.MESSAGES,
        [message("10:00", created_at="9999-12-31T23:00:00Z")],
    )
    stream = counts.start_repo_counts(
        rig.queue, table, rig.progress, IMMEDIATE_TRIGGER_SETTINGS
    )
    with stopping([stream]):
        await_caught_up(stream)
        assert "ahead of the queue" not in caplog.text
        write_stream_file(rig.inbox, schemas.MESSAGES, [message("10:01")])
        await_caught_up(stream)
        assert (
            "dropped 1 late rows" in caplog.text and "ahead of the queue" in caplog.text
        )


@pytest.mark.parametrize(
    ("query", "time"),
    [
        (queries.stream_stats_job, "window_start"),
        (queries.stream_category_stats, "window_start"),
        (queries.stream_dedupe_events, "event_time"),
        (queries.stream_contributor_sessions, "session_start"),
        (queries.stream_fork_to_pull_request, "forked_at"),
        (queries.stream_actor_rate_alerts, "episode_start"),
    ],
)
def test_first_batch_accepts_extreme_valid_timestamps(spark, record, query, time):
    timestamps = [
        "0001-01-01T00:00:00+05:00",
        "1969-12-31T10:00:00Z",
        "1970-01-01T00:00:00Z",
        "2025-03-20T10:00:00Z",
        "9999-12-31T23:59:00-05:00",
    ]
    event_types = [FORK, PULL_REQUEST] * 10
    data = record(
        messages=[
            message("10:00", kind, created_at=ts)
            for ts in timestamps
            for kind in event_types
        ]
    )
    input_times_df = (
        decode_timestamped_events(data.messages)
        .select(unix_seconds("event_time"))
        .distinct()
    )
    output_times_df = query(spark, data.folder).select(unix_seconds(time)).distinct()
    assert to_sorted_rows(output_times_df) == to_sorted_rows(
        input_times_df
    ) and input_times_df.count() == len(timestamps)


def test_custom_duration_windows_align_with_batch_windows(spark, rig):
    store = StatsStore(spark, rig.output)
    settings = replace(BACKLOG_SETTINGS, window="17 minutes")
    rig.run(
        lambda: counts.start_stats(rig.queue, store, rig.progress, settings, [ACTOR]),
        message("10:00"),
    )
    expected_df = count_by_window(
        decode_timestamped_events(rig.queue.read()), [ACTOR], settings.window
    )
    assert to_sorted_rows(store.read_all()) == to_sorted_rows(expected_df)


def test_sliding_window_totals_resume_after_restart(spark, rig):
    table = counts.count_table(spark, rig.output, "repo_name")
    settings = replace(BACKLOG_SETTINGS, window="10 minutes")

    def start_stream():
        return counts.start_repo_counts(
            rig.queue, table, rig.progress, settings, slide="5 minutes"
        )

    rig.run(start_stream, message("10:04"))
    rig.run(start_stream, message("10:06"))
    rig.repeat_last_batch(start_stream)
    assert to_sorted_rows(table.read().select("window_start", "event_count")) == [
        (at("09:55"), 1),
        (at("10:00"), 2),
        (at("10:05"), 1),
    ]


def test_batch_of_malformed_messages_writes_no_files(spark, rig):
    store = StatsStore(spark, rig.output)
    # The malformed messages are synthetic test data.
    malformed_messages = [
        make_raw_message(b"\xff"),
        make_raw_message(None),
        message("10:00", created_at="soon"),
    ]
    rig.run(
        lambda: counts.start_stats(
            rig.queue, store, rig.progress, BACKLOG_SETTINGS, KINDS
        ),
        *malformed_messages,
    )
    assert not any(path.is_file() for path in Path(rig.output).rglob("*"))


def test_stream_failure_stops_other_streams(spark, rig):
    def start_stream(name, **options):
        table = counts.count_table(spark, f"{rig.output}/{name}", "repo_name")
        checkpoint_root = f"{rig.progress}/{name}"
        return counts.start_repo_counts(
            rig.queue, table, checkpoint_root, IMMEDIATE_TRIGGER_SETTINGS, **options
        )

    write_stream_file(rig.inbox, schemas.MESSAGES, [message("10:00")])
    healthy_stream = start_stream("healthy")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_all(healthy_stream, start_stream("failing", report=fail))
    assert not healthy_stream.isActive


def test_stats_startup_failure_leaves_no_active_streams(spark, rig):
    Path(rig.progress).mkdir()
    Path(rig.progress, "names").write_text("a file where a folder is needed")
    with pytest.raises(Py4JJavaError):
        counts.start_all_stats(rig.queue, StatsStore(spark, rig.output), rig.progress)
    assert not spark.streams.active


def test_category_counts_resume_after_restart(spark, rig):
    table = counts.count_table(spark, rig.output, "category")
    categories_df = default_categories(spark)

    def start_stream():
        return counts.start_category_stats(
            rig.queue, categories_df, table, rig.progress, BACKLOG_SETTINGS
        )

    rig.run(start_stream, message("10:00"), message("10:00", None))
    rig.run(start_stream, message("10:00:30"))
    assert to_sorted_rows(table.read().select("category", "event_count")) == [
        (CODE, 2),
        (OTHER, 1),
    ]


def test_ingest_publishes_exactly_once_across_failures(spark, rig, monkeypatch):
    queue = FolderQueue(spark, rig.output)

    def start_stream():
        polls_df = stream_parquet(spark, str(rig.inbox), schemas.POLLS)
        return start_ingest(polls_df, queue, rig.progress, BACKLOG_SETTINGS)

    rig.run(
        start_stream,
        make_poll_from_ids(2, 1),
        make_poll_from_ids(7, poller=2),
        schema=schemas.POLLS,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", fail)
        rig.run(start_stream, make_poll_from_ids(3, 2), schema=schemas.POLLS)
    rig.run(
        start_stream,
        make_poll_from_ids(4, 3),
        make_poll_from_ids(8, 4, poller=2),
        schema=schemas.POLLS,
    )
    rig.repeat_last_batch(start_stream)
    assert [
        row[0] for row in to_sorted_rows(decode(queue.read()).select("event_id"))
    ] == list("123478")


def test_ingest_loses_no_events_after_checkpoint_loss(spark, rig):
    queue = FolderQueue(spark, rig.output)
    for run_number in (1, 2):
        write_stream_file(rig.inbox, schemas.POLLS, [make_poll_from_ids(run_number)])
        polls_df = stream_parquet(spark, str(rig.inbox), schemas.POLLS)
        await_all(
            start_ingest(
                polls_df, queue, f"{rig.progress}/{run_number}", BACKLOG_SETTINGS
            )
        )
    assert to_sorted_rows(decode(queue.read()).select("event_id").distinct()) == [
        ("1",),
        ("2",),
    ]


def test_deduplication_state_persists_across_restarts_and_expires(spark, rig):
    state_metrics_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }

    def start_stream():
        with configured(spark, state_metrics_conf):
            return dedupe.start_dedupe(
                rig.queue, rig.output, rig.progress, BACKLOG_SETTINGS
            )

    rig.run(
        start_stream,
        message("10:00", id="1"),
        message("10:00", id=1),
        message("10:01:50", id="2"),
    )
    rig.run(start_stream, message("10:00", id="1"), message("10:30", id="3"))
    stream = rig.run(start_stream, message("10:30", id="3"))
    deduplicated_df = dedupe.read_unique_events(spark, rig.output).select("event_id")
    assert to_sorted_rows(deduplicated_df) == [("1",), ("2",), ("3",)]
    assert stream.lastProgress.stateOperators[0].numRowsTotal == 1


def test_session_spans_batches_and_is_written_once(spark, rig):
    job = SessionizationJob(spark, rig.output, rig.progress)

    def start_stream():
        return job.start(rig.queue, BACKLOG_SETTINGS)

    rig.run(
        start_stream,
        message("09:00"),
        message("09:10", FORK),
        message("09:10", actor="unknown"),
    )
    assert job.closed().isEmpty()
    rig.run(
        start_stream, message("09:40"), message("10:10:00.000001"), message("10:20")
    )
    rig.repeat_last_batch(start_stream)
    assert to_sorted_rows(job.closed()) == [("ann", at("09:00"), at("09:40"), 3, 2)]
    assert to_sorted_rows(job.still_open()) == [
        ("ann", at("10:10:00.000001"), at("10:20"), 2, 2)
    ]


def test_fork_matcher_joins_across_batches_in_either_order_and_evicts_old_state(
    spark, rig
):
    job = ForkMatcher(spark, rig.output, rig.progress)

    def start_stream():
        return job.start(rig.queue, BACKLOG_SETTINGS)

    rig.run(
        start_stream,
        message("09:00", FORK, "just in time"),
        message("09:00", FORK, "too slow"),
        message("10:00", PULL_REQUEST, "overtaken"),
    )
    rig.run(
        start_stream,
        message("10:00", PULL_REQUEST, "just in time"),
        message("10:00:01", PULL_REQUEST, "too slow"),
        message("09:59", FORK, "overtaken"),
    )
    rig.run(
        start_stream,
        message("09:59:30", PULL_REQUEST, "overtaken"),
        message("12:00", FORK),
    )
    rig.repeat_last_batch(start_stream)
    assert to_sorted_rows(job.read().drop("repo_name")) == [
        ("just in time", at("09:00"), at("10:00")),
        ("overtaken", at("09:59"), at("09:59:30")),
    ]
    assert job.recent.read().count() == 1


def test_rate_alert_episodes_extend_and_merge_into_single_alert(spark, rig):
    job = RateAlerts(spark, rig.output, rig.progress)

    def start_stream():
        return job.start(rig.queue, BACKLOG_SETTINGS, threshold=2)

    rig.run(
        start_stream,
        *map(message, ["09:00", "09:58", "09:59", "10:01"] * 2),
        message("10:00"),
    )
    assert job.read().count() == 3
    rig.run(start_stream, message("10:00"), *map(message, ["10:02"] * 3))
    rig.repeat_last_batch(start_stream)
    assert to_sorted_rows(job.read()) == [
        ("ann", at("09:00"), at("09:01"), 2, 2),
        ("ann", at("09:58"), at("10:03"), 11, 3),
    ]


def test_live_trending_advances_with_enqueue_time_and_evicts_old_windows(spark, rig):
    job = LiveTrending(spark, rig.output, rig.progress)

    def start_stream():
        return job.start(rig.queue, BACKLOG_SETTINGS)

    rig.run(start_stream, message("10:00", repo="old"), message("10:20", repo="steady"))
    assert to_sorted_rows(job.read()) == [(1, at("10:20"), "steady", 1, 0, True)]
    rig.run(
        start_stream,
        message("10:25", repo="steady"),
        make_raw_message(None, enqueued="10:40:30"),
    )
    rig.repeat_last_batch(start_stream)
    assert to_sorted_rows(job.read()) == [(1, at("10:40"), "steady", 1, 1, False)]
    assert job.minutes.read().count() == 2

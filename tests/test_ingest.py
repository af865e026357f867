import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when

from eventpulse.ingest import queries, sql
from eventpulse.ingest.archive import get_archive_table, merge_into_archive
from eventpulse.ingest.marks import compute_high_water_marks
from eventpulse.ingest.messages import decode
from eventpulse.ingest.publish import publish_new_events
from eventpulse.ingest.quarantine import validate_and_route_messages
from eventpulse.session import configured
from eventpulse.settings import BACKLOG_SETTINGS
from eventpulse.sources.queue import FolderQueue
from eventpulse.streaming.ingest import start_ingest
from eventpulse.streaming.runner import await_all
from tests.duck import assert_matches_sql, parametrize_queries, to_sorted_rows
from tests.rows import (
    at,
    entry,
    event,
    message,
    make_poll,
    make_poll_from_ids,
    make_raw_message,
)


@parametrize_queries(
    {
        queries.ingest_polls_to_queue: sql.PUBLISHED_MESSAGES,
        queries.scheduled_ingest_runs: sql.INGEST_PROGRESS_BY_RUN,
        queries.normalize_pages: sql.NORMALIZED_PAGES,
        queries.poll_high_water_marks: sql.HIGH_WATER_MARKS,
        queries.encode_messages: sql.ENCODED_MESSAGES,
        queries.decode_messages: sql.DECODED_MESSAGES,
        queries.quarantine_messages: sql.QUARANTINED_MESSAGES,
        queries.archive_queue_events: sql.MERGED_ARCHIVE,
    }
)
def test_query_matches_reference_sql(spark, data, query, sql):
    assert_matches_sql(query(spark, data.folder), sql, data.folder)


def get_published_ids(data, output_dir=None) -> list[int]:
    messages_df = queries.ingest_polls_to_queue(data.spark, data.folder, output_dir)
    rows = to_sorted_rows(messages_df.select("publish_no", "event_id"))
    assert [publish_no for publish_no, _ in rows] == list(range(1, len(rows) + 1))
    return [int(event_id) for _, event_id in rows]


def test_publishes_ids_above_high_water_mark_oldest_first_with_duplicates(record):
    polls = [
        make_poll_from_ids(9, 8),
        make_poll_from_ids(11, 10, 9),
        make_poll_from_ids(10, 12, 12),
    ]
    assert get_published_ids(record(polls=polls)) == [8, 9, 10, 11, 12, 12]


def test_high_water_mark_advances_on_malformed_entry_but_not_failed_poll(record):
    polls = [
        make_poll([entry(5, type=None), entry(1)]),
        make_poll([entry(9)], status=503),
        make_poll_from_ids(6, 4),
    ]
    assert get_published_ids(record(polls=polls)) == [1, 6]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-5, 120), max_size=5), min_size=3, max_size=12))
def test_publishes_ids_greater_than_all_ids_on_earlier_pages(record, pages):
    expected = [
        event_id
        for index, page in enumerate(pages)
        for event_id in page[::-1]
        if all(
            event_id > seen_id
            for earlier_page in pages[:index]
            for seen_id in earlier_page
        )
    ]
    assert (
        get_published_ids(record(polls=[make_poll_from_ids(*page) for page in pages]))
        == expected
    )


def test_high_water_marks_resume_from_previous_run(spark, record):
    saved_marks_df = spark.sql("SELECT 1L AS poller_id, 5L AS mark")
    marks_df = compute_high_water_marks(
        record(
            polls=[make_poll_from_ids(6, 5), make_poll_from_ids(6, 5, poller=2)]
        ).polls,
        saved_marks_df,
    )
    assert to_sorted_rows(marks_df.drop("poll_seq")) == [
        (1, 2, 1, 5, 6),
        (2, 2, 2, None, 6),
    ]


def test_malformed_entry_does_not_affect_other_entries(spark, record):
    # The malformed entries are synthetic test data.
    page = [
        entry(4, actor="ann"),
        7,
        entry(3, actor={"login": ""}),
        None,
        entry(2, actor=None),
    ]
    normalized_df = queries.normalize_pages(
        spark, record(polls=[make_poll(page)]).folder
    )
    assert to_sorted_rows(
        normalized_df.select("page_pos", "replay_no", "actor_login", "repo_name")
    ) == [
        (0, 3, "unknown", "acme/api"),
        (2, 2, "", "acme/api"),
        (4, 1, "unknown", "acme/api"),
    ]


def test_publish_returns_event_count_and_is_idempotent(spark, record, tmp_path):
    queue = FolderQueue(spark, f"{tmp_path}/queue")
    progress_dir = f"{tmp_path}/progress"
    polls_df = record(polls=[make_poll_from_ids(2, 1), make_poll_from_ids(3, 2)]).polls
    assert [publish_new_events(polls_df, queue, progress_dir) for _ in range(2)] == [
        3,
        0,
    ]
    assert to_sorted_rows(decode(queue.read()).select("event_id")) == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_incremental_run_publishes_and_updates_marks_for_new_polls_only(
    spark, record, tmp_path
):
    polls = [
        make_poll_from_ids(2, 1),
        make_poll_from_ids(3, 2),
        make_poll_from_ids(4, 3),
    ]
    for data in (record(polls=polls[:2]), record(polls=polls)):
        published_ids = get_published_ids(data, f"{tmp_path}/queue")
        marks_df = queries.poll_high_water_marks(
            spark, data.folder, f"{tmp_path}/marks"
        )
    assert published_ids == [1, 2, 3, 4]
    assert_matches_sql(marks_df, sql.HIGH_WATER_MARKS, data.folder)


def test_does_not_reread_pages_from_previous_runs(spark, record, tmp_path):
    queue = FolderQueue(spark, f"{tmp_path}/queue")
    progress_dir = f"{tmp_path}/progress"
    old_poll = make_poll_from_ids(2, 1)
    new_poll = make_poll_from_ids(3, 2)
    publish_new_events(record(polls=[old_poll]).polls, queue, progress_dir)
    is_old = col("poll_seq") == old_poll["poll_seq"]
    body = when(is_old, raise_error("made-up failure")).otherwise(col("body"))
    polls_df = record(polls=[old_poll, new_poll]).polls.withColumn("body", body)
    assert publish_new_events(polls_df, queue, progress_dir) == 1


def test_retry_with_new_polls_after_post_publish_failure_creates_no_duplicates(
    record, tmp_path, monkeypatch
):
    def publish_then_fail(*args):
        monkeypatch.undo()
        FolderQueue.publish(*args)
        raise RuntimeError("made-up failure")

    polls = [make_poll_from_ids(2, 1), make_poll_from_ids(3, 2)]
    monkeypatch.setattr(FolderQueue, "publish", publish_then_fail)
    with pytest.raises(RuntimeError, match="made-up failure"):
        get_published_ids(record(polls=polls[:1]), str(tmp_path))
    assert get_published_ids(record(polls=polls), str(tmp_path)) == [1, 2, 3]


@pytest.mark.usefixtures("split_small_keys")
@pytest.mark.parametrize("continuous", [False, True])
def test_offsets_preserve_event_order_when_skewed_poller_spans_tasks(
    spark, record, tmp_path, continuous
):
    queue = FolderQueue(spark, f"{tmp_path}/queue")
    progress_dir = f"{tmp_path}/progress"
    data = record(
        polls=[
            make_poll_from_ids(event_id + 1, event_id) for event_id in range(0, 200, 2)
        ]
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        if continuous:
            await_all(
                start_ingest(data.poll_stream, queue, progress_dir, BACKLOG_SETTINGS)
            )
        else:
            publish_new_events(data.polls, queue, progress_dir)
    rows_by_offset = to_sorted_rows(
        decode(queue.read()).select("msg_offset", "event_id")
    )
    assert [int(event_id) for _, event_id in rows_by_offset] == list(range(200))
    assert len(queue.read().inputFiles()) > 4


def test_encode_decode_round_trip(spark, odd, tmp_path):
    queries.encode_messages(spark, odd.folder, str(tmp_path))
    expected_df = odd.events.drop("received_at").dropna(
        subset=["event_id", "event_type", "event_time"]
    )
    decoded_df = decode(FolderQueue(spark, str(tmp_path)).read()).select(
        expected_df.columns
    )
    assert to_sorted_rows(decoded_df) == to_sorted_rows(expected_df)


def test_every_message_is_clean_or_quarantined_with_raw_bytes(record, tmp_path):
    # The corrupted messages are synthetic test data.
    invalid_by_reason = {
        "no_value": make_raw_message(b""),
        "not_json_object": make_raw_message(b'{"id": "\xff"}'),
        "missing_id": message("10:00", id=None, created_at=None),
        "missing_type": message("10:00", kind=None),
        "missing_created_at": message("10:00", created_at=None),
        "bad_created_at": message("10:00", created_at=""),
        "key_mismatch": message("10:00") | {"msg_key": None},
    }
    valid_message = message("10:00", actor=None, repo=None, id=17)
    routed = validate_and_route_messages(
        record(messages=[valid_message, *invalid_by_reason.values()]).messages,
        str(tmp_path),
    )
    assert to_sorted_rows(routed.clean.select("event_id", "event_time")) == [
        ("17", at("10:00"))
    ]
    assert dict(to_sorted_rows(routed.quarantined.select("reason", "msg_value"))) == {
        reason: row["msg_value"] for reason, row in invalid_by_reason.items()
    }


def test_archive_keeps_first_delivery_and_supports_date_filtering(
    spark, record, tmp_path
):
    data = record(
        events=[event(at("10:00", 19), repo="first/name", event_id="1")],
        messages=[message("09:00", repo="later/name", id="1"), message("10:00", id=2)],
    )
    archive = get_archive_table(spark, str(tmp_path))
    assert merge_into_archive(archive, data.messages, data.events) == 2
    assert merge_into_archive(archive, data.messages) == 0
    earlier_days_df = archive.read(until=at("00:00")).select(
        "event_id", "repo_name", "origin"
    )
    assert to_sorted_rows(earlier_days_df) == [("1", "first/name", "archive")]

from eventpulse.audits import queries, sql
from eventpulse.stats.windows import KINDS, REPO
from tests.duck import assert_matches_sql, parametrize_queries, to_sorted_rows
from tests.rows import at, event, make_poll_from_ids, make_stat_write


@parametrize_queries(
    {
        queries.poll_health: sql.POLL_HEALTH,
        queries.mark_skipped_events: sql.HIGH_WATER_MARK_SKIPPED_EVENTS,
        queries.poll_coverage_gaps: sql.POLL_COVERAGE_GAPS,
        queries.poll_delivery_audit: sql.POLL_DELIVERY_AUDIT,
        queries.queue_partition_load: sql.QUEUE_PARTITION_LOAD,
        queries.repeated_delivery_report: sql.DUPLICATE_DELIVERIES,
        queries.watermark_loss_by_delay: sql.WATERMARK_LOSS_BY_DELAY,
        queries.feed_silences: sql.FEED_GAPS,
        queries.stats_totals_check: sql.STATS_TOTALS,
        queries.overwritten_counts_audit: sql.OVERWRITTEN_COUNTS,
        queries.message_field_usage: sql.FIELD_USAGE,
        queries.repo_renames: sql.REPO_RENAMES,
        queries.name_spelling_variants: sql.SPELLING_VARIANTS,
        queries.faulty_store_batches: sql.FAULTY_BATCHES,
    }
)
def test_query_matches_reference_sql(spark, data, query, sql):
    assert_matches_sql(query(spark, data.folder), sql, data.folder)


def test_detects_late_ids_and_non_overlapping_pages(spark, record):
    data = record(
        polls=[
            make_poll_from_ids(10, 8),
            make_poll_from_ids(11, 10, 9, 9),
            make_poll_from_ids(12, 9),
            make_poll_from_ids(21, 20),
        ]
    )
    skipped_df = queries.mark_skipped_events(spark, data.folder).select(
        "event_id", "mark_before"
    )
    gaps_df = queries.poll_coverage_gaps(spark, data.folder).select(
        "mark_before", "unseen_ids"
    )
    assert to_sorted_rows(skipped_df) == [(9, 10)]
    assert to_sorted_rows(gaps_df) == [(12, 7)]


def test_late_low_id_does_not_hide_coverage_gap(spark, record):
    data = record(
        polls=[
            make_poll_from_ids(10, 8),
            make_poll_from_ids(1001, 1000, 9),
            make_poll_from_ids(2000, 9),
        ]
    )
    gaps_df = queries.poll_coverage_gaps(spark, data.folder).drop(
        "poller_id", "poll_seq"
    )
    assert to_sorted_rows(gaps_df) == [(10, 1000, 989)]


def test_event_is_late_once_watermark_reaches_window_end(spark, record):
    events = [event("10:03"), event("10:00:59", received_at=at("10:03:30"))]
    losses_df = queries.watermark_loss_by_delay(spark, record(events=events).folder)
    assert [
        delay for delay, _, late_count, _ in to_sorted_rows(losses_df) if late_count
    ] == [0, 1, 2]


def test_watermark_loss_reports_every_delay_for_empty_input(spark, record):
    losses = to_sorted_rows(queries.watermark_loss_by_delay(spark, record().folder))
    assert [row[1:] for row in losses] == [(0, 0, None)] * 8


def test_feed_gap_requires_five_empty_minutes(spark, record):
    data = record(events=[event("10:00"), event("10:05:59"), event("10:11")])
    assert to_sorted_rows(queries.feed_silences(spark, data.folder)) == [
        ("PushEvent", at("10:06"), at("10:11"), 5)
    ]


def test_overwrite_audit_ignores_counts_restored_to_peak(spark, record):
    histories = {"fell": [3, 5, 2], "recovered": [5, 2, 5]}
    writes = [
        make_stat_write(REPO, "10:00", key, n)
        for key in histories
        for n in histories[key]
    ]
    audit_df = queries.overwritten_counts_audit(spark, record(writes=writes).folder)
    assert to_sorted_rows(
        audit_df.select("stat_key", "stored_count", "peak_count")
    ) == [("fell", 2, 5)]


def test_rename_requires_later_delivery_with_different_valid_name(spark, record):
    deliveries_by_id = {
        "renamed": [("10:00", "z/old"), ("10:05", "a/new"), ("10:09", None)],
        "at once": [("10:00", "a/one"), ("10:00", "a/two")],
        "lost name": [("10:00", "a/one"), ("10:05", "unknown")],
        "padded": [("10:00", "a/b"), ("10:05", "a/b ")],
        "emptied": [("10:00", "c/d"), ("10:05", "")],
    }
    events = [
        event(time, repo=repo, event_id=event_id)
        for event_id, deliveries in deliveries_by_id.items()
        for time, repo in deliveries
    ]
    renames_df = queries.repo_renames(spark, record(events=events).folder)
    assert to_sorted_rows(renames_df) == [("z/old", "a/new", 1, at("10:05"))]


def test_flags_batches_with_missing_table_or_duplicate_key(spark, record):
    batches = [KINDS, [REPO], [*KINDS, REPO]]
    writes = [
        make_stat_write(kind, "10:00", None, 1, batch_id=batch_id)
        for batch_id, kinds in enumerate(batches)
        for kind in kinds
    ]
    faulty_df = queries.faulty_store_batches(spark, record(writes=writes).folder)
    assert to_sorted_rows(faulty_df.drop("run_id", "first_written_at")) == [
        (1, "event_type,actor", 0),
        (2, "", 1),
    ]

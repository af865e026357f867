import pytest
from pyspark.sql.functions import col

from eventpulse.ingest.messages import decode_timestamped_events
from eventpulse.settings import utc
from eventpulse.sources.versions import WriteMode
from eventpulse.stats import queries, sql, upkeep
from eventpulse.stats.registry import lookup_first_seen, register_repos
from eventpulse.stats.store import StatsStore
from eventpulse.stats.windows import ACTOR, EVENT_TYPE, REPO
from eventpulse.stats.write_log import get_latest_stats
from tests.duck import assert_matches_sql, parametrize_queries, to_sorted_rows
from tests.rows import at, event, message, registered, make_stat_write


@pytest.fixture
def store(spark, tmp_path):
    return StatsStore(spark, str(tmp_path), period="day")


@parametrize_queries(
    {
        queries.stats_by_event_type: sql.STATS_BY_EVENT_TYPE,
        queries.stats_by_repo: sql.STATS_BY_REPO,
        queries.stats_by_actor: sql.STATS_BY_ACTOR,
        queries.backfill_minute_stats: sql.MINUTE_STATS,
        queries.nightly_stats_catch_up: sql.STORED_DAYS_BY_RUN,
        queries.stats_drill_down: sql.LEADER_HISTORIES,
        queries.registry_lookup: sql.REGISTRY_ANSWERS,
        queries.resolve_latest_stats: sql.LATEST_STATS,
        queries.upsert_write_counters: sql.WRITE_COUNTERS,
        queries.first_seen_registry: sql.FIRST_SEEN_REGISTRY,
        queries.merge_recount_into_store: sql.MERGED_RECOUNT,
        queries.downsample_old_stats: sql.DOWNSAMPLED_STATS,
        queries.hourly_daily_rollups: sql.HOURLY_DAILY_ROLLUPS,
    }
)
def test_query_matches_reference_sql(spark, data, query, sql):
    assert_matches_sql(query(spark, data.folder), sql, data.folder)


def test_window_includes_start_and_excludes_end(spark, record):
    events = [
        event("10:00"),
        event("10:00:59.999999"),
        event("10:01", repo=None),
        event(None),
    ]
    stats_df = queries.stats_by_event_type(spark, record(events=events).folder).drop(
        "event_type"
    )
    assert to_sorted_rows(stats_df) == [
        (at("10:00"), at("10:01"), 2, 1),
        (at("10:01"), at("10:02"), 1, 0),
    ]


def test_backfill_overwrites_only_days_in_input(record, store):
    initial_events = [
        event(at("10:04", 19), actor="kept"),
        event("10:00", actor="replaced"),
    ]
    upkeep.backfill(store, record(events=initial_events).events, "5 minutes")
    rows_written = upkeep.backfill(
        store, record(events=[event("23:59")]).events, "5 minutes"
    )
    assert rows_written == {EVENT_TYPE: 1, REPO: 1, ACTOR: 1}
    assert to_sorted_rows(store.read(ACTOR).select("window_start", "actor_login")) == [
        (at("10:00", 19), "kept"),
        (at("23:55"), "ann"),
    ]


def test_backfill_does_not_overwrite_earlier_days_with_only_late_events(
    sample, store, caplog
):
    events_df = sample("sf0.01").events
    upkeep.backfill(store, events_df)
    expected_rows = to_sorted_rows(store.read_all())
    upkeep.backfill(store, events_df.filter(col("received_at") >= utc(at("00:00"))))
    assert to_sorted_rows(store.read_all()) == expected_rows
    assert "only some of their events" in caplog.text


def test_backfill_with_explicit_range_overwrites_days_even_with_fewer_events(
    record, store
):
    daily_events = [event(at("10:00", day)) for day in (18, 19, 20)]
    upkeep.backfill(store, record(events=daily_events * 2).events)
    upkeep.backfill(
        store,
        record(events=daily_events).events,
        since=at("12:00", 19),
        until=at("00:00"),
    )
    counts = to_sorted_rows(store.read(REPO).select("window_start", "event_count"))
    assert [count for _, count in counts] == [2, 1, 2]


def test_incremental_backfill_adds_late_events_once_and_skips_downsampled_hours(
    record, store
):
    on_time_events = [event(at(time, 19)) for time in ("08:10", "10:00", "11:00")]
    late_events = [
        event(at(time, 19), received_at=at("09:00")) for time in ("08:20", "10:00:30")
    ]
    archive_df = record(events=on_time_events + late_events).events
    midnight = at("00:00")
    upkeep.backfill_stats(store, archive_df, until=midnight)
    upkeep.downsample(store, at("09:00", 19))
    assert upkeep.backfill_stats(store, archive_df, since=midnight)[REPO] == 1
    assert upkeep.backfill_stats(store, archive_df, until=midnight)[REPO] == 0
    assert to_sorted_rows(store.read(REPO).select("window_start", "event_count")) == [
        (at("08:00", 19), 1),
        (at("10:00", 19), 2),
        (at("11:00", 19), 1),
    ]


def test_incremental_backfill_counts_null_keys_duplicates_and_missed_run_events(
    record, store
):
    late_event = event(at("10:00", 19), None, None, None, received_at=at("09:00"))
    missed_events = [
        event(at("10:00:30", 19), None, "", "acme/api"),
        event(at("10:01", 19)),
    ]
    archive_df = record(
        events=[*missed_events, late_event, late_event, event(None)]
    ).events
    no_writes = {EVENT_TYPE: 0, REPO: 0, ACTOR: 0}
    assert upkeep.backfill_stats(store, archive_df, until=at("00:00", 19)) == no_writes
    assert upkeep.backfill_stats(store, archive_df, since=at("11:00")) == no_writes
    assert upkeep.backfill_stats(store, archive_df, since=at("00:00")) == {
        EVENT_TYPE: 1,
        REPO: 2,
        ACTOR: 2,
    }
    assert upkeep.backfill_stats(store, archive_df, since=at("00:00")) == no_writes
    assert to_sorted_rows(store.read_all().drop("window_start", "window_end")) == [
        (ACTOR, None, 2, None),
        (ACTOR, "", 1, None),
        (EVENT_TYPE, None, 3, 1),
        (REPO, None, 2, None),
        (REPO, "acme/api", 1, None),
    ]


def test_history_includes_upserts_and_null_keys(record, store):
    initial_writes = [
        make_stat_write(REPO, "10:00", name, 1) for name in (None, "a", "b")
    ]
    store.write(record(writes=initial_writes).stat_writes, WriteMode.REPLACE)
    store.write(
        record(writes=[make_stat_write(REPO, "10:00", "a", 5)]).stat_writes,
        WriteMode.UPSERT,
    )
    history_df = store.history(REPO, ["a", None, "never stored"]).select(
        "stat_key", "event_count"
    )
    assert to_sorted_rows(history_df) == [(None, 1), ("a", 5)]


def test_registry_finds_later_inserts_by_name_and_time(record, store):
    january = at("10:00").replace(month=1)
    store.registry.insert_missing(
        record(registry=[registered("old", january)]).registry
    )
    store.registry.insert_missing(record(registry=[registered(None, "11:00")]).registry)
    events_df = record(
        events=[event(None, repo=name) for name in ("old", None, "absent")]
    ).events
    first_seen_rows = to_sorted_rows(lookup_first_seen(store.registry, events_df))
    assert first_seen_rows == [(None, at("11:00")), ("absent", None), ("old", january)]
    recent_df = store.registry.read(since=at("10:00"))
    assert (
        to_sorted_rows(recent_df) == [(None, at("11:00"))]
        and len(recent_df.inputFiles()) == 1
    )


def test_latest_stats_are_selected_by_write_time_then_batch_id_not_count(record):
    writes = [
        make_stat_write(REPO, "10:00", None, 1, "10:02", batch_id=1),
        make_stat_write(REPO, "10:00", None, 5, "10:02", batch_id=0),
        make_stat_write(REPO, "10:00", None, 9, "10:01", batch_id=7),
    ]
    latest_df = get_latest_stats(record(writes=writes).stat_writes)
    assert to_sorted_rows(latest_df.select("event_count")) == [(1,)]


def test_resolve_latest_stats_is_idempotent(spark, odd, tmp_path):
    first_run_rows = to_sorted_rows(
        queries.resolve_latest_stats(spark, odd.folder, str(tmp_path))
    )
    assert (
        to_sorted_rows(queries.resolve_latest_stats(spark, odd.folder, str(tmp_path)))
        == first_run_rows
    )


def test_register_repos_preserves_first_seen_and_is_idempotent(record, store):
    data = record(
        registry=[registered("acme/api", "11:00")],
        events=[event("09:00"), event("09:00", repo=None, received_at=at("09:30"))],
    )
    store.registry.insert_missing(data.registry)
    assert [register_repos(store.registry, data.events) for _ in range(2)] == [1, 0]
    assert to_sorted_rows(store.registry.read()) == [
        (None, at("09:30")),
        ("acme/api", at("11:00")),
    ]


def test_merge_recount_is_idempotent(record, store):
    data = record(
        writes=[
            make_stat_write(REPO, "10:00", "acme/api", 7),
            make_stat_write(REPO, "09:00", "acme/api", 7),
        ],
        messages=[message("10:00"), message("10:00:30"), message("09:00")],
    )
    store.write(get_latest_stats(data.stat_writes), WriteMode.REPLACE)
    events_df = decode_timestamped_events(data.messages)
    merge_results = [
        upkeep.merge_recount(store, events_df, since=at("09:30")) for _ in range(2)
    ]
    assert [(result.inserted, result.changed) for result in merge_results] == [
        (2, 1),
        (0, 0),
    ]
    counts_df = store.read(REPO).select("window_start", "event_count")
    assert to_sorted_rows(counts_df) == [(at("09:00"), 7), (at("10:00"), 2)]


def test_downsample_preserves_totals_and_is_idempotent(odd, store):
    def get_totals():
        return to_sorted_rows(
            store.read_all().groupBy("stat_kind", "stat_key").sum("event_count")
        )

    store.write(get_latest_stats(odd.stat_writes), WriteMode.REPLACE)
    initial_totals = get_totals()
    initial_row_count = store.read_all().count()
    upkeep.downsample(store, at("10:20"))
    first_run_rows = to_sorted_rows(store.read_all())
    upkeep.downsample(store, at("10:20"))
    assert len(first_run_rows) < initial_row_count
    assert to_sorted_rows(store.read_all()) == first_run_rows
    assert get_totals() == initial_totals

from eventpulse.plans import queries, sql
from eventpulse.plans.end_to_end import start_live_pipeline
from eventpulse.settings import utc, wall_clock
from eventpulse.sources.queue import FolderQueue
from eventpulse.stats.store import StatsStore
from eventpulse.streaming.replay import IMMEDIATE_TRIGGER_SETTINGS
from eventpulse.streaming.runner import await_caught_up, stopping
from tests.duck import assert_matches_sql, parametrize_queries, to_sorted_rows
from tests.rows import message, make_poll_from_ids


@parametrize_queries(
    {
        queries.polls_to_trending: sql.TRENDING_FROM_POLLS,
        queries.stream_live_broker: sql.STATS_FROM_POLLS,
    }
)
def test_query_matches_reference_sql(spark, data, query, sql):
    assert_matches_sql(query(spark, data.folder), sql, data.folder)


def test_incremental_run_counts_only_new_events(spark, record, tmp_path):
    polls = [
        make_poll_from_ids(2, 1),
        make_poll_from_ids(3, 2),
        make_poll_from_ids(4, 3),
    ]
    for available_polls in (polls[:2], polls):
        report_df = queries.polls_to_trending(
            spark, record(polls=available_polls).folder, str(tmp_path)
        )
    assert to_sorted_rows(report_df.select("recent_events")) == [(4,)]


def test_live_pipeline_skips_backlog_and_registers_repos_at_wall_clock_time(
    spark, record, tmp_path
):
    data = record(
        messages=[message("11:50", repo="from/backlog")], polls=[make_poll_from_ids(1)]
    )
    queue = FolderQueue(spark, f"{tmp_path}/queue")
    store = StatsStore(spark, f"{tmp_path}/store")
    queue.publish(data.messages)
    started_at = wall_clock()
    streams = start_live_pipeline(
        data.poll_stream,
        queue,
        store,
        f"{tmp_path}/progress",
        IMMEDIATE_TRIGGER_SETTINGS,
    )
    with stopping(streams):
        for stream in streams:
            await_caught_up(stream)
    [(repo_name, first_seen_at)] = to_sorted_rows(store.registry.read())
    assert repo_name == "acme/api"
    assert started_at <= utc(first_seen_at) <= wall_clock()

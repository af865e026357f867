import pytest

from eventpulse.cli import main
from eventpulse.reports.dashboard import panel_table
from eventpulse.sources import schemas
from eventpulse.stats.store import StatsStore
from eventpulse.stats.windows import REPO
from tests.duck import to_sorted_rows
from tests.rows import at, entry, event, write_stream_file, message, make_poll


def run(command: str) -> None:
    main(command.split())


def test_polls_reach_dashboard_and_recount_recovers_late_events(spark, tmp_path):
    queue_arg = f"--queue {tmp_path}/queue"
    store_arg = f"--store {tmp_path}/store"

    def refresh_and_read_panel(panel: str) -> list[tuple]:
        run(
            f"dashboard {store_arg} --panels {tmp_path}/panels --present 2025-03-20T12:00"
        )
        panels_df = panel_table(spark, f"{tmp_path}/panels").read()
        return to_sorted_rows(
            panels_df.filter(panels_df.panel == panel).select("label", "amount")
        )

    for page in ([entry(2), entry(1)], [entry(4, "11:35"), entry(3), entry(2)]):
        write_stream_file(tmp_path / "polls", schemas.POLLS, [make_poll(page)])
        run(
            f"ingest --polls {tmp_path}/polls {queue_arg} --progress {tmp_path}/ingest --once"
        )
        run(f"stats {queue_arg} {store_arg} --progress {tmp_path}/stats --once")
    assert refresh_and_read_panel("top_repos") == [("acme/api", 3)]

    run(f"recount {queue_arg} {store_arg}")
    run(f"compact {store_arg}")
    assert refresh_and_read_panel("categories") == [("Code Activity", 4)]


def test_recount_preserves_downsampling_of_backfilled_store(spark, record, tmp_path):
    times = ["09:01", "09:59", "10:00"]
    data = record(events=map(event, times), messages=map(message, times))
    run(f"backfill --events {data.path('activity_events')} --store {tmp_path}")
    run(f"downsample --store {tmp_path} --present 2025-03-20T12:00")
    run(f"recount --queue {data.queue.path} --store {tmp_path}")
    store = StatsStore(spark, str(tmp_path))
    assert to_sorted_rows(store.registry.read()) == [("acme/api", at("09:01"))]
    assert to_sorted_rows(store.read(REPO)) == [
        (at("09:00"), at("10:00"), "acme/api", 2),
        (at("10:00"), at("10:01"), "acme/api", 1),
    ]


def test_runs_query_by_name(spark, record, tmp_path):
    data = record(events=[event("11:50")])
    run(f"query total_event_count --data {data.folder} --output {tmp_path}/result")
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [(1,)]


def test_rejects_unknown_query_with_hint(capsys):
    with pytest.raises(SystemExit):
        run("query nonsense --data nowhere")
    assert "eventpulse list" in capsys.readouterr().err


def test_lists_queries_with_descriptions(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["top_active_repos"] == "The repos with the most events."

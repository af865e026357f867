"""Tests for invariants shared by all queries and for the physical plans they rely on."""

import re

import pytest

from eventpulse.catalog import discover_queries
from eventpulse.session import configured
from eventpulse.settings import utc
from eventpulse.sources.files import Folder

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample("sf0.001").folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def steps_of(spark, sample, capsys, monkeypatch):
    """Return a function that captures the plans of a query's writes, followed by its result plan."""
    write_parquet = Folder.write_parquet

    def explain_and_write(folder, df, *args, **options):
        df.explain("formatted")
        write_parquet(folder, df, *args, **options)

    def explain(name: str, **kwargs) -> list[str]:
        monkeypatch.setattr(Folder, "write_parquet", explain_and_write)
        QUERIES[name](spark, sample("sf0.001").folder, **kwargs).explain("formatted")
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_preserves_session_state(spark, record, name):
    expected_row_counts = {
        "total_event_count": 1,
        "dashboard_refresh": 1,
        "watermark_loss_by_delay": 8,
        "stream_write_ledger": 12,
    }
    original_conf = spark.conf.getAll
    assert len(
        QUERIES[name](spark, record().folder).collect()
    ) == expected_row_counts.get(name, 0)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


@pytest.mark.parametrize("name", ["top_active_repos", "trending_repos"])
def test_ranking_pushes_down_lookback_prunes_columns_and_shuffles_once(plan_of, name):
    plan = plan_of(name)
    assert "GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<repo_name:string,event_time:timestamp>" in plan
    assert "TakeOrderedAndProject" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    "name",
    ["trending_history", "lookback_sweep", "top_repos_per_category", "related_repos"],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_messages_are_parsed_once(plan_of):
    assert plan_of("decode_messages").count("from_json") == 1


@pytest.mark.parametrize(
    "name", ["decode_messages", "normalize_pages", "categorize_events"]
)
def test_map_only_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(r"\) Exchange|Python|Arrow", plan_of(name))


def test_new_repos_filters_archive_to_recent_repos_before_shuffle(steps_of):
    candidates_plan, result_plan = steps_of("new_repos")
    assert "GreaterThanOrEqual(received_at" in candidates_plan
    assert "GreaterThanOrEqual(first_seen_at" in candidates_plan
    assert result_plan.count("BroadcastHashJoin LeftSemi") == 2
    assert len(re.findall(r"\) Exchange", result_plan)) == 1


def test_rollups_scan_archive_once(steps_of):
    plans = "".join(steps_of("hourly_daily_rollups"))
    assert plans.count("activity_events.parquet") == 1 and "Expand" not in plans


def test_nightly_run_scans_archive_once_for_arrivals_and_once_for_affected_windows(
    steps_of,
):
    plans = "".join(
        steps_of("nightly_stats_catch_up", arrivals=[(utc("2025-03-20"), None)])
    )
    assert plans.count("activity_events.parquet") == 2


def test_store_unchanged_by_nightly_rerun_is_aggregated_once(steps_of):
    plans = steps_of("nightly_stats_catch_up", arrivals=[(None, None)] * 2)
    assert (
        sum(plan.count("/repo_stats/") for plan in plans if "stored_rows" in plan) == 1
    )


@pytest.mark.parametrize("name", ["repeated_delivery_report", "repo_renames"])
def test_finds_duplicate_ids_without_shuffling_or_sorting_names(steps_of, name):
    duplicates_plan = steps_of(name)[0]
    [shuffle_input] = re.findall(r"\) Exchange\nInput.*", duplicates_plan)
    assert "repo_name" not in shuffle_input and "Sort" not in duplicates_plan


def test_sketches_are_merged_in_two_levels(plan_of):
    plan = plan_of("approx_heavy_hitters")
    assert len(re.findall(r"\) Exchange", plan)) == 2 and "SinglePartition" not in plan


def test_saved_model_ranks_human_contributors_without_retraining(steps_of, tmp_path):
    steps_of("bot_classifier", output_dir=str(tmp_path))
    totals_plan, result_plan = steps_of(
        "top_human_contributors", model_dir=str(tmp_path)
    )
    assert "GreaterThanOrEqual(event_time" in totals_plan and "LeftSemi" in result_plan


@pytest.mark.parametrize(
    ("name", "still_read"),
    [
        ("collaboration_core", 1),
        ("collaboration_components", 1),
        ("repo_recommendations", 0),
    ],
)
def test_superseded_checkpoints_are_deleted(spark, sample, tmp_path, name, still_read):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert QUERIES[name](spark, sample("sf0.001").folder).count()
    assert len(list(tmp_path.glob("*/*/step-*"))) == still_read

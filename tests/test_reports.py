import pytest
from pyspark.sql.functions import explode, lit

from eventpulse.reports import panels, queries, sql
from eventpulse.reports.categories import default_categories, with_category
from eventpulse.reports.trend import with_change
from eventpulse.settings import Lookback
from eventpulse.stats.store import StatsStore
from eventpulse.stats.upkeep import backfill
from eventpulse.stats.windows import ACTOR, EVENT_TYPE, REPO
from tests.duck import assert_matches_sql, parametrize_queries, to_sorted_rows
from tests.rows import at, event, make_stat_write


@parametrize_queries(
    {
        queries.total_event_count: sql.TOTAL_EVENT_COUNT,
        queries.event_counts_over_time: sql.EVENT_COUNTS_OVER_TIME,
        queries.event_volume_pivot: sql.EVENT_VOLUME_PIVOT,
        queries.top_event_types: sql.TOP_EVENT_TYPES,
        queries.top_active_repos: sql.TOP_ACTIVE_REPOS,
        queries.top_contributors: sql.TOP_CONTRIBUTORS,
        queries.trending_repos: sql.TRENDING_REPOS,
        queries.repo_trend_table: sql.REPO_TREND_TABLE,
        queries.new_repos: sql.NEW_REPOS,
        queries.activity_by_category: sql.ACTIVITY_BY_CATEGORY,
        queries.categorize_events: sql.CATEGORIZED_EVENTS,
        queries.dashboard_refresh: sql.DASHBOARD_PANELS,
        queries.lookback_sweep: sql.LOOKBACK_SWEEP,
        queries.trending_history: sql.TRENDING_HISTORY,
        queries.contributor_rank_moves: sql.CONTRIBUTOR_RANK_MOVES,
        queries.top_repos_per_category: sql.TOP_REPOS_PER_CATEGORY,
        queries.category_share_by_hour: sql.CATEGORY_SHARE_BY_HOUR,
        queries.registry_growth: sql.REGISTRY_GROWTH,
    }
)
def test_query_matches_reference_sql(spark, data, query, sql):
    assert_matches_sql(query(spark, data.folder), sql, data.folder)


@pytest.fixture(scope="module")
def odd_store(spark, odd, tmp_path_factory):
    store = StatsStore(spark, str(tmp_path_factory.mktemp("store")), period="day")
    backfill(store, odd.events)
    return store


def category_totals(counts, lookback):
    return panels.category_totals(
        counts, default_categories(counts.sparkSession), lookback
    )


@pytest.mark.parametrize(
    ("kind", "report", "options"),
    [
        (EVENT_TYPE, panels.total_events, {}),
        (EVENT_TYPE, panels.event_volume, {}),
        (EVENT_TYPE, panels.wide_event_volume, {}),
        (EVENT_TYPE, category_totals, {}),
        (EVENT_TYPE, panels.most_active, {"key": "event_type"}),
        (ACTOR, panels.most_active, {"key": "actor_login"}),
        (REPO, panels.most_active, {"key": "repo_name", "limit": 3}),
        (REPO, panels.trending, {}),
    ],
)
def test_events_and_stored_stats_produce_same_report(
    odd, odd_store, kind, report, options
):
    lookback = Lookback(at("11:58:20"), 25)
    counts_df = panels.events_as_counts(odd.events, lookback)
    from_events_df = report(counts_df, lookback=lookback, **options)
    from_store_df = report(odd_store.read(kind), lookback=lookback, **options)
    assert to_sorted_rows(from_events_df) == to_sorted_rows(from_store_df) != []


def test_trending_ranks_new_repos_first_then_by_growth(spark, record):
    counts_by_repo = {
        "a": (9, 1),
        "b": (20, 15),
        "c": (2, 0),
        "fell": (3, 16),
        "gone": (0, 9),
    }
    events = [event("11:29:59", repo="c")]
    for repo, (recent, prior) in counts_by_repo.items():
        events += [event("11:45", repo=repo)] * recent + [
            event("11:30", repo=repo)
        ] * prior
    assert to_sorted_rows(
        queries.trending_repos(spark, record(events=events).folder)
    ) == [
        (1, "c", 2, 0, "new"),
        (2, "a", 9, 1, "+800.0%"),
        (3, "b", 20, 15, "+33.3%"),
        (4, "fell", 3, 16, "-81.2%"),
    ]


def test_percent_change_rounds_exact_value_half_to_even(spark):
    prior_col = explode(lit([*range(1, 101), 400, 2_000, 4_000, 10_000])).alias(
        "prior_events"
    )
    trends_df = spark.range(-50, 200).select("id", prior_col)
    trends_df = trends_df.selectExpr(
        "abs(prior_events + id) AS recent_events", "prior_events"
    )
    changes = to_sorted_rows(with_change(trends_df))
    assert "-0.0%" in {change for *_, change in changes}
    for recent, prior, change in changes:
        assert change == format((recent - prior) / prior * 100, "+.1f") + "%"


def test_event_counts_are_sorted_by_window_start(spark, odd):
    counts_df = queries.event_counts_over_time(spark, odd.folder)
    window_starts = [row.window_start for row in counts_df.collect()]
    assert window_starts == sorted(window_starts)


def test_activity_by_category_limits_to_top_event_types(spark, record):
    data = record(
        events=[
            event("11:50", event_type)
            for event_type in ("ForkEvent", "PushEvent", None)
        ]
    )
    assert to_sorted_rows(
        queries.activity_by_category(spark, data.folder, top_types=2)
    ) == [
        (1, "Other", 1),
        (2, "Social / Attention", 1),
    ]


def test_default_categories_match_sample_dataset(spark, sample):
    data = sample("sf0.001")
    types_df = (
        data.events.select("event_type")
        .union(data.categories.select("event_type"))
        .distinct()
    )
    categorized_df = with_category(types_df, default_categories(spark))
    assert to_sorted_rows(categorized_df) == to_sorted_rows(
        with_category(types_df, data.categories)
    )


def test_with_category_handles_large_and_empty_lookup_tables(spark, odd):
    padding_df = spark.range(1_000).selectExpr("string(id)", "'Unused'")
    categorized_df = with_category(odd.events, odd.categories.union(padding_df))
    assert to_sorted_rows(categorized_df) == to_sorted_rows(
        with_category(odd.events, odd.categories)
    )
    unmatched_df = with_category(odd.events, odd.categories.limit(0))
    assert to_sorted_rows(unmatched_df.select("category").distinct()) == [("Other",)]


def test_refresh_overwrites_all_panels_and_reports_zero_for_empty_store(
    spark, record, tmp_path
):
    data = record(
        writes=[
            make_stat_write(EVENT_TYPE, "11:50", f"Type{n}", 1) for n in range(1_001)
        ]
    )
    panels_df = queries.dashboard_refresh(spark, data.folder, str(tmp_path))
    amounts_df = panels_df.filter("panel IN ('total', 'categories')").select("amount")
    assert to_sorted_rows(amounts_df) == [(1_001,), (1_001,)]
    panels_df = queries.dashboard_refresh(spark, record().folder, str(tmp_path))
    assert to_sorted_rows(panels_df) == [("total", None, None, None, 0)]

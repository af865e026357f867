"""The reporting job: all eight panels in one table, fully overwritten on every refresh."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventpulse.reports import panels
from eventpulse.reports.trend import growth
from eventpulse.settings import DEFAULT_LIMIT, Lookback
from eventpulse.sources.table import Table
from eventpulse.stats.windows import ACTOR, EVENT_TYPE, REPO, select_stats_by_kind

log = logging.getLogger(__name__)

PANEL_SCHEMA = "panel string, place int, label string, moment timestamp, amount bigint"


def panel_table(spark: SparkSession, path: str) -> Table:
    """Return the table that backs the dashboard. Readers never see a partial refresh."""
    return Table(spark, path, PANEL_SCHEMA)


def build_all_panels(
    stats: DataFrame,
    registry: DataFrame,
    categories: DataFrame,
    lookback: Lookback,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Build the eight panels from stats of all kinds and union them into `PANEL_SCHEMA`."""
    types, repos, actors = (
        select_stats_by_kind(stats, kind) for kind in (EVENT_TYPE, REPO, ACTOR)
    )

    def build_ranking_panel(name: str, df: DataFrame, key: str) -> DataFrame:
        return _build_panel(name, df, place="place", label=key, amount="total_events")

    def build_top_k_panel(name: str, counts: DataFrame, key: str) -> DataFrame:
        return build_ranking_panel(
            name, panels.most_active(counts, key, lookback, limit), key
        )

    volume = panels.event_volume(types, lookback)
    trending = panels.trending(repos, lookback, limit)
    new_repos = panels.get_newest_repos(registry, lookback, limit)
    panel_dfs = [
        _build_panel(
            "total", panels.total_events(types, lookback), amount="total_events"
        ),
        _build_panel(
            "volume",
            volume,
            label="event_type",
            moment="window_start",
            amount="event_count",
        ),
        build_ranking_panel(
            "categories",
            panels.category_totals(types, categories, lookback),
            "category",
        ),
        build_top_k_panel("top_types", types, "event_type"),
        build_top_k_panel("top_repos", repos, "repo_name"),
        build_top_k_panel("top_contributors", actors, "actor_login"),
        _build_panel(
            "trending", trending, place="place", label="repo_name", amount=growth()
        ),
        _build_panel(
            "new_repos",
            new_repos,
            place="place",
            label="repo_name",
            moment="first_seen_at",
        ),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panel_dfs
    )


def refresh_dashboard(
    output: Table,
    stats: DataFrame,
    registry: DataFrame,
    categories: DataFrame,
    lookback: Lookback,
    limit: int = DEFAULT_LIMIT,
) -> None:
    """Overwrite `output` with all panels as of `lookback.present`, in a single file."""
    panels_df = build_all_panels(stats, registry, categories, lookback, limit)
    log.info(
        "wrote %d panel rows for %s",
        output.replace(panels_df.hint("rebalance")),
        lookback.present,
    )


def _build_panel(name: str, df: DataFrame, **columns: Column | str) -> DataFrame:
    aliased_cols = [
        (col(source) if isinstance(source, str) else source).alias(target)
        for target, source in columns.items()
    ]
    return df.select(lit(name).alias("panel"), *aliased_cols)

"""The stats store: a table for each kind of stats, and the first-seen registry."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from eventpulse.functions.clock import HOUR, period_index
from eventpulse.operators.lookup import lookup_with_pushdown
from eventpulse.session import run_concurrently
from eventpulse.sources import schemas
from eventpulse.sources.table import Table, write_tables
from eventpulse.sources.versions import WriteMode
from eventpulse.stats.registry import registry_table
from eventpulse.stats.windows import KINDS, STAT_KEY, select_stats_by_kind

# An imported log may contain kinds that no job here writes. Those rows go to a separate table.
_UNRECOGNIZED = "unrecognized"
_ALL_TABLES = (*KINDS, _UNRECOGNIZED)


class StatsStore:
    """Stats tables under `path`, partitioned by hour for live use or by day for long histories.

    Within an hour, files are sorted by key, so both time range scans and key lookups are
    efficient.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "hour"):
        self.spark = spark
        self.period = period
        self.registry = registry_table(spark, f"{path}/repo_registry")
        sort_order = [period_index("window_start", HOUR), "stat_key"]
        self.tables = {
            kind: Table(
                spark,
                f"{path}/{kind}_stats",
                schemas.STATS,
                keys=STAT_KEY,
                time_column="window_start",
                period=period,
                order=sort_order,
            )
            for kind in _ALL_TABLES
        }

    def read(
        self, kind: str, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read one table for reporting, with `stat_key` renamed to the kind's key column."""
        return select_stats_by_kind(self.tables[kind].read(since, until), kind)

    def read_all(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return the union of all stats tables, as `schemas.STATS`."""
        return reduce(
            DataFrame.union,
            (table.read(since, until) for table in self.tables.values()),
        )

    def written_rows(
        self, since: datetime | None = None, kinds: Sequence[str] = _ALL_TABLES
    ) -> DataFrame:
        """Return the union of `Table.written_rows` for the given `kinds` (all by default)."""
        return reduce(
            DataFrame.union, (self.tables[kind].written_rows(since) for kind in kinds)
        )

    def history(self, kind: str, names: Sequence[str | None]) -> DataFrame:
        """Return all stored rows for the given event types, repos or logins, as `schemas.STATS`."""
        key_array = array(*map(lit, names)).cast("array<string>")
        lookup_keys = self.spark.range(1, numPartitions=1).select(
            explode(key_array).alias("stat_key")
        )
        return lookup_with_pushdown(self.tables[kind].read(), lookup_keys, ["stat_key"])

    def write(
        self, stats: DataFrame, mode: WriteMode, kinds: Sequence[str] = _ALL_TABLES
    ) -> dict[str, int]:
        """Write each row of `stats` to its kind's table and return the row count per kind.

        Pass `kinds` when the kinds in `stats` are known, to skip the other tables.
        """
        stat_kind = col("stat_kind")
        target = when(stat_kind.isin(*KINDS), stat_kind).otherwise(_UNRECOGNIZED)
        return write_tables(
            {kind: self.tables[kind] for kind in kinds}, stats, mode, target
        )

    def compact(self) -> int:
        """Compact the small files left by incremental writes and return the row count."""
        return sum(run_concurrently(self.spark, Table.compact, self._with_registry()))

    def unused_folders(self) -> list[str]:
        return [
            path for table in self._with_registry() for path in table.unused_folders()
        ]

    def _with_registry(self) -> list[Table]:
        return [*self.tables.values(), self.registry]

"""Versioned Parquet tables that support upserts and overwrites during concurrent reads.

Plain Parquet has no MERGE, so upserts are merge-on-read: each adds a version, and readers take the
latest row per key. A table supports one writer at a time; if two writes overlap, the later fails.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    raise_error,
    year,
)
from pyspark.sql.types import StructType

from eventpulse.functions.clock import DAY, HOUR, hour_of_day, utc_date
from eventpulse.operators.grouping import repartition_by_size, fits_one_task
from eventpulse.operators.lineage import materialize, temporary_steps
from eventpulse.operators.lookup import lookup_with_pushdown, filter_by_keys
from eventpulse.settings import utc
from eventpulse.sources.files import Folder
from eventpulse.sources.versions import WriteMode, Part, Snapshot, VersionStore

log = logging.getLogger(__name__)

PERIODS = {"day": DAY, "hour": HOUR}
_PERIOD_FORMATS = {"month": "%Y%m", "day": "%Y%m%d", "hour": "%Y%m%d%H"}


class Table:
    """A table at `path`, unique on `keys` (null-safe equality) and partitioned by `time_column`.

    Files are sorted by `order` (default: the time column) so that readers can skip most pages.
    Small files are compacted every `compact_after` incremental writes.
    Superseded data stays readable for at least `keep_versions` subsequent writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        keys: Sequence[str] = (),
        time_column: str | None = None,
        period: str = "day",
        order: Sequence[Column | str] = (),
        compact_after: int = 30,
        keep_versions: int = 20,
    ):
        if period not in _PERIOD_FORMATS:
            raise ValueError(
                f"period must be one of {list(_PERIOD_FORMATS)}, got {period!r}"
            )
        self.spark = spark
        self.root = Folder(spark, path)
        self.keys = list(keys)
        self.time_column = time_column
        self.period = period
        self.order = list(order) or [time_column]
        self.compact_after = compact_after
        self._declared_schema = schema
        self._versions = VersionStore(
            self.root, period if time_column else None, keep_versions
        )

    @cached_property
    def schema(self) -> StructType:
        declared = self._declared_schema
        return StructType.fromDDL(declared) if isinstance(declared, str) else declared

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return the current rows in the time range [`since`, `until`).

        Partitions outside the range are pruned. The result is a snapshot that excludes later
        writes, and is empty if the table has never been written.
        """
        rows = self._resolve(self._parts(since, until))
        if since is not None:
            rows = rows.filter(col(self.time_column) >= utc(since))
        if until is not None:
            rows = rows.filter(col(self.time_column) < utc(until))
        return rows

    def written_rows(self, since: datetime | None = None) -> DataFrame:
        """Return raw rows from the partition of `since` onward, including rows upserts superseded.

        Counting them requires no shuffle and gives an upper bound on the row count of `read`.
        """
        return self._scan(self._parts(since))

    def is_written(self) -> bool:
        return self._versions.latest().version > 0

    def last_write(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest write's rows and the previous rows in those partitions, if any."""
        version, parts, _ = self._versions.latest()
        new_parts = [part for part in parts if part.version == version]
        periods = {part.period for part in new_parts}
        prior_parts = [
            part for part in parts if part.version < version and part.period in periods
        ]
        return self._scan(new_parts), (
            self._resolve(prior_parts) if prior_parts else None
        )

    def note(self) -> dict:
        """Return the commit metadata of the latest write. Only `replace` stores any."""
        return self._versions.latest().note

    def unused_folders(self) -> list[str]:
        """Return folders that readers no longer need, for the cluster's retention job to delete."""
        return self._versions.unused_folders()

    def replace(self, rows: DataFrame, note: dict | None = None) -> int:
        """Overwrite the table with `rows`. All write methods return the number of rows written."""
        return self._write(rows, WriteMode.REPLACE, note=note)

    def replace_periods(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        return self._write(rows, WriteMode.REPLACE_PERIODS)

    def upsert(self, rows: DataFrame) -> int:
        """Insert `rows`, replacing existing rows with the same keys. Input keys must be unique."""
        return self._write(rows, WriteMode.UPSERT)

    def append(self, rows: DataFrame) -> int:
        """Append `rows`. Their keys must not already exist in the table."""
        return self._write(rows, WriteMode.APPEND)

    def insert_missing(self, rows: DataFrame) -> int:
        """Insert the rows whose keys are not in the table yet. Input keys must be unique."""
        if not self.is_written():
            return self.append(rows)
        with temporary_steps():
            incoming = materialize(rows)
            # Filter to the incoming keys first to avoid shuffling the table for a small batch.
            existing = lookup_with_pushdown(self.read(), incoming, self.keys)
            return self.append(filter_by_keys(incoming, existing, self.keys, "anti"))

    def compact(self, thorough: bool = True) -> int:
        """Compact each partition, skipping large appended parts unless `thorough` is set."""
        parts = _select_parts_to_compact(self._versions.latest().parts, thorough)
        return (
            self._write(self._resolve(parts), WriteMode.COMPACT, merged=parts)
            if parts
            else 0
        )

    def _write(self, rows: DataFrame, mode: WriteMode, **kwargs) -> int:
        [row_count] = write_tables(
            {self.root.path: self}, rows, mode, **kwargs
        ).values()
        return row_count

    def _base(self, mode: WriteMode, merged: Sequence[Part]) -> Snapshot:
        """Return the base snapshot for a write, running compaction first if it is due."""
        base = self._versions.latest()
        compaction_due = (
            mode in (WriteMode.APPEND, WriteMode.UPSERT)
            and base.version % self.compact_after == 0
        )
        if compaction_due and base.parts and self.compact(thorough=False):
            base = self._versions.latest()
        return base._replace(parts=sorted(set(base.parts) - set(merged)))

    def _parts(
        self, since: datetime | None, until: datetime | None = None
    ) -> list[Part]:
        parts = self._versions.latest().parts
        if since is not None:
            parts = [part for part in parts if part.period >= self._period_of(since)]
        if until is not None:
            parts = [part for part in parts if part.period <= self._period_of(until)]
        return parts

    def _resolve(self, parts: list[Part]) -> DataFrame:
        """Return the latest row per key, shuffling only partitions with overlapping upserts."""
        periods_to_merge = {
            part.period
            for part in _select_parts_to_compact(parts)
            if part.mode == WriteMode.UPSERT
        }
        unique_rows = self._scan(
            [part for part in parts if part.period not in periods_to_merge]
        )
        if not periods_to_merge:
            return unique_rows
        value_columns = [name for name in self.schema.names if name not in self.keys]
        parts_to_merge = [part for part in parts if part.period in periods_to_merge]
        rows = self._scan(parts_to_merge, "version")
        # Manifest row counts cover whole versions; read the Parquet footers for a tighter count.
        row_count = sum({part.version: part.rows for part in parts_to_merge}.values())
        if not fits_one_task(self.spark, row_count):
            row_count = rows.count()
        return unique_rows.unionByName(
            repartition_by_size(rows, self.keys, row_count)
            .groupBy(*self.keys)
            .agg(*(max_by(name, "version").alias(name) for name in value_columns))
        )

    def _scan(self, parts: list[Part], *partition_columns: str) -> DataFrame:
        if not parts:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self.schema
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.path)
        rows = reader.parquet(*map(self._versions.path, parts))
        return rows.selectExpr(
            *(f"`{name}`" for name in self.schema.names), *partition_columns
        )

    def _period_of(self, timestamp: datetime) -> int:
        return int(utc(timestamp).strftime(_PERIOD_FORMATS[self.period]))

    def _period_column(self) -> Column:
        """Return the partition value as a date or integer; strings shuffle and sort far slower."""
        time = coalesce(
            self.time_column, raise_error(f"{self.time_column} must not be null")
        )
        day = utc_date(time)
        if self.period == "day":
            return day
        month = year(day).cast("bigint") * 100 + F.month(day)
        hour = (month * 100 + F.day(day)) * 100 + hour_of_day(time)
        return month if self.period == "month" else hour


def write_tables(
    tables: Mapping[str, Table],
    rows: DataFrame,
    mode: WriteMode,
    target_table: Column | None = None,
    note: dict | None = None,
    merged: Sequence[Part] = (),
) -> dict[str, int]:
    """Write `rows` to identically partitioned tables in one pass and return per-table row counts.

    With multiple tables, `target_table` names each row's destination. A table that receives no rows
    is unchanged, unless it is being overwritten. `merged` lists the parts that the rows supersede.
    """
    base_snapshots = {name: table._base(mode, merged) for name, table in tables.items()}
    first_table, *other_tables = tables.values()
    dtypes = {
        f.name: f.dataType.simpleString()
        for table in tables.values()
        for f in table.schema
    }
    partition_columns = (
        {"_table": array_position(lit(list(tables)), target_table)}
        if other_tables
        else {}
    )
    if first_table.time_column:
        partition_columns[first_table.period] = first_table._period_column()
    rows = rows.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in dtypes.items())
    )
    rows = rows.withColumns(partition_columns)

    observation = Observation()
    count_exprs = [
        expr(f"count_if(_table = {position})" if other_tables else "count(*)").alias(
            name
        )
        for position, name in enumerate(tables, start=1)
    ]
    if first_table.time_column and mode != WriteMode.UPSERT:
        # Rebalance to write few files per partition; AQE splits skewed partitions.
        rows = rows.hint("rebalance", *partition_columns)
    rows = rows.observe(observation, *count_exprs)
    if first_table.time_column:
        rows = rows.sortWithinPartitions(*partition_columns, *first_table.order)

    with first_table.root.staging() as staging_dir:
        staging_dir.write_parquet(rows, list(partition_columns))
        counts = observation.get
        for position, (name, table) in enumerate(tables.items(), start=1):
            if counts[name] or mode == WriteMode.REPLACE:
                data_dir = (
                    staging_dir / f"_table={position}" if other_tables else staging_dir
                )
                data_dir.create()
                table._versions.publish(
                    data_dir, counts[name], mode, base_snapshots[name], note or {}
                )
    return {name: counts[name] for name in tables}


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    log.info("wrote %d rows to %s", table.replace(rows), path)
    return table.read()


def _select_parts_to_compact(parts: list[Part], thorough: bool = True) -> list[Part]:
    """Return the parts to compact from partitions that have more than one.

    Unless `thorough` is set, a partition without upserts contributes only parts that merging would
    at least double. This keeps write amplification logarithmic, and a few small appends never
    trigger a rewrite of a large part.
    """
    by_period = defaultdict(list)
    for part in sorted(parts, key=lambda part: part.rows):
        by_period[part.period].append(part)
    for group in by_period.values():
        if not thorough and all(part.mode != WriteMode.UPSERT for part in group):
            while 2 * sum(part.rows for part in group[-1:]) > sum(
                part.rows for part in group
            ):
                group.pop()
    return [part for group in by_period.values() if len(group) > 1 for part in group]

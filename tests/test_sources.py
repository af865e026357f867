from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    inline,
    lit,
    raise_error,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from eventpulse.operators.lookup import lookup_with_pushdown
from eventpulse.sources.dataset import Dataset
from eventpulse.sources.files import Folder
from eventpulse.sources.queue import FolderQueue
from eventpulse.sources.table import Table
from tests.duck import to_sorted_rows
from tests.rows import at, message

SCHEMA = "moment timestamp, name string, amount bigint"
MONDAY, TUESDAY = at("23:59", 17), at("00:00", 18)


@pytest.fixture
def open_table(spark, tmp_path):
    def make_table(**options) -> Table:
        keys = ["moment", "name"]
        return Table(
            spark,
            tmp_path / "table",
            SCHEMA,
            keys=keys,
            time_column="moment",
            **options,
        )

    return make_table


@pytest.fixture
def frame(spark):
    def make_df(*rows):
        structs = [
            struct(lit(f"{time}Z"), lit(name), lit(amount))
            for time, name, amount in rows
        ]
        struct_array = array(*structs).cast(f"array<struct<{SCHEMA}>>")
        return spark.range(1, numPartitions=1).select(inline(struct_array))

    return make_df


def test_unwritten_table_is_empty_with_declared_schema(open_table):
    df = open_table().read()
    assert df.schema.simpleString() == StructType.fromDDL(SCHEMA).simpleString()
    assert df.isEmpty()


def test_upsert_replaces_matching_rows_including_null_keys(open_table, frame):
    table = open_table()
    table.upsert(frame((MONDAY, None, 5), (MONDAY, "a", 5), (TUESDAY, "a", 5)))
    snapshot_df = table.read()
    assert table.upsert(frame((MONDAY, None, 2), (MONDAY, "a", None))) == 2
    assert to_sorted_rows(table.read()) == [
        (MONDAY, None, 2),
        (MONDAY, "a", None),
        (TUESDAY, "a", 5),
    ]
    assert {amount for *_, amount in to_sorted_rows(snapshot_df)} == {5}


def test_insert_missing_does_not_overwrite_existing_rows(open_table, frame):
    table = open_table()
    table.insert_missing(frame((MONDAY, None, 1)))
    assert table.insert_missing(frame((MONDAY, None, 2), (MONDAY, "a", 2))) == 1
    assert to_sorted_rows(table.read()) == [(MONDAY, None, 1), (MONDAY, "a", 2)]


def test_replace_periods_preserves_other_partitions(open_table, frame):
    table = open_table()
    table.replace(frame((MONDAY, "a", 1), (TUESDAY, "a", 1)))
    table.replace_periods(frame((TUESDAY, "b", 2)))
    assert to_sorted_rows(table.read()) == [(MONDAY, "a", 1), (TUESDAY, "b", 2)]
    table.replace(frame(), note={"batch_id": 3})
    assert table.read().isEmpty()
    assert open_table().note() == {"batch_id": 3}


def test_time_range_read_prunes_partitions(open_table, frame):
    table = open_table()
    table.upsert(frame((MONDAY, "a", 1), (TUESDAY, "a", 1)))
    assert all(
        "day=2025-03-18" in path for path in table.read(since=TUESDAY).inputFiles()
    )
    assert to_sorted_rows(table.read(until=TUESDAY)) == [(MONDAY, "a", 1)]


def test_empty_and_failed_writes_leave_no_files(open_table, frame):
    table = open_table()
    assert table.upsert(frame()) == 0
    failing_df = frame((MONDAY, "a", 1)).withColumn(
        "amount", raise_error("made-up failure")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert not list(Path(table.root.path).iterdir())


def test_compaction_preserves_rows_and_deletes_only_current_run_versions(
    open_table, frame
):
    open_table().upsert(frame((MONDAY, "earlier run", 0)))
    table = open_table(compact_after=3, keep_versions=2)
    for amount in range(1, 7):
        table.upsert(frame((MONDAY, "a", amount)))
    assert to_sorted_rows(table.read()) == [
        (MONDAY, "a", 6),
        (MONDAY, "earlier run", 0),
    ]
    assert [Path(path).name for path in table.unused_folders()] == ["version=1"]
    assert "version=2" not in table.root.names()


def test_compaction_merges_small_files_without_rewriting_large_files(open_table, frame):
    table = open_table(compact_after=3)
    table.insert_missing(frame(*((MONDAY, f"old {n}", 0) for n in range(20))))
    large_files = set(table.read().inputFiles())
    for i in range(6):
        assert (
            table.insert_missing(frame((MONDAY, f"new {i}", 0), (MONDAY, "old 0", 1)))
            == 1
        )
    files = set(table.read().inputFiles())
    assert large_files < files and len(files - large_files) < 4
    assert to_sorted_rows(table.read().agg(count("*"), F.sum("amount"))) == [(26, 0)]


def test_read_does_not_list_version_directories(open_table, frame, monkeypatch):
    for hour in ("09:00", "10:00", "11:00"):
        open_table(period="hour").upsert(frame((at(hour), "a", 1)))
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    table = open_table(period="hour")
    [file] = table.read(since=at("11:30")).inputFiles()
    assert "hour=2025032011" in file
    assert listed_paths == [table.root.path]


def test_lookup_with_pushdown_reads_only_matching_parquet_pages(
    spark, open_table, frame
):
    table = open_table(order=["name"])
    name_col = explode(sequence(lit(1), lit(200_000)).cast("array<string>"))
    table.replace(frame((MONDAY, "", 0)).withColumn("name", name_col))
    matched_df = lookup_with_pushdown(
        table.read(), frame((MONDAY, "100", 0), (MONDAY, "999", 0)), ["name"]
    )
    assert sorted(row["name"] for row in matched_df.collect()) == ["100", "999"]
    scan = matched_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.executeColumnar().count() * 4_096 < 50_000


def test_concurrent_write_conflict_fails_later_commit(open_table, frame, monkeypatch):
    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        open_table().upsert(frame((MONDAY, "faster", 1)))
        Folder.write_parquet(*args)

    monkeypatch.setattr(Folder, "write_parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError, match="another job"):
        open_table().replace(frame((MONDAY, "slower", 1)))
    assert to_sorted_rows(open_table().read()) == [(MONDAY, "faster", 1)]


def test_files_are_sorted_by_time_for_data_skipping(open_table, frame):
    table = open_table(period="hour")
    table.replace(
        frame(*((at(f"09:{minute}"), "a", minute) for minute in (30, 50, 10, 40)))
    )
    [path] = Path(table.root.path).glob("*/*/hour=2025032009/*.parquet")
    parquet_file = pq.ParquetFile(path)
    assert parquet_file.read()["amount"].to_pylist() == [10, 30, 40, 50]
    assert parquet_file.metadata.row_group(0).column(0).statistics.has_min_max


def test_rejects_directory_with_non_table_files(spark, tmp_path, frame):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="no table"):
        Table(spark, tmp_path, SCHEMA).replace(frame())


def test_read_and_write_reject_mismatched_partitioning(open_table, frame):
    open_table(period="day").upsert(frame((MONDAY, "a", 1)))
    with pytest.raises(ValueError, match="not split by hour"):
        open_table(period="hour").read()
    with pytest.raises(ValueError, match="not split by hour"):
        open_table(period="hour").upsert(frame((MONDAY, "a", 2)))
    assert to_sorted_rows(open_table(period="day").read()) == [(MONDAY, "a", 1)]


def test_folder_queue_publish_is_idempotent_per_batch_name(spark, tmp_path, record):
    queue = FolderQueue(spark, str(tmp_path / "queue"))
    messages_df = record(messages=[message("10:00"), message("10:01")]).messages
    assert queue.read().isEmpty()
    assert [
        queue.publish(messages_df, batch_name) for batch_name in ("one", "one", "two")
    ] == [2, 0, 2]
    assert queue.read().select("partition_no", "msg_offset").distinct().count() == 4


def test_from_end_persists_starting_offset(spark, tmp_path, record):
    queue = FolderQueue(spark, str(tmp_path / "queue"))
    checkpoint_dir = str(tmp_path / "progress")
    queue.publish(record(messages=[message("10:00")] * 2).messages)
    assert queue.from_end(checkpoint_dir).read().isEmpty()
    queue.publish(record(messages=[message("10:00")]).messages)
    assert queue.from_end(checkpoint_dir).read().count() == 1


def test_subscribe_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="queue_messages"):
        Dataset(spark, tmp_path).queue.subscribe()

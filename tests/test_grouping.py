import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from eventpulse.operators.grouping import TASK_ROWS_OPTION
from eventpulse.session import configured
from eventpulse.sources.table import Table
from eventpulse.stats import queries, sql, upkeep
from eventpulse.stats.windows import ACTOR, EVENT_TYPE, REPO, count_by_window
from tests.duck import assert_matches_sql, to_sorted_rows
from tests.rows import event

ROWS_PER_TASK = 100
NUM_NAMES = 2_000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with configured(spark, {TASK_ROWS_OPTION: str(ROWS_PER_TASK)}):
        yield


@pytest.fixture(scope="module")
def busy_minute(record) -> DataFrame:
    events = [
        event("10:00", actor=f"user{n}", repo=f"acme/{n}") for n in range(NUM_NAMES)
    ]
    return record(events=events).events


def assert_grouped_in_small_tasks(df: DataFrame) -> None:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_NAMES
    assert max(partition_sizes) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("kind", [REPO, ACTOR])
def test_high_cardinality_window_count_limits_partition_size(busy_minute, kind):
    assert_grouped_in_small_tasks(count_by_window(busy_minute, [kind]))


def test_event_type_count_repartitions_by_repo_before_aggregating(busy_minute, capsys):
    counts_df = count_by_window(busy_minute, [EVENT_TYPE])
    counts_df.explain()
    first_shuffle, _, upstream_plan = (
        capsys.readouterr().out.rpartition("Exchange")[2].partition("\n")
    )
    assert "repo_name" in first_shuffle and "Aggregate" not in upstream_plan
    assert to_sorted_rows(counts_df.select("event_count", "distinct_repo_count")) == [
        (NUM_NAMES, NUM_NAMES)
    ]


def test_recount_comparison_limits_partition_size(busy_minute):
    counts_df = count_by_window(busy_minute, [REPO]).coalesce(1)
    assert_grouped_in_small_tasks(upkeep.compare_recount(counts_df, counts_df))


def test_merging_overlapping_upserts_limits_partition_size(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint, value int", keys=["id"])
    for value in (1, 2):
        table.upsert(spark.range(NUM_NAMES).withColumn("value", lit(value)))
    assert_grouped_in_small_tasks(table.read().filter("value = 2"))


def test_catch_up_with_small_partitions_matches_reference_sql(spark, odd):
    with configured(spark, {TASK_ROWS_OPTION: str(odd.events.count() // 10)}):
        result_df = queries.nightly_stats_catch_up(spark, odd.folder)
        assert_matches_sql(result_df, sql.STORED_DAYS_BY_RUN, odd.folder)

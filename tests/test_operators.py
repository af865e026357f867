from collections import Counter, defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, spark_partition_id

from eventpulse.operators.lineage import (
    cached,
    materialize,
    materialize_and_measure,
    new_work_folder,
    temporary_steps,
)
from eventpulse.operators.quantiles import exact_median
from eventpulse.operators.ranking import argmax, rank_all, top, top_per_group
from eventpulse.operators.running import (
    MAX,
    MIN,
    SUM,
    with_row_number,
    with_running_aggregate,
)
from eventpulse.operators.skew import HotKeys, salted_join
from eventpulse.operators.summaries import frequent_items, summarize, value_count
from eventpulse.session import configured
from eventpulse.sources.files import Folder
from tests.duck import to_sorted_rows

pytestmark = pytest.mark.usefixtures("split_small_keys", "like_a_large_input")

_random = Random(1)
ROWS = [
    (
        _random.choice(["hot", None, f"cold{_random.randrange(60)}"]),
        serial,
        _random.choice(
            [None, _random.randrange(-50, 50), _random.randrange(serial + 1)]
        ),
    )
    for serial in range(900)
]


@pytest.fixture
def like_a_large_input(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate a large input."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, options):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    shuffled_rows = Random(2).sample(ROWS, len(ROWS))
    return materialize(
        spark.createDataFrame(shuffled_rows, "key string, serial bigint, value bigint")
    )


def test_hot_keys_detects_skewed_keys(rows):
    hot_keys = HotKeys.find(rows, ["key"])
    hot_keys_df = rows.filter(hot_keys.contain(["key"])).select("key").distinct()
    assert to_sorted_rows(hot_keys_df) == [(None,), ("hot",)]
    assert not HotKeys.find(rows, ["serial"])
    assert not HotKeys.find(rows.limit(0), ["key"])


@pytest.mark.parametrize(("fold", "function"), [(MAX, max), (MIN, min), (SUM, sum)])
def test_running_aggregates_match_reference(rows, fold, function):
    preceding_values, expected = defaultdict(list), []
    for key, serial, value in ROWS:
        expected.append(
            (serial, function(preceding_values[key]) if preceding_values[key] else None)
        )
        preceding_values[key] += [] if value is None else [value]
    result_df = with_running_aggregate(
        rows, "before", fold, "value", keys=["key"], order=["serial"]
    )
    assert to_sorted_rows(result_df.select("serial", "before")) == expected


def test_row_number_splits_hot_key_across_partitions(rows):
    numbered_df = with_row_number(rows, "position", keys=["key"], order=["serial"])
    numbered_rows = to_sorted_rows(
        numbered_df.select("key", "serial", "position", spark_partition_id())
    )
    hot_rows = [row for row in numbered_rows if row[0] == "hot"]
    assert [position for *_, position, _ in hot_rows] == list(
        range(1, len(hot_rows) + 1)
    )
    assert len({partition_id for *_, partition_id in hot_rows}) > 1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup_df = rows.groupBy("key").count().filter(col("count") > 4)
    joined_df = salted_join(rows, lookup_df, ["key"], HotKeys.find(rows, ["key"]), how)
    assert to_sorted_rows(joined_df) == to_sorted_rows(rows.join(lookup_df, "key", how))


def test_salted_join_splits_hot_key_across_partitions(rows):
    joined_df = salted_join(
        rows, rows.groupBy("key").count(), ["key"], HotKeys.find(rows, ["key"])
    )
    partition_sizes = Counter(to_sorted_rows(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_medians_are_exact(rows):
    values_by_key = defaultdict(list)
    for key, _, value in ROWS:
        if key is not None and value is not None:
            values_by_key[key].append(value)
    expected = {key: median(values) for key, values in values_by_key.items()}
    assert (
        dict(to_sorted_rows(exact_median(rows, "key", "value", "median"))) == expected
    )


def test_rankings_match_python_sort(rows):
    order = [desc(col("serial") % 7), "serial"]
    expected = list(
        enumerate(sorted(range(len(ROWS)), key=lambda n: (-(n % 7), n)), start=1)
    )
    assert to_sorted_rows(rank_all(rows, order).select("place", "serial")) == expected
    assert to_sorted_rows(top(rows, order, 5).select("place", "serial")) == expected[:5]


def test_top_per_group_treats_null_as_a_group(rows):
    top_df = top_per_group(rows, ["key"], ["serial"], 1).select("key", "serial")
    assert dict(to_sorted_rows(top_df)) == {
        key: serial for key, serial, _ in reversed(ROWS)
    }


def test_argmax_ignores_nulls_and_breaks_ties_by_value(spark):
    counts_df = spark.sql(
        "VALUES (NULL, 9), ('b', 5), ('a', 5), ('A', 1) AS counts(name, events)"
    )
    assert to_sorted_rows(counts_df.agg(argmax("name", "events"))) == [("a",)]


def test_work_folder_is_under_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert new_work_folder(spark, "test").startswith(str(tmp_path))


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(spark, "test")


def test_temporary_steps_deletes_only_data_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps():
        inner_df, metrics = materialize_and_measure(spark.range(4), total=F.sum("id"))
        assert metrics == {"total": 6}
        inner_path = Folder(spark, inner_df.inputFiles()[0])
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_cached_unpersists_only_when_outermost_context_exits(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_summarize_merges_all_partitions_per_key(spark):
    df = spark.range(0, 90, numPartitions=7).selectExpr(
        "nullif(id % 3, 0) key", "id DIV 60 item"
    )
    item_col = col("item")
    summaries_df = summarize(
        df, "key", rows=value_count(item_col), top=frequent_items(item_col, 1, 10)
    )
    actual = to_sorted_rows(summaries_df.select("key", "rows", inline("top")))
    assert actual == [(key, 30, 0, 20) for key in (None, 1, 2)]

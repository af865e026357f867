import json
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from eventpulse.functions import clock
from eventpulse.functions.names import repo_owner
from eventpulse.functions.parsing import parse_json
from eventpulse.settings import Lookback, utc
from tests.duck import to_sorted_rows
from tests.rows import at


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return dict(
        to_sorted_rows(df.select("text", column_fn(col("text")).alias("result")))
    )


def test_parse_iso_accepts_all_supported_formats(spark):
    expected = {
        "2025-03-20T11:00:00Z": at("11:00"),
        "2025-03-20T11:00:00": at("11:00"),
        "2025-03-20T11:00": at("11:00"),
        "2025-03-20T16:30:00+05:30": at("11:00"),
        "2025-03-20T04:00:00-0700": at("11:00"),
        "2025-03-20T13:00:00+02": at("11:00"),
        "20250320T110000Z": at("11:00"),
        "2025-03-20T11:00:00,25Z": at("11:00:00.25"),
        "2025-03-20T11:00:59.999999999Z": at("11:00:59.999999"),
    }
    assert apply_to_texts(spark, clock.parse_iso, expected) == expected


def test_parse_iso_returns_null_for_invalid_timestamps(spark):
    texts = [
        "",
        "now",
        "2025",
        "10:15",
        "2025-03-20",
        "2025-02-30T10:00:00Z",
        "2025-03-20T25:00Z",
    ]
    assert apply_to_texts(spark, clock.parse_iso, texts) == dict.fromkeys(texts)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.sets(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=20,
        max_size=50,
    )
)
def test_calendar_functions_match_python_datetime(spark, timestamps):
    time_col = col("time")
    df = spark.range(1).select(
        explode(lit([utc(ts) for ts in timestamps])).alias("time")
    )
    iso_col = clock.format_iso(time_col)
    result_df = df.select(
        clock.parse_iso(iso_col),
        iso_col,
        clock.floor_time(time_col, clock.HOUR),
        clock.utc_date(time_col),
        clock.is_weekend(time_col),
    )
    assert to_sorted_rows(result_df) == [
        (
            ts,
            ts.isoformat(timespec="microseconds") + "Z",
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date(),
            ts.weekday() >= 5,
        )
        for ts in sorted(timestamps)
    ]


def test_datetimes_round_to_period_boundaries():
    assert clock.floor_datetime(at("11:59:59"), clock.DAY).date() == date(2025, 3, 20)
    assert clock.ceil_datetime(at("11:30:01"), clock.MINUTE) == utc(at("11:31"))
    assert clock.ceil_datetime(at("11:30"), clock.MINUTE) == utc(at("11:30"))


def test_parse_json_requires_single_value_matching_schema(spark):
    # The malformed JSON is synthetic test data.
    good = json.dumps({"name": "a", "more": [1, {"name": "b"}]})
    bad = [
        "",
        "null",
        "[]",
        f"[{good}]",
        good[:-1],
        f"{good} x",
        f"{good},{good}",
        "{'name': 'a'}",
    ]
    parsed = apply_to_texts(
        spark, lambda text: parse_json(text, "struct<name: string>"), [good, *bad]
    )
    assert parsed == {good: {"name": "a"}, **dict.fromkeys(bad)}


@pytest.mark.parametrize(
    ("schema", "good"),
    [
        ("struct<name: string>", "{}"),
        ("array<variant>", "[]"),
        ("map<string, string>", "{}"),
    ],
)
def test_parse_json_rejects_trailing_content(spark, schema, good):
    # The crafted inputs are synthetic test data.
    bad = [
        f'{good}],"x":[',
        f'{good}],"x":[1',
        f'{good},{good}],"x":[1',
        f"{good},null]}}",
    ]
    accepted = apply_to_texts(
        spark, lambda text: parse_json(text, schema).isNotNull(), [good, *bad]
    )
    assert accepted == {good: True, **dict.fromkeys(bad, False)}


def test_repo_owner_is_prefix_before_first_slash(spark):
    expected = {"a/b": "a", "a/b/c": "a", "a/": "a", "/b": None, "ab": None, "": None}
    assert apply_to_texts(spark, repo_owner, expected) == expected


def test_lookback_defaults_on_zero_and_allows_fractional_midpoint():
    assert Lookback(at("12:00"), 0).length == timedelta(minutes=30)
    assert Lookback(at("12:00"), 5).midpoint == utc(at("11:57:30"))
    with pytest.raises(ValueError, match="negative"):
        Lookback(at("12:00"), -5)

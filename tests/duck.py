"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def parametrize_queries(sql_by_query: dict[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over each `query` and its reference `sql`."""
    test_ids = [query.__name__ for query in sql_by_query]
    return pytest.mark.parametrize(("query", "sql"), sql_by_query.items(), ids=test_ids)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to naive UTC."""
    table = _to_naive_timestamps(
        table.toArrow() if isinstance(table, DataFrame) else table
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return to_sorted_rows(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` and the SQL result match in columns, types and rows, ignoring row order."""
    actual = _to_naive_timestamps(df.toArrow())
    expected = _to_naive_timestamps(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert left == right or all(map(_close, left, right)), f"{left} != {right}"


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def _to_naive_timestamps(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))

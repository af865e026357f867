"""Strict JSON parsing that returns null for malformed input instead of failing the job."""

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_SENTINEL = f"s{secrets.token_hex(8)}"


def parse_json(text: Column, schema: str) -> Column:
    """Parse `text` as exactly one JSON value matching `schema`, returning null otherwise."""
    return transform(
        array(_parse_envelope(text, schema)),
        lambda parsed: _unwrap_envelope(parsed, schema),
    )[0]


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Add the `parse_json` result as `output_col`, parsing once per row in whole-stage codegen."""
    parsed = df.withColumn(output_col, evaluate_once(_parse_envelope(text, schema)))
    return parsed.withColumn(output_col, _unwrap_envelope(col(output_col), schema))


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into each filter it pushes down, which would parse the
    same JSON several times. The generator blocks that predicate pushdown.
    """
    return explode(array(expr))


def _parse_envelope(text: Column, schema: str) -> Column:
    """Parse `text` inside a JSON envelope to detect trailing content in a single pass.

    On its own, `from_json` ignores anything after the first value. The envelope is an array
    holding the text followed by a random sentinel, which is also the array's field name. Input
    that closes the array and opens another therefore fails the sentinel check.
    """
    sentinel, _ = _build_sentinel_value(DataType.fromDDL(schema))
    return from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{json.dumps(sentinel)}]}}")),
        f"{_SENTINEL} array<{schema}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_envelope(envelope: Column, schema: str) -> Column:
    items = envelope[_SENTINEL]
    sentinel = get(items, 1)
    for segment in _build_sentinel_value(DataType.fromDDL(schema))[1]:
        sentinel = get(sentinel, segment) if segment == 0 else sentinel[segment]
    is_valid = envelope["corrupt"].isNull() & (sentinel.try_cast("string") == _SENTINEL)
    return when(is_valid, get(items, 0))


def _build_sentinel_value(data_type: DataType) -> tuple[object, list[str | int]]:
    """Return a JSON value of `data_type` containing the sentinel, and the path to the sentinel.

    The sentinel is placed in the first leaf field, which must be able to hold a string.
    """
    if isinstance(data_type, ArrayType):
        value, path = _build_sentinel_value(data_type.elementType)
        return [value], [0, *path]
    if isinstance(data_type, StructType | MapType):
        is_map = isinstance(data_type, MapType)
        name, child_type = (
            ("seal", data_type.valueType)
            if is_map
            else (data_type[0].name, data_type[0].dataType)
        )
        value, path = _build_sentinel_value(child_type)
        return {name: value}, [name, *path]
    return _SENTINEL, []

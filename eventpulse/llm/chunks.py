"""Helpers that apply Python functions to size-bounded chunks of documents without a shuffle."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so this keeps task memory near 100 MB.
CHUNK_BYTES = 2 << 20

# Takes a chunk of rows and returns values keyed by column name.
ChunkFunction = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def get_utf8_texts(chunk: pa.RecordBatch) -> list[bytes]:
    """Return the chunk's texts as UTF-8 bytes, treating nulls as empty."""
    return _text_bytes(chunk).to_pylist()


def map_chunks(
    docs: DataFrame,
    schema_ddl: str,
    func: ChunkFunction,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `docs`. It may return any number of rows per chunk."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, chunk_bytes):
                yield pa.record_batch(
                    _to_arrow_arrays(func(chunk), arrow_schema), schema=arrow_schema
                )

    return docs.mapInArrow(process_batches, schema)


def with_chunk_columns(
    docs: DataFrame,
    schema_ddl: str,
    func: ChunkFunction,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns computed by `func` to `docs`, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(added_schema)
    names = docs.columns
    passthrough = [
        i for i, name in enumerate(names) if name.lower() not in added_schema.names
    ]
    schema = StructType([docs.schema[i] for i in passthrough] + added_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch.rename_columns(names), chunk_bytes):
                arrays = chunk.select(passthrough).columns + _to_arrow_arrays(
                    func(chunk), arrow_schema
                )
                yield pa.record_batch(arrays, names=schema.names)

    # Spark resolves input columns by name, which fails for dotted or duplicate names.
    return docs.toDF(*(f"c{i}" for i in range(len(names)))).mapInArrow(
        process_batches, schema
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object along with its class definition, which executors may lack."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most `chunk_bytes` of text plus one row. Texts are never split."""
    sizes = pc.binary_length(_text_bytes(batch)).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(batch)]):
        yield batch.slice(start, end - start)


def _text_bytes(batch: pa.RecordBatch) -> pa.Array:
    return batch["text"].cast(pa.large_binary()).fill_null(b"")


def _to_arrow_arrays(
    values: Mapping[str, Sequence], schema: pa.Schema
) -> list[pa.Array]:
    return [pa.array(values[field.name], field.type) for field in schema]

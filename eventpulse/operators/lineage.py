"""Store intermediate results so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from eventpulse.session import configured, is_local
from eventpulse.sources.files import Folder

# Intermediate data is mostly high-cardinality names and IDs, so dictionary encoding only adds cost.
_MATERIALIZE_OPTIONS = {"parquet.enable.dictionary": "false"}

# Once a result is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_temporary_folders: ContextVar[list[Folder] | None] = ContextVar(
    "temporary", default=None
)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under the shared folder that the cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventpulse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/eventpulse/{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to shared storage and reading them back.

    Unlike a checkpoint, the Parquet copy gives the planner an accurate size for broadcast
    decisions and supports column pruning downstream.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_work_folder(spark, "step"))
    if (temp_folders := _temporary_folders.get()) is not None:
        temp_folders.append(folder)
    with configured(spark, _SHUFFLE_CLEANUP_OPTIONS):
        folder.write_parquet(rows, options=_MATERIALIZE_OPTIONS)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if (folder := _materialized_folders.pop(df, None)) is not None:
            folder.remove()


def materialize_and_measure(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    return materialize(rows.observe(observation, *aliased_exprs)), observation.get


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the results materialized inside this context when it exits.

    Yields a function that retains a result, moving it to the enclosing context if there is one.
    """
    outer_folders = _temporary_folders.get()
    folders: list[Folder] = []

    def retain(df: DataFrame) -> DataFrame:
        folders.remove(_materialized_folders[df])
        if outer_folders is not None:
            outer_folders.append(_materialized_folders[df])
        return df

    token = _temporary_folders.set(folders)
    try:
        yield retain
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

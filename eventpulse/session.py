"""Helpers for creating and configuring a Spark session and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# JSON parsing is expensive per byte, so even small files are worth splitting across tasks.
SMALL_SPLIT_OPTIONS = {"spark.sql.files.openCostInBytes": "256k"}

# Stack of values overridden by active `configured` blocks, per session and option.
_saved_options: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_saved_options_lock = Lock()


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session that displays times in UTC. Results do not depend on its time zone."""
    defaults = {
        **SMALL_SPLIT_OPTIONS,
        "spark.app.name": "eventpulse",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression slows down query planning.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(options or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options, restoring the previous values on exit.

    If blocks in multiple threads set the same option, the last to exit restores the original value.
    """
    with _saved_options_lock:
        saved_values = _saved_options.setdefault(spark, {})
        for key, value in options.items():
            saved_values.setdefault(key, []).append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _saved_options_lock:
            for key in options:
                if (previous_value := saved_values[key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks overlap with other jobs."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

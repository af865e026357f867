"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from eventpulse.operators.skew import MIN_ROWS_OPTION
from eventpulse.session import build_session, configured
from eventpulse.sources.dataset import Dataset
from tests.odd_rows import generate_edge_case_tables
from tests.rows import write_recording


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a fractional-hour UTC offset, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark) -> Callable[[str], Dataset]:
    """Return a factory that loads a sample dataset by scale factor, e.g. `sample("sf0.01")`."""
    return lambda scale: Dataset(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    )


@pytest.fixture(scope="session")
def record(spark, tmp_path_factory) -> Callable[..., Dataset]:
    """Return a factory that writes a dataset from rows, e.g. `record(events=[event("11:45")])`."""

    def write_dataset(**tables: list[dict]) -> Dataset:
        return Dataset(
            spark, write_recording(tmp_path_factory.mktemp("recording"), **tables)
        )

    return write_dataset


@pytest.fixture(scope="session")
def odd(record) -> Dataset:
    return record(**generate_edge_case_tables())


@pytest.fixture
def split_small_keys(spark) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise skew handling."""
    with configured(spark, {MIN_ROWS_OPTION: "3"}):
        yield


@pytest.fixture(params=["sample", "odd"])
def data(request) -> Dataset:
    """Provide the smallest sample dataset, then the edge-case dataset with hot-key splitting."""
    if request.param == "sample":
        return request.getfixturevalue("sample")("sf0.001")
    request.getfixturevalue("split_small_keys")
    return request.getfixturevalue("odd")

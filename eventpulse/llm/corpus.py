"""Schemas and readers for a corpus, stored as one Parquet file or directory per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from eventpulse.sources.dataset import Dataset
from eventpulse.sources.files import Folder

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 1 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_and_repartition(spark, Dataset(spark, data_dir).path("documents"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, data_dir).path("benchmark"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, data_dir).path("pages"))


def document_key() -> Column:
    """Return a key for joining results back to documents, even with null or duplicate ids.

    The cast matches the key's exact type when read back, so joins preserve their partitioning.
    """
    return struct("doc_id", xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def _read_and_repartition(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path`, repartitioning it across cores if it is a single small file.

    Such a file usually has one row group, so a single task would process all of its texts.
    Directories and larger files are read without a shuffle.
    """
    df = spark.read.parquet(path)
    file_size = Folder(spark, path).file_size() or 0
    num_tasks = min(spark.sparkContext.defaultParallelism, file_size // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and file_size <= _ROW_GROUP_BYTES
        else df
    )

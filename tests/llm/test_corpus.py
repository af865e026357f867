import random

import pytest
from pyspark.sql.functions import spark_partition_id

from eventpulse.llm import corpus
from tests.duck import to_sorted_rows
from tests.llm.texts import read_texts_by_id, write_corpus


@pytest.fixture(scope="module")
def one_file(tmp_path_factory) -> str:
    """Write a single-file corpus with about 4 MB of incompressible text."""
    documents = [
        (doc_id, random.Random(doc_id).randbytes(20_000).hex()) for doc_id in range(100)
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=documents)


def test_single_small_file_is_repartitioned_without_losing_rows(spark, one_file):
    docs = corpus.documents(spark, one_file)
    num_partitions = docs.select(spark_partition_id()).distinct().count()
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)
    assert to_sorted_rows(docs.select("doc_id", "text")) == sorted(
        read_texts_by_id(one_file).items()
    )


def test_multi_file_corpus_is_not_shuffled(spark, one_file, tmp_path, capsys):
    corpus.documents(spark, one_file).write.parquet(str(tmp_path / "documents.parquet"))
    corpus.documents(spark, str(tmp_path)).explain()
    assert "Exchange" not in capsys.readouterr().out

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventpulse.llm import queries
from tests.duck import to_sorted_rows
from tests.llm.test_packing import get_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    prose,
    with_conflicting_columns,
    write_corpus,
)

QUERIES = [
    queries.document_shards,
    queries.benchmark_contamination,
    queries.substring_dedup,
    queries.simhash_near_dedup,
    queries.license_scan,
    queries.personal_data,
    queries.language_id,
    queries.sequence_packing,
    queries.quality_rules,
    queries.warc_round_trip,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_and_preserves_session_config(
    spark, tmp_path, query
):
    original_conf = spark.conf.getAll
    assert not query(spark, write_corpus(tmp_path)).collect()
    assert spark.conf.getAll == original_conf


def test_pipeline_removes_junk_duplicates_contamination_and_pii(spark, tmp_path):
    clean_texts = {
        doc_id: prose(2_000 if doc_id == 0 else 100, doc_id) for doc_id in range(15)
    }
    question = prose(24, 99)
    # The low-quality text and PII are synthetic.
    dirty_texts = {
        20: prose(100, 20).upper().replace(" ", "!! "),
        21: clean_texts[1],
        22: f"{clean_texts[0]} Again.",
        23: f"{prose(60, 23)} {question} {prose(60, 24)}",
        24: f"{prose(100, 25)} Write to jo@example.org",
    }
    docs = [
        (doc_id, text, "en") for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    folder = write_corpus(tmp_path, documents=docs, benchmark=[(1, question)])

    tokens_by_doc = {}
    pieces_df = corpus_pipeline.run(spark, folder)
    for doc_id, _, ids in to_sorted_rows(pieces_df.select("doc_id", "start", "ids")):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = clean_texts | {24: f"{prose(100, 25)} Write to <EMAIL>"}
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_returns_document_schema(
    spark, odd_corpus, name, stage
):
    docs_df = make_dataframe(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *[(None, prose(80, 70), None, None, 5)] * 2],
    )
    result_df = stage(spark, with_conflicting_columns(docs_df), odd_corpus)
    expected_counts = {
        "quality_rules": 2,
        "simhash_near_dedup": 8,
        "benchmark_decontamination": 10,
        "pii_redaction": 11,
    }
    rows = to_sorted_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert len(rows) == expected_counts[name] and set(rows) <= set(
        to_sorted_rows(docs_df)
    )

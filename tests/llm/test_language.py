import zlib

import pytest
from pyspark.sql.functions import expr

from eventpulse.llm import corpus, queries
from eventpulse.llm.language import identify_language, train_language_model
from tests.duck import to_sorted_rows
from tests.llm.texts import (
    make_dataframe,
    prose,
    with_conflicting_columns,
    write_corpus,
)

LABELLED_DOCS = [
    (n, prose(40, n, lang), lang) for n, lang in enumerate(["en", "de", "ru"] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_dataframe(spark, [*LABELLED_DOCS, (60, None, "xx"), (61, "text", None)])
    )


def test_predicts_language_of_held_out_documents(spark, sample):
    folder = sample("sf0.01").folder
    predictions_df = queries.language_id(spark, folder).join(
        corpus.documents(spark, folder), "doc_id"
    )
    rows = to_sorted_rows(
        predictions_df.select("doc_id", "held_out", expr("lang = lang_pred"), "score")
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    correct = [is_correct for _, held_out, is_correct, _ in rows if held_out]
    assert sum(correct) / len(correct) > 0.98


def test_held_out_labels_do_not_influence_predictions(spark, tmp_path_factory):
    def predict_languages(docs) -> list[tuple]:
        folder = write_corpus(tmp_path_factory.mktemp("corpus"), documents=docs)
        return to_sorted_rows(queries.language_id(spark, folder))

    baseline = predict_languages(LABELLED_DOCS)
    held_out_ids = {doc_id for doc_id, held_out, *_ in baseline if held_out}
    relabelled = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in LABELLED_DOCS
    ]
    assert predict_languages(relabelled[::-1]) == baseline


def test_uses_full_text_and_rejects_unknown_script(spark, model):
    texts = [
        f"{prose(500, 1)} {prose(60_000, 1, 'de')}",
        prose(5, 99, "ru"),
        "これは日本語です",
    ]
    predictions_df = identify_language(make_dataframe(spark, enumerate(texts)), model)
    long_row, short_row, unknown_row = to_sorted_rows(
        predictions_df.select("doc_id", "lang_pred", "rejected")
    )
    assert model.languages == ("de", "en", "ru")
    assert (long_row, short_row) == ((0, "de", False), (1, "ru", False))
    assert unknown_row[1] in model.languages and unknown_row[2]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = [(None, None), (1, ""), (1, ""), (2, "123 … 😀 —")]
    predictions_df = identify_language(
        with_conflicting_columns(make_dataframe(spark, docs)), model
    )
    assert to_sorted_rows(
        predictions_df.select("doc_id", "lang_pred", "score", "rejected", "row")
    ) == [(doc_id, "und", 0.0, True, "extra") for doc_id, _ in docs]


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_model_supports_zero_or_one_language(spark, lang, expected):
    docs_df = make_dataframe(spark, [(1, "a", lang)])
    predictions_df = identify_language(docs_df, train_language_model(docs_df, steps=10))
    assert to_sorted_rows(predictions_df.select("lang_pred", "score")) == [expected]

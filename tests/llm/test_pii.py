"""Tests for PII detection and redaction. All personal data is synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpulse.llm import queries
from eventpulse.llm.boosting import BoostedTrees
from eventpulse.llm.calibration import fit_sigmoid, find_precision_threshold, sigmoid
from eventpulse.llm.pii import (
    detect_and_redact_pii,
    train_default_model,
    train_pii_model,
)
from eventpulse.llm.pii_candidates import BASE_KINDS, find_base_spans
from eventpulse.llm.pii_examples import generate_synthetic_examples
from tests.duck import to_sorted_rows
from tests.llm.texts import make_dataframe, read_texts_by_id, with_conflicting_columns


@pytest.fixture(scope="module")
def model():
    return train_default_model()


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_products = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_products)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def compute_redaction_accuracy(model, examples) -> float:
    """Return the fraction of examples in which the model redacts exactly the expected characters."""

    def to_offsets(spans) -> set[int]:
        return {offset for span in spans for offset in range(span[1], span[2])}

    correct = [
        to_offsets(model.find(text)) == to_offsets([*spans, *find_base_spans(text)])
        for text, spans in examples
    ]
    return np.mean(correct)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a1.@-+ (é\n", "0255.", "256", "b.c", "4111 1111", "11111111"]
        )
    )
)
def test_base_spans_match_regex_reference(parts):
    text = "".join(parts * 2)
    assert sorted(find_base_spans(text)) == sorted(find_reference_spans(text))


def test_query_preserves_all_base_spans(spark, folder):
    texts = read_texts_by_id(folder)
    rows = to_sorted_rows(queries.personal_data(spark, folder))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = find_reference_spans(texts[doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(4_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    margins = BoostedTrees.fit(features[:3_000], labels[:3_000]).margins(
        features[3_000:]
    )
    assert np.mean((margins > 0) == labels[3_000:]) > 0.95

    margins = rng.normal(size=20_000)
    labels = rng.uniform(size=len(margins)) < sigmoid(2 * margins - 1)
    assert fit_sigmoid(margins, labels) == pytest.approx((2, -1), abs=0.1)


def test_finds_lowest_threshold_meeting_target_precision():
    scores = np.array([0.9, 0.8, 0.7, 0.6])
    correct = np.array([True, True, False, True])
    assert [
        find_precision_threshold(scores, correct, precision)
        for precision in (0.75, 0.9)
    ] == [0.5, 0.7]
    assert find_precision_threshold(scores, ~correct, 0.9) == np.inf


def test_default_model_is_accurate_on_unseen_examples(model):
    assert (
        compute_redaction_accuracy(model, generate_synthetic_examples(1_000, seed=1))
        > 0.97
    )


def test_redaction_uses_format_and_context(spark, model):
    expected = {
        "Call me on 4155550123 today": "Call me on <PHONE> today",
        "Order 4155550123 has shipped": "Order 4155550123 has shipped",
        "é write to jo.doe [at] example [dot] org.": "é write to <EMAIL>.",
        "Born on 14.03.1985 in Bonn": "Born on <BIRTH_DATE> in Bonn",
        "It opened on 14.03.1985 at 10:45:00": "It opened on 14.03.1985 at 10:45:00",
        "a typo in 4111 1111 1111 1112, sorry": "a typo in <CARD>, sorry",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to <IBAN> soon",
        "from 10.0.0.1@example.org": "from <EMAIL>",
    }
    redacted_df = detect_and_redact_pii(
        make_dataframe(spark, enumerate(expected)), model
    )
    assert dict(to_sorted_rows(redacted_df.select("text", "redacted_text"))) == expected


def test_trains_model_on_annotated_documents(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    annotated_df = spark.createDataFrame(
        [*generate_synthetic_examples(4_000), (None, None)], schema
    ).coalesce(2)
    trained_model = train_pii_model(annotated_df, max_candidates=3_000)
    assert (
        compute_redaction_accuracy(
            trained_model, generate_synthetic_examples(500, seed=1)
        )
        > 0.93
    )
    with pytest.raises(ValueError, match="at least"):
        train_pii_model(annotated_df.limit(0))


def test_handles_edge_case_rows_and_long_character_runs(spark, model):
    long_runs = " x ".join(["a" * 300_000, "7" * 300_000, "a." * 50_000, "@" * 100_000])
    docs = [(None, None), (1, ""), (1, ""), (2, f"{long_runs} a@b.co")]
    redacted_df = detect_and_redact_pii(
        with_conflicting_columns(make_dataframe(spark, docs)), model
    )
    assert to_sorted_rows(
        redacted_df.select("doc_id", "spans.kind", "redacted_text", "row")
    ) == [
        (None, [], None, "extra"),
        *[(1, [], "", "extra")] * 2,
        (2, ["email"], f"{long_runs} <EMAIL>", "extra"),
    ]

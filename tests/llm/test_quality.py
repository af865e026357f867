import re
from collections import Counter

import numpy as np
import pytest

from eventpulse.llm import queries
from eventpulse.llm.quality import (
    ReferenceProfile,
    fit_reference_profiles,
    evaluate_quality,
)
from tests.duck import to_sorted_rows
from tests.llm.texts import (
    make_dataframe,
    prose,
    read_texts_by_id,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def references(spark):
    docs = [
        (doc_id, prose(150, doc_id, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 12)
    ]
    return fit_reference_profiles(
        make_dataframe(spark, [*docs, (30, "JUNK!! " * 99, "rare"), (31, None, None)])
    )


def compute_reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def jensen_shannon_distance(left: list[float], right: list[float]) -> float:
    def entropy(probabilities) -> float:
        return -sum(p * np.log2(p) for p in probabilities if p)

    return np.sqrt(
        entropy(np.add(left, right) / 2) - (entropy(left) + entropy(right)) / 2
    )


def test_base_metrics_match_reference_without_python_udfs_or_shuffles(
    spark, folder, capsys
):
    quality_df = queries.quality_rules(spark, folder)
    rows = to_sorted_rows(quality_df)
    expected = [
        (doc_id, *compute_reference_metrics(text))
        for doc_id, text in sorted(read_texts_by_id(folder).items())
    ]
    assert [row[:7] for row in rows] == expected
    assert not any(failed and kept for failed, kept in (row[6:8] for row in rows))
    quality_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_quality_filter_agrees_with_sample_labels(spark, sample):
    dataset = sample("sf0.01")
    labels_df = spark.read.parquet(dataset.path("labels"))
    quality_df = queries.quality_rules(spark, dataset.folder).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        to_sorted_rows(quality_df.filter("n_words >= 50").select("quality", "kept"))
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_top_word_frequencies_are_exact_when_vocabulary_exceeds_sketch_capacity(spark):
    def make_padded_text(doc_id: int, lang: str) -> str:
        return " ".join(
            [prose(400, doc_id, lang), *(f"x{doc_id}y{i}" for i in range(1_500))]
        )

    docs = [
        (doc_id, make_padded_text(doc_id, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 20 + ["ru"])
    ]
    blank_doc = (99, " " * 300, "blank")
    profiles = fit_reference_profiles(
        make_dataframe(spark, [*docs, blank_doc]).repartition(3)
    )
    assert [profile.lang for profile in profiles] == [None, "de", "en"]
    for profile in profiles:
        texts = [
            text for _, text, lang in [*docs, blank_doc] if profile.lang in (None, lang)
        ]
        frequencies = Counter()
        for words in map(str.split, texts):
            for word in filter(lambda word: word.isalpha() and word.islower(), words):
                frequencies[word] += 1 / len(words) / len(texts)
        top_frequencies = [
            frequency
            for _, frequency in frequencies.most_common(16)
            if frequency >= 0.001
        ]
        assert list(profile.word_shares.values()) == pytest.approx(
            top_frequencies, rel=1e-3
        )
        assert [frequencies[word] for word in profile.word_shares] == pytest.approx(
            top_frequencies
        )


def test_distances_use_nearest_reference_profile(spark):
    near_profile = ReferenceProfile(
        "en", (0.2, 0.7, 0.0, 0.05, 0.0, 0.05, 0.0), {"the": 0.2, "of": 0.1}
    )
    far_profile = ReferenceProfile(
        "xx", (0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0), {"zz": 0.9}
    )
    quality_df = evaluate_quality(
        make_dataframe(spark, [(1, "the the Cat 42.\n|")]), [far_profile, near_profile]
    )
    [distances] = to_sorted_rows(
        quality_df.select("character_distance", "word_distance")
    )
    char_distance = jensen_shannon_distance(
        [count / 17 for count in (3, 8, 1, 1, 2, 1, 1)], near_profile.class_shares
    )
    word_distance = jensen_shannon_distance([0.4, 0.0, 0.2, 0.4], [0.2, 0.1, 0.0, 0.7])
    assert distances == pytest.approx((char_distance, word_distance))


def test_rejects_junk_and_keeps_prose_regardless_of_language_label(spark, references):
    text = prose(400, 50)
    rare_words = [word for word in text.split() if len(word) > 4]
    # The low-quality texts are synthetic.
    cases = {
        "prose": (text, "en", True),
        "short prose": (prose(50, 51), "en", True),
        "mislabelled": (text, "de", True),
        "unlabelled": (text, None, True),
        "language without a reference": (prose(400, 52, "ru"), "ru", True),
        "too short": (prose(49, 51), "en", False),
        "shouting": (text.upper(), "rare", False),
        "symbols": (text.replace(" ", "### "), "en", False),
        "menu": (" | ".join(rare_words[:30]), "en", False),
        "keywords": (" ".join(rare_words), None, False),
    }
    docs_df = make_dataframe(
        spark, [(0, text, lang, name) for name, (text, lang, _) in cases.items()]
    )
    assert [profile.lang for profile in references] == [None, "de", "en"]
    assert dict(
        to_sorted_rows(evaluate_quality(docs_df, references).select("source", "kept"))
    ) == {name: kept for name, (*_, kept) in cases.items()}


def test_handles_edge_case_rows_and_long_text_without_reference_profiles(spark):
    long_text = prose(150_000, 1)
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [(None, None), (1, ""), (1, ""), (2, long_text)])
    )
    quality_df = evaluate_quality(docs_df, fit_reference_profiles(docs_df.limit(0)))
    columns = [
        "doc_id",
        "n_words",
        "n_repeat_words",
        "word_distance",
        "kept",
        "characters",
    ]
    assert to_sorted_rows(quality_df.select(columns)) == [
        (None, 0, 0, None, False, "extra"),
        *[(1, 0, 0, None, False, "extra")] * 2,
        (2, 150_000, compute_reference_metrics(long_text)[4], None, True, "extra"),
    ]

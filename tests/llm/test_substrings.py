import random

import pytest

from eventpulse.llm import queries, sql
from eventpulse.llm.substrings import remove_repeated_passages
from tests.duck import assert_matches_sql, to_sorted_rows
from tests.llm.texts import make_dataframe, with_conflicting_columns


def deduplicate_by_brute_force(docs: list[tuple], window: int) -> list[tuple]:
    seen_ngrams, result = set(), []
    for doc_id, text in sorted(docs):
        words = text.split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for j in range(window)
        }
        result.append(
            (doc_id, [word for i, word in enumerate(words) if i not in removed_indices])
        )
        seen_ngrams.update(ngrams)
    return result


def test_query_matches_reference_sql(spark, folder):
    result_df = queries.substring_dedup(spark, folder)
    assert_matches_sql(result_df, sql.WORDS_WITHOUT_REPEATED_PASSAGES, folder)


@pytest.mark.parametrize(
    ("window", "alphabet", "hash_bits"), [(8, "ab", 64), (4, "abcde", 13)]
)
def test_matches_brute_force_with_branches_cycles_and_hash_collisions(
    spark, window, alphabet, hash_bits
):
    rng = random.Random(window)
    docs = [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randrange(40))))
        for doc_id in range(30)
    ]
    cleaned_df = remove_repeated_passages(
        make_dataframe(spark, docs[::-1]), window, hash_bits
    )
    actual = [
        (doc_id, text.split())
        for doc_id, text in to_sorted_rows(cleaned_df.select("doc_id", "clean_text"))
    ]
    assert actual == deduplicate_by_brute_force(docs, window)


def test_removes_only_passages_seen_in_lower_doc_id_and_preserves_whitespace(spark):
    docs = [
        (None, "a b c"),
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (1, "z a b c"),
        (2, "x\na  b\tc y\n"),
        (2, "x\na  b\tc y\n"),
        (3, None),
        (4, "w " * 300_000 + "a b c"),
    ]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(make_dataframe(spark, docs)), window=3
    )
    expected = {2: "x\ny\n", 4: "w " * 300_000}
    assert to_sorted_rows(
        cleaned_df.select("doc_id", "clean_text", "n_removed", "document")
    ) == [
        (doc_id, expected.get(doc_id, text), 3 * (doc_id in expected), "extra")
        for doc_id, text in docs
    ]

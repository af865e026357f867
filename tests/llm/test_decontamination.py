import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpulse.llm import corpus, queries, sql
from eventpulse.llm.decontamination import decontaminate
from eventpulse.llm.fm_index import FMIndex, build_suffix_array
from tests.duck import assert_matches_sql, to_sorted_rows
from tests.llm.texts import make_dataframe, with_conflicting_columns

symbols = st.lists(st.integers(1, 3), min_size=1, max_size=200)


@settings(deadline=None, database=None)
@given(symbols)
def test_suffix_array_matches_naive_sort(text):
    text = [*text, 0]
    assert list(build_suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None, database=None)
@given(symbols, st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 9))
def test_fm_index_matches_linear_scan(text, pattern, sample_rate):
    text = [*text, 3]
    index = FMIndex(np.array(text), sample_rate)
    [first_row], [count] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected_offsets = [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]
    assert (
        sorted(index.locate(np.arange(first_row, first_row + count)))
        == expected_offsets
    )


def test_benchmark_contamination_matches_reference_sql(spark, folder):
    result_df = queries.benchmark_contamination(spark, folder)
    assert_matches_sql(result_df, sql.BENCHMARK_HITS, folder)
    assert result_df.filter("contaminated").count()


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 8, "block_bytes": 12}])
def test_overlapping_hits_merge_into_spans_regardless_of_shard_and_block_size(
    spark, sizes
):
    benchmark_items = [(10, "a b c d"), (9, "c d e"), (9, "Q"), (None, "x y")]
    docs = [
        (1, "Keep: A, b c-d e! Keep q é"),
        (2, "a b"),
        (3, "c keep x"),
        (None, "x y"),
        (4,),
    ]
    result_df = decontaminate(
        with_conflicting_columns(make_dataframe(spark, [*docs, docs[1]])).coalesce(1),
        make_dataframe(spark, benchmark_items, corpus.BENCHMARK_SCHEMA),
        window=3,
        **sizes,
    )
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "clean_text", "row"]
    assert to_sorted_rows(result_df.select(columns)) == [
        (None, 2, 2, [], "", "extra"),
        (1, 9, 6, ["10", "9"], "Keep: Keep é", "extra"),
        (2, 2, 0, [], "a b", "extra"),
        (2, 2, 0, [], "a b", "extra"),
        (3, 3, 0, [], "c keep x", "extra"),
        (4, 0, 0, [], None, "extra"),
    ]


def test_detects_contamination_at_end_of_long_document(spark):
    docs = make_dataframe(spark, [(1, "filler " * 400_000 + "the answer")])
    result_df = decontaminate(
        docs, make_dataframe(spark, [(1, "filler the answer")], corpus.BENCHMARK_SCHEMA)
    )
    assert to_sorted_rows(result_df.select("spans")) == [
        ([{"start": 399_999, "end": 400_002}],)
    ]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = decontaminate(
        make_dataframe(spark, [(1, "a b"), (2, "")]),
        make_dataframe(spark, [], corpus.BENCHMARK_SCHEMA),
    )
    assert to_sorted_rows(result_df.select("n_words", "n_hit")) == [(0, 0), (2, 0)]

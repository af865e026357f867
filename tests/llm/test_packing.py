import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from eventpulse.llm import queries
from eventpulse.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_pieces,
    plan_packing,
    tokenize_and_split,
)
from eventpulse.llm.tokens import TextEncoder
from tests.duck import to_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    read_texts_by_id,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" ΣaSé\u0301\u03381.'_<=|!",
    "'LL",
    "<|ENDOFTEXT|>",
    "<|endoftext",
    *EDGE_CASE_TEXTS[1:],
]


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return TextEncoder(path, cache_words=50), Tokenizer.from_file(path)


def check_sequence_lengths(placements) -> list[int]:
    """Assert that (sequence, offset, length) placements are contiguous and return the sequence lengths."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.text() | st.sampled_from(FRAGMENTS)).map("".join)))
def test_cached_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, bounds = encoder.encode([text.encode() for text in texts])
    assert [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "normalizer", [None, normalizers.NFC(), normalizers.Lowercase()]
)
@pytest.mark.parametrize(
    "splitter", [pre_tokenizers.WhitespaceSplit, pre_tokenizers.Whitespace]
)
def test_encoder_respects_tokenizer_case_and_punctuation_handling(
    tmp_path, normalizer, splitter
):
    text = "a A a. . a_b b"
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(text.split())}, "b"
        )
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizer, splitter()
    tokenizer.save(path := str(tmp_path / "words.json"))
    assert (
        TextEncoder(path).encode([text.encode()])[0].tolist()
        == tokenizer.encode(text).ids
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 30)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    expected_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        expected_lengths.sort()
        if expected_lengths and expected_lengths[0] + length <= 16:
            expected_lengths[0] += length
        else:
            expected_lengths.append(length)
    placements = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, num_pieces, first_sequence, per_sequence, offset in plan_packing(
            histogram, 16
        )
        for i in range(num_pieces)
    ]
    assert sorted(check_sequence_lengths(placements)) == sorted(expected_lengths)


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packing({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


def test_packs_each_token_once_with_low_padding(spark, folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces_by_doc = defaultdict(list)
    for doc_id, *piece in to_sorted_rows(queries.sequence_packing(spark, folder)):
        pieces_by_doc[doc_id].append(piece)
    for doc_id, text in read_texts_by_id(folder).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        position = 0
        for start, length, checksum, doc_tokens, *_ in pieces_by_doc[doc_id]:
            assert (start, doc_tokens) == (position, len(ids))
            assert checksum == zlib.crc32(ids[start : start + length])
            position += length
        assert position == len(ids)
    lengths = check_sequence_lengths(
        (piece[4], piece[5], piece[1])
        for pieces in pieces_by_doc.values()
        for piece in pieces
    )
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.96 * 2048


def test_assembles_padded_sequences_from_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, [(None, None), (1, "a " * 12), (1, "a " * 12)])
    )
    sequences_df = assemble_sequences(
        pack_pieces(tokenize_and_split(docs_df, max_length=8), 8), 0, 8
    )
    [a_id] = Tokenizer.from_file(get_tokenizer_path()).encode("a").ids
    assert [
        np.frombuffer(row[1], "<u4").tolist() for row in to_sorted_rows(sequences_df)
    ] == [
        [a_id] * 8,
        [a_id] * 8,
        [a_id, a_id, a_id, a_id, 1, 1, 0, 0],
        [a_id, a_id, a_id, a_id, 1, 0, 0, 0],
    ]


def test_does_not_pad_sequence_with_power_of_two_length(spark):
    sequences_df = assemble_sequences(
        pack_pieces(tokenize_and_split(make_dataframe(spark, [(1, "a b c")])))
    )
    assert to_sorted_rows(sequences_df.selectExpr("length(ids)", "piece_lengths")) == [
        (16, [4])
    ]


def test_rejects_piece_exceeding_max_length(spark):
    pieces_df = make_dataframe(
        spark, [(1, 0, 9)], "doc_id bigint, start bigint, length bigint"
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(pieces_df, 8)

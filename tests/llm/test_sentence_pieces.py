"""Tests for BPE pair merging and the SentencePiece codec, using the sentencepiece library as the reference."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import generate_prose
from tests.support import create_df, collect_sorted_rows
from wellhouse.llm import agenda, arrays, sentence_pieces
from wellhouse.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from wellhouse.llm.sentence_pieces import (
    LibraryMismatchError,
    PieceCodec,
    decode_documents,
    encode_documents,
)

FRAGMENTS = st.one_of(
    st.text(max_size=5),
    st.sampled_from([" ", " " * 19, "▁", "\n", "the", "ing", "<s>", "<0x41>"]),
)
# Cover unknown, control and byte tokens, multi-space and single-space tokens, and the rest of the vocabulary.
IDS = st.one_of(
    st.integers(0, 2),
    st.integers(3, 264),
    st.sampled_from([229, 153, 132, 28705]),
    st.integers(0, 31999),
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())


def encode_texts(codec, texts):
    ids, offsets = codec.encode(texts)
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


def test_token_ids_and_decoded_text_match_library(corpus, codec):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    round_trip_df = decode_documents(
        encode_documents(corpus.docs, model_path, verify=False),
        model_path,
        False,
        ["doc_id", "ids"],
    )
    expected = [
        (doc_id, codec.library.encode(text or "")) for doc_id, text in corpus.rows
    ]
    assert_rows_equal_unordered(
        collect_rows(round_trip_df),
        [(doc_id, ids, codec.library.decode(ids)) for doc_id, ids in expected],
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4
    )
)
def test_encode_matches_library_for_arbitrary_text(codec, texts):
    assert encode_texts(codec, texts) == codec.library.encode(texts)


def test_encodes_words_exceeding_lockstep_limit(codec):
    texts = [
        "a" * 1001,
        " " * 333 + "x",
        "".join(generate_prose(1, 3000).split()),
        "=" * 49,
        "=" * 48,
    ]
    assert encode_texts(codec, texts) == codec.library.encode(texts)


@settings(deadline=None, database=None, max_examples=300)
@given(rows=st.lists(st.lists(IDS, max_size=10), min_size=1, max_size=4))
def test_decode_matches_library_for_arbitrary_ids(codec, rows):
    ids = np.array(sum(rows, []), np.int32)
    offsets = arrays.sizes_to_offsets(np.array([len(row) for row in rows]))
    assert codec.decode(ids, offsets) == [codec.library.decode(row) for row in rows]


@pytest.mark.parametrize("lockstep_limit", [1, 100])
def test_merges_lowest_rank_pair_first_and_breaks_ties_leftmost(
    monkeypatch, lockstep_limit
):
    monkeypatch.setattr(agenda, "MAX_LOCKSTEP_SYMBOLS", lockstep_limit)
    rng = random.Random(8)
    merges = {
        (rng.randrange(6), rng.randrange(6)): (rng.randrange(4), rng.randrange(6))
        for _ in range(14)
    }
    words = [rng.choices(range(6), k=rng.randrange(20)) for _ in range(500)]

    def apply_merges(word):
        while candidates := [
            (merges[pair][0], position, pair)
            for position, pair in enumerate(zip(word, word[1:]))
            if pair in merges
        ]:
            _, position, pair = min(candidates)
            word = [*word[:position], merges[pair][1], *word[position + 2 :]]
        return word

    sizes = np.array([len(word) for word in words])
    symbols, offsets = agenda.PairMerger(merges).merge(
        np.array(sum(words, [])), arrays.sizes_to_offsets(sizes)
    )
    assert [word.tolist() for word in np.split(symbols, offsets[1:-1])] == list(
        map(apply_merges, words)
    )


def test_encode_block_raises_on_library_mismatch(monkeypatch, codec):
    monkeypatch.setattr(codec, "merger", agenda.PairMerger({}))
    monkeypatch.setattr(sentence_pieces, "_codec", lambda _model: codec)
    with pytest.raises(LibraryMismatchError):
        sentence_pieces._encode_block(
            pa.array(["the"]), SimpleNamespace(value=b""), verify=True, decode=False
        )


def test_decode_skips_null_ids_and_rejects_out_of_vocabulary_ids(spark, codec):
    ids_df = create_df(
        spark, "doc_id long, ids array<long>", [(1, None), (2, [1, None, 264, 2])]
    )
    assert collect_sorted_rows(
        decode_documents(ids_df, resolve_tokenizer_path(PIECE_MODEL))
    ) == [(1, ""), (2, "a")]
    with pytest.raises(ValueError, match="outside"):
        codec.decode(np.array([32000]), np.array([0, 1]))


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The malformed text is synthetic test data.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_sorted_rows(
        encode_documents(docs_df, resolve_tokenizer_path(PIECE_MODEL), decode=True),
        "decoded",
    ) == [("a�b",)]

"""Tests for tokenization, chunking and sequence packing."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import documents
from tests.support import create_df, collect_sorted_rows
from wellhouse.llm.packing import assemble_sequences, pack_pieces, plan_packing
from wellhouse.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from wellhouse.llm.tokenizing import tokenize_and_chunk


def reference_pieces(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def sequence_lengths(placements):
    """Assert that (sequence_id, offset, length) placements are contiguous and return the sorted sequence lengths."""
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    assert sorted(length_by_sequence) == list(range(len(length_by_sequence)))
    return sorted(length_by_sequence.values())


def test_tokenization_and_packing_match_reference(corpus):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    packed_df = pack_pieces(
        tokenize_and_chunk(corpus.docs, tokenizer_path, 4096, end_id=1), 4096
    )
    expected = list(reference_pieces(corpus.rows, tokenizer_path, 4096))
    assert_rows_equal_unordered(
        collect_rows(packed_df.drop("sequence_id", "offset")), expected
    )
    bins = brute_force.pack_sequentially([piece[3] for piece in expected], 4096)
    assert sequence_lengths(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ) == sorted(map(sum, bins))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, name):
    fragments = [
        *" .,;:!?'#<|_\n\u00a0\u2003\u0301\x1c\x85",
        " ",
        " ",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "42",
        "Ab",
    ]
    rng = random.Random(9)
    letters = [chr(code_point) for code_point in range(0x41, 0x460)]
    texts = [
        "".join(rng.choice(rng.choice([fragments, letters])) for _ in range(40))
        for _ in range(1500)
    ]
    rows = list(
        enumerate([*texts, " ".join(f"a{letter}b. {letter}!" for letter in letters)])
    )
    pieces_df = tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(name), 16, end_id=1
    )
    assert_rows_equal_unordered(
        collect_rows(pieces_df),
        reference_pieces(rows, resolve_tokenizer_path(name), 16),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_histogram_based_plan_matches_sequential_packing(case):
    capacity, lengths = case
    placements = [
        (
            step.first_sequence + sequence_index,
            step.offset + slot * step.length,
            step.length,
        )
        for step in plan_packing(Counter(lengths), capacity)
        for sequence_index in range(step.sequences)
        for slot in range(step.per_sequence)
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert sequence_lengths(placements) == sorted(
        map(sum, brute_force.pack_sequentially(lengths, capacity))
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(10**12) // length for length in range(1, 4097)},
                4096,
            )
        )
        < 50_000
    )


def test_packing_is_partition_invariant_with_duplicates_and_conflicting_columns(spark):
    rows = [(None, 4, "x", "y", 9)] * 30 + [
        (doc_id, 1 + doc_id % 10, None, None, None) for doc_id in range(60)
    ]
    pieces_df = create_df(
        spark, "doc_id long, length int, number string, salt string, offset long", rows
    )
    packed_df = pack_pieces(pieces_df.repartition(5), 10)
    assert packed_df.columns == [
        "doc_id",
        "length",
        "number",
        "salt",
        "sequence_id",
        "offset",
    ]
    assert (
        max(
            sequence_lengths(
                collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
            )
        )
        == 10
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.coalesce(1), 10)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, "length long", [(5,), (length,)]), 10)


def test_assemble_sequences_concatenates_pieces_in_offset_order(spark):
    pieces_df = create_df(
        spark,
        "doc_id long, length long, ids binary",
        [(1, 1, b"a"), (2, 3, b"bbb"), (3, 2, b"cc")],
    )
    sequences_df = assemble_sequences(pack_pieces(pieces_df, 4))
    assert collect_sorted_rows(sequences_df) == [
        (0, b"bbba", [2, 1], [0, 3]),
        (1, b"cc", [3], [0]),
    ]

"""Tests for the digests that query entry points compute from operator output."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm import brute_force
from tests.llm.samples import PASSAGE, generate_prose
from tests.llm.test_packing import reference_pieces
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from wellhouse.llm import queries

# The token and username are fake test data.
TEXT_WITH_SECRET = f"user=bob token = '{'ab12' * 6}'"
ROWS = list(
    enumerate(
        [
            None,
            TEXT_WITH_SECRET,
            PASSAGE,
            PASSAGE,
            *(generate_prose(seed, 30) for seed in range(10)),
        ]
    )
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_df(spark, "doc_id long, text string", ROWS).coalesce(1).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


def sha256_hex(text):
    return sha256((text or "").encode()).hexdigest()


def test_held_out_documents_are_excluded_from_training(spark, data_dir):
    held_out_ids = {
        doc_id for doc_id, _ in ROWS if crc32(str(doc_id).encode()) % 7 == 2
    }
    scores_df = queries.language_model_scores(spark, data_dir)
    assert (
        held_out_ids
        and {
            doc_id
            for doc_id, is_held_out in collect_sorted_rows(
                scores_df, "doc_id", "held_out"
            )
            if is_held_out
        }
        == held_out_ids
    )
    expected = brute_force.unigram_scores(
        [row for row in ROWS if row[0] not in held_out_ids], ROWS
    )
    assert_rows_equal(
        collect_sorted_rows(scores_df.drop("held_out", "score")), expected
    )


@pytest.mark.parametrize(
    ("query", "emptied"),
    [
        (queries.repeated_line_runs, {3}),
        (queries.repeated_substrings, {2, 3}),
        (queries.repeated_sentence_spans, {3}),
    ],
)
def test_duplicate_texts_are_emptied_and_other_digests_are_unchanged(
    spark, data_dir, query, emptied
):
    expected = [
        (doc_id, int(doc_id in emptied), sha256_hex("" if doc_id in emptied else text))
        for doc_id, text in ROWS
    ]
    assert (
        collect_sorted_rows(query(spark, data_dir), "doc_id", "n_spans", "kept_sha256")
        == expected
    )


def test_linked_spans_are_reported_but_excluded_from_base_digest(spark, data_dir):
    base_spans = "assign:9:42,hex:18:42"
    expected = [
        (0, 0, 0, 0, sha256_hex(""), "", 0),
        (1, 1, 0, 1, sha256_hex(base_spans), f"identifier:5:8,{base_spans}", 1),
    ]
    assert collect_sorted_rows(queries.secret_findings(spark, data_dir))[:2] == expected


def test_assignment_span_covers_full_match_and_sorts_by_name(spark, tmp_path):
    # These secrets are fake test data. In the second case, the variable name starts inside an access key.
    cases = {
        "😀 API_key': 'abc.def' token=short": "assign:2:20",
        f"AKIA{'MADEUP01' * 2}TOKEN={'ab12' * 6}": "access:0:25,assign:20:50,hex:26:50",
    }
    create_df(spark, "doc_id long, text string", list(enumerate(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = collect_sorted_rows(
        queries.secret_findings(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert findings == [
        (doc_id, spans, sha256_hex(spans))
        for doc_id, spans in enumerate(cases.values())
    ]


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir):
    expected = [
        (doc_id, f"{brute_force.simhash(text) % 2**64:016x}", doc_id - (doc_id == 3))
        for doc_id, text in ROWS
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == expected


def test_token_ids_are_hashed_as_decimal_strings(spark, data_dir):
    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = [(doc_id, text, processor.encode(text or "")) for doc_id, text in ROWS]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert (
        collect_sorted_rows(queries.sentence_piece_round_trip(spark, data_dir))
        == expected
    )


def test_packed_pieces_include_token_id_checksum(spark, data_dir):
    pieces = reference_pieces(
        ROWS,
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        queries.SEQUENCE_LENGTH,
    )
    packed_df = queries.packed_pieces(spark, data_dir).drop("sequence_id", "offset")
    assert collect_sorted_rows(packed_df) == [
        (*piece[:-1], crc32(piece[-1])) for piece in pieces
    ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        queries.resolve_tokenizer_path(queries.PIECE_MODEL)

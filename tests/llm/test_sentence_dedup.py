"""Tests for sentence span deduplication."""

from __future__ import annotations

import random

from tests.llm import brute_force
from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import documents
from tests.support import collect_sorted_rows
from wellhouse.llm.sentence_dedup import remove_repeated_spans


def assert_matches_brute_force(docs_df, rows, span=3, min_chars=50, long_chars=120):
    duplicate_positions = brute_force.find_duplicate_sentence_positions(
        rows, span, min_chars, long_chars
    )
    expected = []
    for doc_id, text in rows:
        *counts, remaining_sentences = brute_force.remove_positions(
            brute_force.sentences(text), duplicate_positions[doc_id, text or ""]
        )
        expected.append((doc_id, *counts, "".join(remaining_sentences)))
    assert_rows_equal_unordered(
        collect_rows(remove_repeated_spans(docs_df, span, min_chars, long_chars)),
        expected,
    )


def test_sentence_dedup_matches_brute_force(corpus):
    assert_matches_brute_force(corpus.docs, corpus.rows)


def test_handles_random_punctuation_and_whitespace(spark):
    rng = random.Random(5)
    fragments = [*"ab.!?\"') \n\t。", ". ", ".\n", "\u00a0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(1500)
    ]
    assert_matches_brute_force(
        documents(spark, rows), rows, span=2, min_chars=4, long_chars=5
    )


def test_preserves_first_occurrence_and_short_repeats(spark):
    span = "The first of three. The second, at 3.5 metres!\nAnd is this the third? "
    texts = [
        span,
        f"Before. {span.replace(' ', '  ')}After.",
        span.replace("third", "last"),
        "No. No. No. No. No.",
    ]
    result_df = remove_repeated_spans(documents(spark, list(enumerate(texts))))
    assert [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")] == [
        texts[0],
        "Before. After.",
        *texts[2:],
    ]


def test_single_long_sentence_counts_as_span(spark):
    sentence = "It goes on " + "and on " * 20 + "to its end. "
    result_df = remove_repeated_spans(
        documents(spark, [(1, f"One. {sentence}Two."), (2, f"Three. {sentence}Four.")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text")[1] == (2, "Three. Four.")


def test_long_text_with_periods_and_no_whitespace_is_one_sentence(spark):
    result_df = remove_repeated_spans(documents(spark, [(1, "a." * 500_000)]))
    assert collect_sorted_rows(result_df, "n_sentences", "n_removed") == [(1, 0)]

"""Tests for the log-frequency Bloom filter, the Bloom language model and the exact unigram model."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import documents, generate_prose, read_document_rows
from tests.support import assert_rows_equal, collect_sorted_rows
from wellhouse.llm.bloom_filter import LogFrequencyCode
from wellhouse.llm.corpus import read_documents
from wellhouse.llm.language_model import BloomLanguageModel, Smoothing
from wellhouse.llm.unigram_model import UnigramModel

# Use enough bits per insertion to make false positives negligible.
LOW_FALSE_POSITIVE_CODE = LogFrequencyCode(bits_per_insertion=512)


def exact_scores(training_texts, texts, order):
    return brute_force.interpolated_scores(
        training_texts, texts, order, Smoothing.max_weight, Smoothing.prior
    )


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    code = LogFrequencyCode()
    rng = np.random.default_rng(2)
    keys, absent_keys = np.split(
        rng.choice(2**32, 200_000, replace=False).astype(np.uint32), 2
    )
    levels = code.quantise(rng.zipf(2, len(keys)))
    bit_array = code.build(keys, levels)
    assert bit_array.nbytes <= 1.5 * levels.sum()
    assert np.all(code.probe(bit_array, keys) >= levels)
    assert (
        np.mean(code.probe(bit_array, keys) > levels) < 0.02
        and np.mean(code.probe(bit_array, absent_keys) > 0) < 0.02
    )


@pytest.mark.parametrize("base", [1.2, 2.0, 5.0])
def test_estimate_to_count_ratio_is_bounded_by_base(base):
    code = LogFrequencyCode(base)
    counts = np.array([1, 2, 3, 4, 7, 8, 1000, 10**15])
    ratios = code.estimates[code.quantise(counts)] / counts
    assert (
        np.all((1 / base < ratios) & (ratios < base))
        and code.estimates[code.quantise(np.array([0]))] == 0
    )


@pytest.mark.parametrize("max_common_tokens", [0, 100, 10**6])
def test_unigram_scores_match_reference_for_any_broadcast_limit(
    corpus, max_common_tokens
):
    training_rows = [
        row for row in corpus.rows if row[0] is not None and row[0] % 2 == 0
    ]
    scores_df = UnigramModel.fit(
        corpus.docs.filter("doc_id % 2 = 0"), max_common_tokens
    ).score(corpus.docs)
    expected = brute_force.unigram_scores(training_rows, corpus.rows)
    assert_rows_equal(
        *(
            sorted(rows, key=lambda row: (str(row[:-1]), row[-1]))
            for rows in (collect_sorted_rows(scores_df), expected)
        )
    )


def test_broadcast_and_sharded_scores_match_and_approximate_exact_model(corpus):
    model = BloomLanguageModel.fit(
        corpus.docs, code=LOW_FALSE_POSITIVE_CODE, shard_bytes=300_000
    )
    broadcast_rows, sharded_rows = (
        collect_sorted_rows(model.score(corpus.docs, ["doc_id", "text"], limit))
        for limit in (10**9, -1)
    )
    assert broadcast_rows == sharded_rows and len(broadcast_rows) == len(corpus.rows)
    texts = [text for _, text, _ in broadcast_rows]
    assert [score for _, _, score in broadcast_rows] == pytest.approx(
        exact_scores(texts, texts, 2), rel=0.005, abs=1
    )


def test_default_filter_false_positives_have_little_effect_on_scores(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    rows = sorted(read_document_rows(sample_dir))
    scores = np.array(
        [
            score
            for _, score in collect_sorted_rows(
                BloomLanguageModel.fit(docs).score(docs)
            )
        ]
    )
    texts = [text for _, text in rows]
    relative_errors = np.abs(scores / exact_scores(texts, texts, 2) - 1)
    assert relative_errors.mean() < 0.005 and np.quantile(relative_errors, 0.99) < 0.02


@pytest.mark.parametrize("order", [1, 3])
def test_low_false_positive_filter_matches_quantised_reference_scores(spark, order):
    texts = [
        None,
        "",
        "lo",
        *(generate_prose(seed, 40, vocabulary=12) for seed in range(30)),
    ]
    model = BloomLanguageModel.fit(
        documents(spark, list(enumerate(texts[:20]))),
        order,
        LOW_FALSE_POSITIVE_CODE,
        shard_bytes=500,
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(documents(spark, list(enumerate(texts))))
        )
    ]
    assert scores == pytest.approx(exact_scores(texts[:20], texts, order))


def test_model_fit_on_empty_corpus_returns_zero_scores(spark):
    model = BloomLanguageModel.fit(documents(spark, []))
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert (
        collect_sorted_rows(model.score(docs))
        == collect_sorted_rows(model.score(docs, max_broadcast_bytes=-1))
        == [(1, 0.0), (2, 0.0)]
    )


def test_held_out_texts_score_higher_than_reversed_texts(spark, sample_dir):
    model = BloomLanguageModel.fit(
        read_documents(spark, sample_dir).filter("doc_id % 7 > 0")
    )
    held_out = [
        text for doc_id, text in read_document_rows(sample_dir) if doc_id % 7 == 0
    ]
    rows = [
        (step, " ".join(text.split()[::step])) for text in held_out for step in (1, -1)
    ]
    totals = dict(
        collect_sorted_rows(
            model.score(documents(spark, rows)).groupBy("doc_id").sum("score")
        )
    )
    assert totals[1] > totals[-1]

"""Tests for the quality rules on repeated n-grams and lines."""

from __future__ import annotations

from tests.llm import brute_force
from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import documents, generate_prose
from tests.support import get_physical_plan, collect_sorted_rows
from wellhouse.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_repetition_metrics_match_brute_force(corpus):
    def compute_expected_metrics(text):
        counts = brute_force.repetition_counts(text)
        base_failed = counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
        return (
            *counts,
            base_failed,
            *(
                brute_force.duplicate_ngram_char_fraction(text, length)
                for length in (5, 8, 10)
            ),
        )

    share_columns = [f"dup_{length}gram_char_share" for length in (5, 8, 10)]
    metrics_df = measure_repetition(corpus.docs).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", *share_columns
    )
    assert_rows_equal_unordered(
        collect_rows(metrics_df),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in corpus.rows],
    )


def test_drop_repetitive_returns_passing_rows_unchanged(corpus):
    retained_texts = {
        text
        for (text,) in collect_sorted_rows(
            measure_repetition(corpus.docs, carry=["text"]).filter("kept"), "text"
        )
    }
    filtered_df = drop_repetitive(corpus.docs)
    assert filtered_df.dtypes == corpus.docs.dtypes
    assert_rows_equal_unordered(
        collect_rows(filtered_df),
        [row for row in collect_rows(corpus.docs) if row[1] in retained_texts],
    )


def test_reports_name_of_failed_rule(spark):
    filler = [f"w{i}" for i in range(60)]
    long_words = " ".join(letter * 20 for letter in "abcde")
    expected_rule_by_text = {
        " ".join(filler[:9]): "min_words",
        " ".join(filler[:10]): None,
        " ".join([*"abcde", *filler[:40], *"abcde"]): None,
        " ".join([*"abcde", *filler[:39], *"abcde"]): "repeat_words",
        "\n".join(
            ["ok", " ".join(filler[:30]), "ok", " ".join(filler[30:]), "ok"]
        ): "dup_line_share",
        "\n".join(["x" * 200, *filler, "x" * 200]): "dup_line_char_share",
        " ".join([long_words, *filler, long_words]): "dup_5gram_char_share",
    }
    results = collect_sorted_rows(
        measure_repetition(documents(spark, list(enumerate(expected_rule_by_text)))),
        "doc_id",
        "failed_rule",
        "kept",
    )
    assert [row[1:] for row in results] == [
        (rule, rule is None) for rule in expected_rule_by_text.values()
    ]


def test_ngram_length_is_configurable_and_ngrams_do_not_cross_documents(spark):
    rules = RepetitionRules(max_dup_ngram_char_shares={2: 0.5})
    metrics_df = measure_repetition(
        documents(spark, [(1, "a b c a b"), (2, "c a"), (3, "b c a")], 1), rules
    )
    assert collect_sorted_rows(metrics_df, "doc_id", "dup_2gram_char_share") == [
        (1, 0.4),
        (2, 0.0),
        (3, 0.0),
    ]


def test_result_column_replaces_conflicting_passthrough_column(spark):
    docs_df = documents(spark, [(1, generate_prose(1, 50))]).selectExpr(
        "*", "'old' AS KEPT"
    )
    metrics_df = measure_repetition(docs_df, carry=["doc_id", "KEPT"])
    assert collect_sorted_rows(metrics_df, "kept") == [(True,)]


def test_retains_high_quality_documents_without_shuffle(spark, large_dir):
    metrics_df = measure_repetition(
        spark.read.parquet(f"{large_dir}/documents.parquet")
    )
    assert "Exchange" not in get_physical_plan(metrics_df)
    high_quality_df = metrics_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    ).filter("quality = 1")
    kept_flags = [
        is_kept
        for (is_kept,) in collect_sorted_rows(
            high_quality_df.filter("NOT base_failed"), "kept"
        )
    ]
    assert sum(kept_flags) >= 0.98 * len(kept_flags) > 1000

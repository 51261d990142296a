"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import documents, generate_prose, with_conflicting_columns
from tests.llm.test_packing import reference_pieces
from tests.support import collect_sorted_rows
from wellhouse.llm.queries import (
    SEQUENCE_LENGTH,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)


def test_pipeline_filters_deduplicates_and_redacts_before_packing(spark, tmp_path):
    original = generate_prose(1, 3000)
    other = generate_prose(2, 100)
    # The password is fake test data.
    texts = [
        "spam " * 50,
        original,
        original.replace(" ", "  "),
        f"{original} more",
        f"{other} password=made-up",
        None,
    ]
    assert (
        brute_force.simhash(texts[1]) ^ brute_force.simhash(texts[3])
    ).bit_count() <= 3
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    retained_rows = [(1, original), (4, f"{other} password=[REDACTED]")]
    expected = reference_pieces(
        retained_rows, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_LENGTH
    )
    assert_rows_equal_unordered(
        collect_rows(packed_df.select("doc_id", "piece", "start", "length", "ids")),
        expected,
    )


def test_stages_preserve_schema_and_pack_all_remaining_rows(spark, corpus, tmp_path):
    docs_df = corpus.docs
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == corpus.docs.dtypes
        stage(spark, docs_df, "").write.parquet(str(tmp_path / name))
        stage_input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert collect_sorted_rows(
        docs_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(stage_input_df, "doc_id")
    assert docs_df.isEmpty() == (not corpus.rows)


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [4, 4, None]),
        ("exact_dedup", [1, 3, 4]),
        ("simhash_near_dedup", [1, 4]),
        ("secret_scans", [1, 2, 3, 4, 4, None]),
        ("best_fit_packing", [1, 2, 3, 4, 4, None]),
    ],
)
def test_each_stage_handles_null_blank_and_duplicate_rows(spark, name, staying):
    text = generate_prose(4, 60)
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, None), (2, ""), (3, " \n"), (4, text), (4, text), (None, text)]
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert_rows_equal_unordered(
        collect_rows(result_df.select("doc_id")), [(doc_id,) for doc_id in staying]
    )

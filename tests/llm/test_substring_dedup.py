"""Tests for the suffix index and byte-level deduplication of long substrings."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests.llm import brute_force
from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import PASSAGE, documents, generate_prose
from tests.support import get_physical_plan, collect_sorted_rows
from wellhouse.llm import suffix_index
from wellhouse.llm.substring_dedup import (
    remove_indexed_repeats,
    remove_repeated_substrings,
)
from wellhouse.llm.suffix_index import SuffixIndex
from wellhouse.llm.suffix_sampling import SamplingConfig, sample_suffixes


def assert_matches_brute_force(result_df, rows, min_length=200):
    expected = []
    for (doc_id, text), positions in zip(
        rows, brute_force.find_duplicate_byte_positions(rows, min_length)
    ):
        *counts, remaining_bytes = brute_force.remove_positions(
            (text or "").encode(), positions
        )
        expected.append((doc_id, *counts, bytes(remaining_bytes)))
    assert_rows_equal_unordered(collect_rows(result_df), expected)


def test_substring_dedup_matches_brute_force(corpus):
    assert_matches_brute_force(
        remove_repeated_substrings(corpus.docs, batches=2), corpus.rows
    )


def test_match_requires_min_length_within_one_document(spark):
    letters = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=600))
    full_match = letters[:200]
    short_match = letters[200:399]
    split_match = letters[400:]
    texts = [
        full_match,
        f"1{full_match}2",
        f"3{short_match}4",
        f"5{short_match}6",
        split_match[:100],
        split_match[100:],
        split_match,
        "é" * 100,
        "ü" * 101,
    ]
    result_df = remove_repeated_substrings(
        documents(spark, list(enumerate(texts)), 1), batches=1
    )
    assert [
        n_removed
        for _, n_removed in collect_sorted_rows(result_df, "doc_id", "n_removed")
    ] == [200, 200, 0, 0, 0, 0, 0, 0, 202]


@pytest.mark.parametrize(
    ("sampling", "max_bucket"),
    [(SamplingConfig(40, 8), 3), (SamplingConfig(16, 16), 512)],
)
def test_finds_all_matches_with_periodic_text_and_skewed_buckets(
    spark, sampling, max_bucket
):
    rng = random.Random(max_bucket)
    fragments = [
        "ab" * 9,
        "a" * 25,
        "a shared phrase of some length",
        *"abc",
        "0123456789",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(120)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows), sampling, batches=3, max_bucket=max_bucket
    )
    assert_matches_brute_force(result_df, rows, sampling.min_length)


def test_index_compacts_equal_sized_levels_and_can_be_reopened(spark, tmp_path):
    rows = [
        (doc_id, generate_prose(doc_id, 80) + PASSAGE[7 * doc_id :] * (doc_id % 2))
        for doc_id in range(10)
    ]
    index = SuffixIndex(spark, str(tmp_path), shards=3)
    level_batch_counts = []
    for start in (0, 2, 4, 6):
        index.add(documents(spark, rows[start : start + 2]))
        level_batch_counts.append([level.batches for level in index.levels])
    assert level_batch_counts == [[1], [2], [2, 1], [4]]
    assert [str(level_dir) for level_dir in tmp_path.glob("level-*")] == [
        index.levels[0].path
    ]

    reopened_index = SuffixIndex(
        spark, str(tmp_path), SamplingConfig(50, 10), shards=99
    )
    reopened_index.add(documents(spark, rows[8:]))
    assert_matches_brute_force(
        remove_indexed_repeats(documents(spark, rows), reopened_index), rows
    )

    shards = [
        collect_rows(spark.read.parquet(str(file)))
        for file in Path(index.levels[0].path).glob("*.parquet")
    ]
    assert len(shards) == 3 and all(shard == sorted(shard) for shard in shards)
    plan = get_physical_plan(
        suffix_index._join_suffix_arrays(
            *map(reopened_index._read_level, reopened_index.levels), "full"
        )
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_suffix_sampling_is_sparse_even_for_single_character_runs(spark):
    text = generate_prose(1, 20_000)
    suffixes_df = sample_suffixes(
        documents(spark, [(1, text), (2, "a" * 10**5)]), SamplingConfig()
    )
    counts = dict(collect_sorted_rows(suffixes_df.groupBy("doc_id").count()))
    assert counts[1] < len(text.encode()) / 60 and counts[2] == 2

"""Tests for counting quotient filters and the exact deduplication built on them."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import documents
from tests.support import collect_sorted_rows
from wellhouse.llm import exact_dedup
from wellhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    repeated_fingerprints,
)
from wellhouse.llm.quotient_filter import CountingQuotientFilter
from wellhouse.sql_text import load_sql

# Values at either end of the uint64 range collide in a single run or shift runs past the last home slot.
FINGERPRINTS = st.one_of(
    st.integers(0, 20), st.integers(2**64 - 20, 2**64 - 1), st.integers(0, 2**64 - 1)
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(FINGERPRINTS, max_size=80), min_size=1, max_size=5))
def test_serialized_filters_of_any_size_merge_losslessly(partitions):
    serialized = [
        CountingQuotientFilter.of(np.array(partition, np.uint64)).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized)
    ).items()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_serialized_filter_is_smaller_than_raw_distinct_fingerprints():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64)
    assert (
        len(
            CountingQuotientFilter.of(
                np.append(fingerprints, [fingerprints[0]] * 10**5)
            ).to_bytes()
        )
        < fingerprints.nbytes
    )


def test_duplicates_are_counted_across_partitions(spark):
    fingerprints_df = spark.range(0, 3000, 1, 7).selectExpr(
        "IF(id % 3 = 0, -1, id % 2998) AS fingerprint"
    )
    assert collect_sorted_rows(repeated_fingerprints(fingerprints_df, shards=5)) == [
        (-1, 1000),
        (1, 2),
    ]


def test_duplicate_report_matches_reference_sql(corpus):
    with duckdb.connect() as conn:
        conn.register("documents", corpus.docs.select("doc_id", "text").toArrow())
        expected = conn.sql(load_sql("llm/exact_duplicates"))
        actual_df = find_exact_duplicates(corpus.docs)
        assert actual_df.columns == expected.columns
        assert_rows_equal_unordered(collect_rows(actual_df), expected.fetchall())


def test_dedup_keeps_one_complete_row_per_text(corpus):
    first_row_by_text = {}
    for row in sorted(
        collect_rows(corpus.docs), key=lambda row: (row[0] is None, row[0])
    ):
        first_row_by_text.setdefault(brute_force.normalize_whitespace(row[1]), row)
    deduplicated_df = drop_exact_duplicates(corpus.docs)
    assert deduplicated_df.dtypes == corpus.docs.dtypes
    assert_rows_equal_unordered(
        collect_rows(deduplicated_df), first_row_by_text.values()
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_fingerprint_collisions_do_not_cause_false_duplicates(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    texts = ["a b", "a\t\r\n b", "a b ", "A b", "a\u00a0b", "ab", None, "", " ", "\n\n"]
    docs = documents(spark, list(enumerate(texts)))
    keep_ids = [
        keep_id
        for _, keep_id in collect_sorted_rows(
            find_exact_duplicates(docs, fingerprint_bits=1), "doc_id", "keep_id"
        )
    ]
    assert keep_ids == [0, 0, 2, 3, 4, 5, 6, 6, 8, 8]
    assert [
        doc_id
        for doc_id, _ in collect_sorted_rows(
            drop_exact_duplicates(docs, fingerprint_bits=1)
        )
    ] == sorted(set(keep_ids))

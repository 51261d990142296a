"""Helpers for comparing results that contain nulls, arrays and duplicate rows."""

from __future__ import annotations

from collections import Counter


def collect_rows(df):
    """Collect DataFrame rows as tuples, converting structs to dicts."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal_unordered(actual, expected):
    """Assert that the rows are equal as multisets. On failure, show a few truncated mismatches."""
    actual, expected = Counter(map(repr, actual)), Counter(map(repr, expected))
    unexpected, missing = (
        [row[:300] for row in rows][:3]
        for rows in (actual - expected, expected - actual)
    )
    assert (unexpected, missing) == ([], [])

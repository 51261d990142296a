"""Tests for the generic operators, checked against plain Python on small random datasets."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count, when

from tests.support import (
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wellhouse.operators import constraints
from wellhouse.operators.calendar import as_of_join
from wellhouse.operators.joins import flag_matches, lookup_join, anti_join
from wellhouse.operators.keys import fill_surrogate_keys
from wellhouse.operators.periods import count_overlaps, merge_periods
from wellhouse.operators.ranking import (
    WINDOW_GROUP_LIMIT_CONF,
    top_n_per_group,
    latest_per_key,
    with_row_number,
)
from wellhouse.operators.validation import Rule, reject_reason


def day(offset):
    return date(2024, 1, 1) + timedelta(days=offset)


@pytest.fixture
def grouped_values():
    """Return distinct values in random order, with about half of them under one hot key."""
    rng = random.Random(1)
    return [
        (rng.choice(["hot", "hot", "hot", "", "b", None]), value)
        for value in rng.sample(range(5000), 600)
    ]


@pytest.fixture
def spans():
    """Return (key, start, end) intervals, including adjacent, overlapping, empty and reversed ones."""
    rng = random.Random(2)
    starts = [(rng.choice([None, *"abcdefghij"]), rng.randrange(30)) for _ in range(90)]
    return [(key, start, start + rng.randint(-1, 5)) for key, start in starts]


def create_versions_df(spark, spans):
    rows = [(key, day(start), day(end)) for key, start, end in spans]
    return create_df(spark, "key string, effective_from date, effective_to date", rows)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [("a", 1, "old", "old"), ("a", 2, None, "new"), (None, 1, "only", None)]
    rows = create_df(spark, "key string, n int, x string, y string", rows)
    latest_df = latest_per_key(rows, ["key"], ["n"], rows_seen=count("*"))
    assert collect_sorted_rows(latest_df) == [
        (None, 1, "only", None, 1),
        ("a", 2, None, "new", 2),
    ]


@pytest.mark.parametrize("limit", ["149", "150"], ids=["in slices", "within tasks"])
def test_top_n_per_group_returns_largest_values(spark, grouped_values, limit):
    df = create_df(spark, "key string, value int", grouped_values).repartition(5)
    expected = [
        row
        for row in grouped_values
        if sum(k == row[0] and v > row[1] for k, v in grouped_values) < 150
    ]
    with settings(spark, {WINDOW_GROUP_LIMIT_CONF: limit}):
        top_df = top_n_per_group(df, ["key"], "value", 150)
        assert ("WindowGroupLimit" in get_physical_plan(top_df)) != (
            "xxhash64" in get_physical_plan(top_df)
        )
        assert collect_sorted_rows(top_df) == sort_rows(expected)


def test_row_numbers_are_consecutive_across_partitions_of_large_group(
    spark, grouped_values
):
    df = create_df(spark, "key string, value int", grouped_values)
    expected = [
        (key, value, sum(k == key and v <= value for k, v in grouped_values))
        for key, value in grouped_values
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_rows(
            with_row_number(df, ["key"], ["value"], "number")
        ) == sort_rows(expected)


def test_joins_are_null_safe_and_do_not_fan_out(spark):
    df = create_df(spark, "key string", [("a",), ("a",), (None,), ("",)])
    lookup_df = create_df(
        spark, "key string, value int", [("a", 1), ("a", 1), (None, 2)]
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df.distinct(), ["key"])) == [
        (None, 2),
        ("", None),
        ("a", 1),
        ("a", 1),
    ]
    assert collect_sorted_rows(flag_matches(df, lookup_df, ["key"], "seen")) == [
        (None, True),
        ("", False),
        *[("a", True)] * 2,
    ]
    assert collect_sorted_rows(anti_join(df, lookup_df, ["key"])) == [("",)]


def test_merge_periods_combines_overlapping_and_adjacent_intervals(spark, spans):
    covered = {
        (key, offset) for key, start, end in spans for offset in range(start, end)
    }
    expected = []
    for key, start in covered - {(key, offset + 1) for key, offset in covered}:
        end = next(
            offset for offset in range(start, 99) if (key, offset) not in covered
        )
        expected.append(
            (
                key,
                day(start),
                day(end),
                sum(k == key and start <= s < e <= end for k, s, e in spans),
            )
        )
    assert collect_sorted_rows(
        merge_periods(create_versions_df(spark, spans), ["key"])
    ) == sort_rows(expected)


def test_count_overlaps_matches_brute_force_count(spark, spans):
    daily_counts = Counter(
        (key, offset) for key, start, end in spans for offset in range(start, end)
    )
    expected = Counter()
    for key, start, end in spans:
        expected[key] += any(
            daily_counts[key, offset] > 1 for offset in range(start, end)
        )
    assert dict(
        collect_sorted_rows(count_overlaps(create_versions_df(spark, spans), ["key"]))
    ) == dict(expected)


def test_as_of_join_ignores_future_records(spark):
    history_df = create_df(
        spark,
        "key string, known_on date, value int",
        [("a", day(2), 20), ("a", day(5), None)],
    )
    query_df = create_df(
        spark,
        "key string, asked_on date",
        [*(("a", day(n)) for n in (1, 2, 2, 4, 9)), ("b", day(9))],
    )
    actual = collect_sorted_rows(
        as_of_join(query_df, history_df, "key", "asked_on", "known_on")
    )
    assert [row[2:] for row in actual] == [
        (None, None),
        (day(2), 20),
        (day(2), 20),
        (day(5), None),
        (None, None),
    ]


@pytest.mark.parametrize("tasks", [3, 60])
def test_new_surrogate_keys_are_unique_and_bounded(spark, tasks):
    df = spark.range(0, 600, 1, tasks).withColumn(
        "key", when(col("id") % 2 == 0, col("id"))
    )
    keys = dict(collect_sorted_rows(fill_surrogate_keys(df, "key", after=1000)))
    new_keys = {key for row_id, key in keys.items() if row_id % 2}
    assert all(key == row_id for row_id, key in keys.items() if row_id % 2 == 0)
    assert len(new_keys) == 300
    assert (
        1000 < min(new_keys) and max(new_keys) <= 1000 + max(tasks, 300 // tasks) ** 2
    )


def test_constraint_violation_reports_all_failed_constraints(spark):
    df = create_df(
        spark,
        "a string, b int",
        [("x", 1), ("x", 1), ("x", 2), (None, 3), (None, 3), ("long", 4)],
    )
    checks = (
        constraints.not_null("ab")
        | constraints.unique("ab")
        | constraints.build_length_checks({"a": 3})
    )
    with pytest.raises(constraints.ConstraintViolation) as exc_info:
        constraints.enforce_constraints(df, "table", checks)
    assert exc_info.value.violations == {
        "not null a": 2,
        "unique (a, b)": 1,
        "width 3 of a": 1,
    }


def test_reject_reason_prefers_failed_rule_over_null_result(spark):
    reasons = {(1, 1): None, (0, 0): "FIRST", (None, 0): "SECOND", (None, 1): "OTHER"}
    rules = [Rule("FIRST", col("a") == 1), Rule("SECOND", col("b") == 1)]
    validated_df = create_df(spark, "a int, b int", list(reasons)).withColumn(
        "reason", reject_reason(rules)
    )
    assert {
        (a, b): reason for a, b, reason in collect_sorted_rows(validated_df)
    } == reasons

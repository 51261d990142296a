"""Tests for skewed joins of documents to their groups, where one hot key has a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from wellhouse.llm.hot_keys import join_skewed_groups
from wellhouse.llm.steps import step_settings

ROW_COUNT = 3000


@pytest.fixture
def rows(spark):
    return spark.range(ROW_COUNT).selectExpr(
        "NULLIF(id, 3) AS doc_id", "IF(id % 3 = 0, -1, id DIV 2) AS key"
    )


@pytest.fixture
def groups(rows):
    return (
        rows.groupBy("key")
        .agg(F.min("doc_id").alias("first"), count("*").alias("count"))
        .filter("count > 1")
    )


@pytest.mark.parametrize("max_broadcast", [0, 10, ROW_COUNT])
def test_skewed_join_matches_left_join_for_any_broadcast_limit(
    rows, groups, max_broadcast
):
    actual_df = join_skewed_groups(rows, groups, "key", max_broadcast)
    expected_df = rows.join(groups, "key", "left")
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal_unordered(collect_rows(actual_df), collect_rows(expected_df))


def test_hot_key_is_spread_across_partitions_without_aqe(spark, rows, groups):
    with step_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_sizes = (
            join_skewed_groups(rows, groups, "key", max_broadcast=10)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < ROW_COUNT / 5

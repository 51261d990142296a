"""Tests for the physical plan properties that let jobs scale to large or skewed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import get_physical_plan, settings
from wellhouse.marts import queries as marts
from wellhouse.operators.joins import lookup_join
from wellhouse.operators.ranking import deduplicate_by_key, latest_per_key
from wellhouse.quality import queries as quality
from wellhouse.sources.price_pages import page_records
from wellhouse.sources.tables import read_table

# Lower the size thresholds so Spark plans kilobytes of test data as it would gigabytes on a cluster.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    spark, skewed_rows, how, hot_key
):
    df = skewed_rows.replace({0: hot_key}, subset=["key"])
    with settings(spark, LARGE_DATA_CONF):
        lookup_df = (
            df.groupBy("key")
            .agg(F.max("id").alias("last_id"))
            .filter("last_id % 2 = 0")
        )
        result_df = lookup_join(df, lookup_df, ["key"], how).groupBy("key").sum()
        result_df.collect()
        assert "skew=true" in get_physical_plan(result_df)


def test_latest_per_key_partially_aggregates_before_shuffle(skewed_rows):
    plan = get_physical_plan(latest_per_key(skewed_rows, ["key"], ["id"]))
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan.split("Exchange")[1]


def test_deduplicate_by_key_drops_duplicates_before_shuffle(skewed_rows):
    plan = get_physical_plan(deduplicate_by_key(skewed_rows, ["key"]))
    assert (
        plan.count("Exchange") == 1 and "WindowGroupLimit" in plan.split("Exchange")[1]
    )


def test_market_trend_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(marts.market_trend(spark, sample_dir))
    assert (
        "EqualTo(series_code,CRUDE_REF)" in plan and "EqualTo(is_current,true)" in plan
    )
    assert (
        "struct<snapshot_date:date,well_id:string,operator_code:string,well_total_depth:decimal(10,2)>"
        in plan
    )


def test_validation_reads_only_columns_used_by_rules(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(quality.reconcile_layers(spark, sample_dir))
    assert (
        "struct<run_date:date,uwi_display_format:string,license_issue_date:string,well_total_depth:string>"
        in plan
    )


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir):
    plan = get_physical_plan(
        page_records(read_table(spark, sample_dir, "price_pages")).filter(
            "period IS NOT NULL"
        )
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1

"""Detect changes between consecutive extracts and changes not captured by the well dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    max_by,
    struct,
    when,
)

from wellhouse.cleansing.wells import (
    INVALID_DATE,
    NEGATIVE_DEPTH,
    clean_wells,
    is_valid_well,
    validate_wells,
)
from wellhouse.functions.text import comparison_key, null_to_empty
from wellhouse.operators.calendar import (
    compare_consecutive,
    get_adjacent_dates,
    filter_latest_date,
)
from wellhouse.operators.joins import lookup_join
from wellhouse.operators.ranking import latest_per_key
from wellhouse.schemas import TRACKED_WELL_COLUMNS
from wellhouse.scratch import materialize

# Stored with a well's version, but never refreshed while that version is current.
UNTRACKED_WELL_COLUMNS = (
    "well_name",
    "field_code",
    "licensee_code",
    "fluid_desc",
    "well_total_depth",
)


def change_feed(extracts_df: DataFrame) -> DataFrame:
    """Return the wells added, removed or changed in a tracked column between consecutive extracts.

    Each well is compared using its last valid row, so a well whose rows all become invalid is reported as removed.
    """
    key = ["well_id", "run_date"]
    wells_df = clean_wells(extracts_df).select(*key, "row_id", *TRACKED_WELL_COLUMNS)
    latest_df = latest_per_key(wells_df, key, ["row_id"]).drop("row_id")
    compared_df = compare_consecutive(
        latest_df, get_adjacent_dates(extracts_df, "run_date"), "well_id", "run_date"
    )
    before, after = (
        comparison_key([f"{side}.{name}" for name in TRACKED_WELL_COLUMNS])
        for side in ("before", "after")
    )
    change = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(before != after, "changed")
    )
    value_columns = [
        col(f"{side}.{name}").alias(f"{prefix}_{name}")
        for name in TRACKED_WELL_COLUMNS
        for prefix, side in (("old", "before"), ("new", "after"))
    ]
    previous_run_date = col("previous_date").alias("previous_run_date")
    feed_df = compared_df.select(
        "run_date",
        "well_id",
        previous_run_date,
        change.alias("change_type"),
        *value_columns,
    )
    return feed_df.dropna(subset=["change_type"])


def quarantine_recovery(extracts_df: DataFrame) -> DataFrame:
    """Return the rejection dates, last reason and next valid run of each well rejected for its date or depth."""
    validated_df = validate_wells(extracts_df).withColumnRenamed(
        "uwi_display_format", "well_id"
    )
    rejected_df = (
        validated_df.filter(col("reject_reason").isin(INVALID_DATE, NEGATIVE_DEPTH))
        .groupBy("well_id")
        .agg(
            F.min("run_date").alias("first_rejected"),
            F.max("run_date").alias("last_rejected"),
            count_distinct("run_date").alias("rejected_runs"),
            max_by("reject_reason", struct("run_date", "row_id")).alias("last_reason"),
        )
    )
    rejected_df = materialize(rejected_df, "rejected-wells")
    # A well can appear many times, so deduplicate to one row per well and run before joining to the rejections.
    valid_runs_df = (
        validated_df.filter(isnull("reject_reason"))
        .select("well_id", "run_date")
        .distinct()
    )
    recoveries_df = (
        valid_runs_df.join(rejected_df, "well_id")
        .filter(col("run_date") > col("last_rejected"))
        .groupBy("well_id")
        .agg(F.min("run_date").alias("recovered_on"))
    )
    return rejected_df.join(recoveries_df, "well_id", "left")


def vanished_wells(dim_well: DataFrame, extracts_df: DataFrame) -> DataFrame:
    """Return the wells that are still current but have no valid row in the latest extract, with the cause."""
    current_df = (
        dim_well.filter("is_current")
        .groupBy("well_id")
        .agg(
            count("*").alias("current_rows"),
            F.min("effective_from").alias("current_since"),
        )
    )
    last_seen_df = extracts_df.groupBy(col("uwi_display_format").alias("well_id")).agg(
        F.max("run_date").alias("last_listed"),
        F.max(when(is_valid_well(), col("run_date"))).alias("last_staged"),
    )
    latest_run = col("latest_run")
    cause = when(col("last_listed") == latest_run, "invalid").otherwise("absent")
    return (
        current_df.join(last_seen_df, "well_id", "left")
        .withColumn("latest_run", extracts_df.agg(F.max("run_date")).scalar())
        .filter(isnull("last_staged") | (col("last_staged") < latest_run))
        .select(
            "well_id",
            cause.alias("cause"),
            "last_staged",
            "current_rows",
            "current_since",
        )
    )


def untracked_drift(dim_well: DataFrame, extracts_df: DataFrame) -> DataFrame:
    """Return untracked values in current versions that differ from the latest extract and that no merge will update."""
    columns = [*TRACKED_WELL_COLUMNS, *UNTRACKED_WELL_COLUMNS]
    wells_df = clean_wells(filter_latest_date(extracts_df, "run_date")).withColumn(
        "staged", struct(*columns)
    )
    staged_df = latest_per_key(
        wells_df.select("well_id", "row_id", "staged"), ["well_id"], ["row_id"]
    )
    tracked_match = comparison_key(TRACKED_WELL_COLUMNS) == comparison_key(
        [f"staged.{name}" for name in TRACKED_WELL_COLUMNS]
    )

    def pair_values(name: str) -> Column:
        stored_value = col(name).cast("string")
        staged_value = col(f"staged.{name}").cast("string")
        return struct(
            stored_value.alias("stored_value"), staged_value.alias("staged_value")
        ).alias(name)

    return (
        lookup_join(dim_well.filter("is_current"), staged_df, ["well_id"], "inner")
        .filter(tracked_match)
        .unpivot(
            ["well_sk", "well_id"],
            [pair_values(name) for name in UNTRACKED_WELL_COLUMNS],
            "column_name",
            "pair",
        )
        .select("well_sk", "column_name", "well_id", "pair.*")
        .filter(null_to_empty("stored_value") != null_to_empty("staged_value"))
    )

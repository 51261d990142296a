"""Snapshots joined to the dimension versions that were valid on their dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, zeroifnull

from wellhouse.operators.calendar import distinct_dates_array
from wellhouse.operators.joins import lookup_join, anti_join
from wellhouse.operators.periods import explode_valid_dates
from wellhouse.operators.ranking import latest_per_key
from wellhouse.operators.totals import union_all


def operator_as_of(snapshots: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """The licensees that each operator had on each snapshot date; one null row where it had no version."""
    operator_day = ["snapshot_date", "operator_code"]
    holdings = (
        snapshots.dropna(subset=["operator_code"])
        .groupBy(*operator_day)
        .agg(count_distinct("well_id").alias("operator_wells"))
    )
    licensees = (
        _explode_by_snapshot_date(dim_operator, snapshots)
        .groupBy(*operator_day, "licensee_code")
        .agg(F.max("operator_sk").alias("operator_sk"))
    )
    # An outer join could not split the licensees of a hot operator over tasks; an inner join can.
    rows = union_all(
        [
            lookup_join(licensees, holdings, operator_day, "inner"),
            anti_join(holdings, licensees, operator_day),
        ]
    )
    return rows.select(*operator_day, "licensee_code", "operator_sk", "operator_wells")


def snapshot_dimension_keys(
    snapshots: DataFrame, dim_well: DataFrame, dim_licence_status: DataFrame
) -> DataFrame:
    """Each snapshot row with its newest valid well version and its status key; nulls expose the orphans."""
    well_day = ["well_id", "snapshot_date"]
    version = ["well_sk", "well_stat_code", "licensee_code"]
    valid = _explode_by_snapshot_date(dim_well, snapshots).select(*well_day, *version)
    # These are as many as the snapshot rows, though the planner takes them to be as few as the versions.
    versions = latest_per_key(
        valid, well_day, ["well_sk"], valid_versions=count("*")
    ).hint("merge")
    statuses = dim_licence_status.groupBy("licence_status").agg(
        F.max("licence_status_sk").alias("licence_status_sk")
    )
    return lookup_join(
        lookup_join(snapshots, statuses, ["licence_status"]), versions, well_day
    ).select(
        *("snapshot_date", "snapshot_sk", "well_id"),
        zeroifnull("valid_versions").alias("valid_versions"),
        *version,
        "licence_status_sk",
    )


def _explode_by_snapshot_date(versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    return explode_valid_dates(
        versions, distinct_dates_array(snapshots, "snapshot_date"), "snapshot_date"
    )

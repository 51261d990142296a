"""Marts for well counts, category distributions and depth statistics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    when,
)

from wellhouse import schemas
from wellhouse.functions.stats import (
    to_hundredths,
    mean_amount,
    mean_from_totals,
    sum_if,
)
from wellhouse.functions.text import blank_to_null, empty_to_null, label_blank
from wellhouse.marts.common import (
    ACTIVE_MODES,
    count_active_wells,
    current_wells,
    get_well_timelines,
)
from wellhouse.operators.calendar import distinct_dates_array
from wellhouse.operators.joins import flag_matches, lookup_join
from wellhouse.operators.totals import union_all, with_share
from wellhouse.scratch import materialize

# Maps each dashboard filter column to the flag marking rows where that column is rolled up.
DASHBOARD_FILTERS = {
    "field_code": "all_fields",
    "fluid_desc": "all_fluids",
    "licence_status": "all_statuses",
}


def registry_totals(snapshots: DataFrame) -> DataFrame:
    """Compute exact summary metrics for each snapshot."""
    return snapshots.groupBy("snapshot_date").agg(
        count("*").alias("well_rows"),
        count_distinct("well_id").alias("wells"),
        count_distinct(blank_to_null("operator_code")).alias("operators"),
        count_distinct(blank_to_null("field_code")).alias("field_count"),
        mean_amount("well_total_depth").alias("avg_well_depth"),
    )


def active_wells_by_field_operator(
    snapshots: DataFrame, active_modes: Sequence[str] = ACTIVE_MODES
) -> DataFrame:
    """Count total and active wells per snapshot date, field and operator."""
    return count_active_wells(
        snapshots, ["snapshot_date", "field_code", "operator_code"], active_modes
    )


def fluid_share(snapshots: DataFrame) -> DataFrame:
    """Compute each fluid's share of rows per snapshot. Missing fluids are labelled ``Blank``."""
    by_fluid = snapshots.groupBy(
        "snapshot_date", label_blank("fluid_desc").alias("fluid")
    )
    return with_share(
        by_fluid.agg(count("*").alias("well_rows")),
        "well_rows",
        "row_share",
        ["snapshot_date"],
    )


def licence_status_distribution(
    snapshots: DataFrame, dim_licence_status: DataFrame
) -> DataFrame:
    """Count wells per snapshot and dimension status, including unused ones. Unknown statuses are grouped as null."""
    known_status = when(col("is_known"), col("licence_status")).alias("licence_status")
    wells = flag_matches(snapshots, dim_licence_status, ["licence_status"], "is_known")
    placeholders = dim_licence_status.withColumn(
        "dates", distinct_dates_array(snapshots, "snapshot_date")
    ).select(explode("dates").alias("snapshot_date"), "licence_status")
    counts = (
        union_all(
            [wells.select("snapshot_date", known_status, "well_id"), placeholders]
        )
        .groupBy("snapshot_date", "licence_status")
        .agg(
            count("well_id").alias("well_rows"),
            count_distinct("well_id").alias("wells"),
        )
    )
    rows_per_date = snapshots.groupBy("snapshot_date").agg(count("*").alias("all_rows"))
    with_totals = counts.join(broadcast(rows_per_date), "snapshot_date")
    return with_totals.select(
        *counts.columns, (col("well_rows") / col("all_rows")).alias("row_share")
    )


def well_type_distribution(wells: DataFrame, dim_well_type: DataFrame) -> DataFrame:
    """Count clean wells per run and well type, with the type's oldest surrogate key. Empty strings count as null."""
    type_columns = schemas.WELL_TYPE.names
    normalized_columns = [
        empty_to_null(column).alias(column) for column in type_columns
    ]
    counts = wells.groupBy("run_date", *normalized_columns).agg(
        count_distinct("well_id").alias("wells")
    )
    surrogate_keys = dim_well_type.groupBy(*normalized_columns).agg(
        F.min("well_type_sk").alias("well_type_sk")
    )
    return lookup_join(counts, surrogate_keys, type_columns).select(
        "run_date", *type_columns, "well_type_sk", "wells"
    )


def status_code_distribution(dim_well: DataFrame) -> DataFrame:
    """Compute the count, share and depth statistics of current wells per status code."""
    status_stats = (
        current_wells(dim_well, "well_stat_code", "well_total_depth")
        .groupBy("well_stat_code")
        .agg(
            count("*").alias("wells"),
            mean_amount("well_total_depth").alias("avg_well_depth"),
            F.max("well_total_depth").alias("max_well_depth"),
        )
    )
    shares = with_share(status_stats, "wells", "well_share")
    return shares.select(
        "well_stat_code", "wells", "well_share", "avg_well_depth", "max_well_depth"
    )


def deepest_wells(dim_well: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the deepest current wells, breaking ties by lowest id. Only ``top_n`` rows per task are ranked."""
    output_columns = ["well_name", "field_code", "operator_code", "well_total_depth"]
    sort_order = [desc("well_total_depth"), asc("well_id")]
    deepest = (
        current_wells(dim_well, *output_columns)
        .dropna(subset=["well_total_depth"])
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return deepest.select(
        row_number().over(Window.orderBy(*sort_order)).alias("depth_rank"),
        "well_id",
        *output_columns,
    )


def well_activity_summary(snapshots: DataFrame) -> DataFrame:
    """Compute row count, distinct wells and mean depth per snapshot for every dashboard filter combination.

    A cube with a distinct count would shuffle every well eight times. Counts are additive for wells
    that appear once per date, so those wells are pre-aggregated, and only the few duplicated wells
    enter the cube by id.
    """
    key_columns = ["well_id", "snapshot_date"]
    duplicates = (
        snapshots.groupBy(*key_columns)
        .agg(count("*").alias("listings"))
        .filter(col("listings") > 1)
    )
    duplicate_well_id = when(isnotnull("listings"), col("well_id")).alias(
        "repeated_well"
    )
    pre_aggregated = (
        lookup_join(snapshots, materialize(duplicates, "repeated-wells"), key_columns)
        .groupBy("snapshot_date", *DASHBOARD_FILTERS, duplicate_well_id)
        .agg(
            count("*").alias("rows"),
            F.sum(to_hundredths("well_total_depth")).alias("depth_total"),
            count("well_total_depth").alias("depths"),
        )
    )
    grouping_sets = [
        ["snapshot_date", *subset]
        for size in range(len(DASHBOARD_FILTERS) + 1)
        for subset in combinations(DASHBOARD_FILTERS, size)
    ]
    non_duplicate_count = sum_if("rows", isnull("repeated_well"))
    return pre_aggregated.groupingSets(
        grouping_sets, "snapshot_date", *DASHBOARD_FILTERS
    ).agg(
        *(
            (grouping(column) == 1).alias(flag)
            for column, flag in DASHBOARD_FILTERS.items()
        ),
        F.sum("rows").alias("well_rows"),
        (non_duplicate_count + count_distinct("repeated_well")).alias("wells"),
        mean_from_totals("depth_total", "depths").alias("avg_well_depth"),
    )


def mode_transitions(dim_well: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of mode periods by mode and next mode (null if there is none)."""
    well_window = Window.partitionBy("well_id").orderBy("effective_from")
    mode_periods = (
        get_well_timelines(dim_well, "mode_desc")
        .withColumn("from_mode", label_blank("mode_desc"))
        .withColumn(
            "goes_on", lag("from_mode").over(well_window).eqNullSafe(col("from_mode"))
        )
        .filter(~col("goes_on"))
        .select(
            "from_mode",
            lead("from_mode").over(well_window).alias("to_mode"),
            datediff(lead("effective_from").over(well_window), "effective_from").alias(
                "days"
            ),
        )
    )
    transitions = mode_periods.groupBy("from_mode", "to_mode").agg(
        count("*").alias("stays"), avg("days").alias("avg_days")
    )
    shares = with_share(transitions, "stays", "stay_share", ["from_mode"])
    return shares.select("from_mode", "to_mode", "stays", "stay_share", "avg_days")

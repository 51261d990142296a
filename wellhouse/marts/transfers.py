"""Marts for well transfers between operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    stack,
    trunc,
    when,
)

from wellhouse.functions.text import blank_to_null, has_text
from wellhouse.marts.common import get_snapshot_states, get_well_timelines
from wellhouse.operators.calendar import compare_consecutive, get_adjacent_dates
from wellhouse.operators.periods import merge_periods, periods_to_deltas


def well_transfers(dim_well: DataFrame) -> DataFrame:
    """Return one row per well transfer, with ``from_operator`` and ``to_operator``. Blank operators are skipped."""
    well_window = Window.partitionBy("well_id").orderBy("effective_from")
    transitions = get_well_timelines(
        dim_well.filter(has_text("operator_code")), "operator_code"
    ).select(
        "well_id",
        col("effective_from").alias("transfer_date"),
        lag("operator_code").over(well_window).alias("from_operator"),
        col("operator_code").alias("to_operator"),
    )
    return transitions.filter(col("from_operator") != col("to_operator"))


def well_transfer_flows(dim_well: DataFrame) -> DataFrame:
    """Count transfers and distinct transferred wells per month, seller and buyer."""
    month = trunc("transfer_date", "month").alias("transfer_month")
    flows = well_transfers(dim_well).groupBy(month, "from_operator", "to_operator")
    return flows.agg(
        count("*").alias("transfers"), count_distinct("well_id").alias("wells")
    )


def operator_changes(snapshots: DataFrame) -> DataFrame:
    """Return each well's ``before`` and ``after`` operator for every pair of consecutive snapshots."""
    well_operators = get_snapshot_states(snapshots, "operator_code").withColumn(
        "operator_code", blank_to_null("operator_code")
    )
    return compare_consecutive(
        well_operators,
        get_adjacent_dates(snapshots, "snapshot_date"),
        "well_id",
        "snapshot_date",
    )


def operator_portfolio_bridge(snapshots: DataFrame) -> DataFrame:
    """Reconcile each operator's well count between consecutive snapshots. Blank operators are grouped as null."""
    seller = col("before.operator_code")
    buyer = col("after.operator_code")
    was_listed = isnotnull("before")
    is_listed = isnotnull("after")
    operator_changed = ~seller.eqNullSafe(buyer)
    seller_movement = when(~is_listed, "dropped").when(
        was_listed & operator_changed, "sold"
    )
    buyer_movement = when(~was_listed, "new").when(
        is_listed, when(operator_changed, "acquired").otherwise("kept")
    )
    movements = operator_changes(snapshots).select(
        "snapshot_date",
        stack(lit(2), seller, seller_movement, buyer, buyer_movement).alias(
            "operator_code", "movement"
        ),
    )
    movements_by_metric = {
        "opening_wells": ["kept", "dropped", "sold"],
        "new_wells": ["new"],
        "acquired_wells": ["acquired"],
        "dropped_wells": ["dropped"],
        "sold_wells": ["sold"],
        "closing_wells": ["kept", "new", "acquired"],
    }
    return (
        movements.dropna(subset=["movement"])
        .groupBy("snapshot_date", "operator_code")
        .agg(
            *(
                count_if(col("movement").isin(types)).alias(name)
                for name, types in movements_by_metric.items()
            )
        )
    )


def operator_holdings_timeline(dim_well: DataFrame) -> DataFrame:
    """Return each operator's well count for every date on which it changed.

    Deltas are pre-aggregated per operator and day, so the running sum's window partition has at most
    one row per calendar day, even for the largest operator.
    """
    holdings = merge_periods(
        dim_well.filter(has_text("operator_code")), ["well_id", "operator_code"]
    )
    running_window = Window.partitionBy("operator_code").orderBy("change_date")
    return (
        periods_to_deltas(holdings)
        .groupBy("operator_code", "change_date")
        .agg(F.sum("step").alias("net_change"))
        .filter(col("net_change") != 0)
        .select(
            "operator_code",
            "change_date",
            F.sum("net_change").over(running_window).alias("wells_held"),
            "net_change",
        )
    )

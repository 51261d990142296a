"""Constants and helpers shared across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    when,
)

from wellhouse.functions.text import normalize_case, fold_code
from wellhouse.operators.joins import flag_matches, lookup_join
from wellhouse.operators.ranking import latest_per_key

# The modes in which a well is producing.
ACTIVE_MODES = ("FLOWING", "PUMPING")
# The mode of a permanently plugged well.
ABANDONED = "ABANDONED"
# The benchmark price series used in well reports.
BENCHMARK_SERIES = "CRUDE_REF"


def is_active(modes: Sequence[str] = ACTIVE_MODES) -> Column:
    """Return whether the row's mode is active; false for a null mode."""
    return isnotnull("mode_desc") & col("mode_desc").isin(*modes)


def count_active_wells(
    snapshots: DataFrame, group_cols: Sequence[str], modes: Sequence[str] = ACTIVE_MODES
) -> DataFrame:
    """Count distinct ``wells`` per group, and the ``active_wells`` with at least one active row in that group."""
    wells = snapshots.groupBy("well_id", *group_cols).agg(
        bool_or(is_active(modes)).alias("is_active")
    )
    return wells.groupBy(*group_cols).agg(
        count("*").alias("wells"), count_if("is_active").alias("active_wells")
    )


def current_wells(dim_well: DataFrame, *columns: str) -> DataFrame:
    """Return the latest current version of each well, with its surrogate key and the given columns."""
    current = dim_well.filter("is_current").select("well_id", "well_sk", *columns)
    return latest_per_key(current, ["well_id"], ["well_sk"])


def get_well_timelines(dim_well: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version per well and effective date, with the given columns."""
    versions = dim_well.select("well_id", "effective_from", "well_sk", *columns)
    return latest_per_key(versions, ["well_id", "effective_from"], ["well_sk"]).drop(
        "well_sk"
    )


def get_snapshot_states(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently loaded row per well and snapshot date, with the given columns."""
    rows = snapshots.select("well_id", "snapshot_date", "snapshot_sk", *columns)
    return latest_per_key(rows, ["well_id", "snapshot_date"], ["snapshot_sk"]).drop(
        "snapshot_sk"
    )


def get_daily_prices(fact_oil_price: DataFrame) -> DataFrame:
    """Deduplicate prices by series and date, keeping the latest record.

    Each series then has at most one row per day, so a window partitioned by series is safe even if the fact is skewed.
    """
    price = max_by("oil_price_usd", "oil_price_sk").alias("oil_price_usd")
    return fact_oil_price.groupBy("series_code", "price_date").agg(price)


def get_series_prices(
    fact_oil_price: DataFrame, series: str = BENCHMARK_SERIES
) -> DataFrame:
    """Return the daily prices of one series. The result has at most one row per day, so it is safe to broadcast."""
    return get_daily_prices(fact_oil_price.filter(col("series_code") == series))


def count_licensees(dim_operator: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return the ``licensee_count`` of every operator that has a current row."""
    licensee_count = count_distinct(normalize_case("licensee_code", ignore_case)).alias(
        "licensee_count"
    )
    if not ignore_case:
        return (
            dim_operator.filter("is_current")
            .groupBy("operator_code")
            .agg(licensee_count)
        )
    return _aggregate_by_normalized_code(dim_operator, licensee_count).drop(
        "folded_code"
    )


def resolve_current_operators(
    wells: DataFrame, dim_operator: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Set ``operator_code`` to null where it has no current dimension row. Multiple matches do not duplicate rows.

    With ``ignore_case``, map each code to its lexicographically smallest current variant and case-normalize well IDs.
    """
    if ignore_case:
        normalized = wells.withColumns(
            {"folded_code": fold_code("operator_code"), "well_id": fold_code("well_id")}
        )
        return lookup_join(
            normalized.drop("operator_code"),
            _aggregate_by_normalized_code(dim_operator),
            ["folded_code"],
        )
    flagged = flag_matches(
        wells, dim_operator.filter("is_current"), ["operator_code"], "is_known"
    )
    return flagged.withColumn(
        "operator_code", when(col("is_known"), col("operator_code"))
    )


def _aggregate_by_normalized_code(
    dim_operator: DataFrame, *measures: Column
) -> DataFrame:
    operators = dim_operator.filter("is_current").groupBy(
        fold_code("operator_code").alias("folded_code")
    )
    return operators.agg(F.min("operator_code").alias("operator_code"), *measures)

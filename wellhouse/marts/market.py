"""Reports comparing well activity with oil prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    datediff,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
    trunc,
    when,
    year,
)

from wellhouse import schemas
from wellhouse.functions.stats import correlation, mean_amount, slope
from wellhouse.functions.text import has_text
from wellhouse.marts.common import (
    ACTIVE_MODES,
    BENCHMARK_SERIES,
    count_active_wells,
    get_series_prices,
    resolve_current_operators,
)
from wellhouse.operators.calendar import as_of_join


def market_trend(
    snapshots: DataFrame,
    fact_oil_price: DataFrame,
    dim_operator: DataFrame,
    series: str = BENCHMARK_SERIES,
    ignore_case: bool = False,
) -> DataFrame:
    """Return well count and average depth per snapshot date and operator, joined to the price on that exact date.

    With ``ignore_case``, codes and well IDs are case-normalized, and each operator uses its lowest current code variant.
    """
    prices = get_series_prices(fact_oil_price, series).select(
        col("price_date").alias("snapshot_date"),
        col("oil_price_usd").alias("latest_oil_price_usd"),
    )
    operator_stats = _group_by_current_operator(
        snapshots, dim_operator, ignore_case
    ).agg(
        count_distinct("well_id").alias("total_wells"),
        mean_amount("well_total_depth").alias("avg_well_depth"),
    )
    return operator_stats.join(broadcast(prices), "snapshot_date", "left").select(
        *schemas.MARKET_TREND.names
    )


def market_trend_latest_price(
    snapshots: DataFrame,
    fact_oil_price: DataFrame,
    dim_operator: DataFrame,
    series: str = BENCHMARK_SERIES,
    ignore_case: bool = False,
) -> DataFrame:
    """Return well counts per snapshot date and operator, with the last known price to cover gaps such as weekends."""
    total_wells = count_distinct("well_id").alias("total_wells")
    well_counts = _group_by_current_operator(snapshots, dim_operator, ignore_case).agg(
        total_wells
    )
    prices = _get_last_known_prices(snapshots, fact_oil_price, series)
    with_prices = well_counts.join(broadcast(prices), "snapshot_date", "left")
    return with_prices.withColumn(
        "price_age_days", datediff("snapshot_date", "price_date")
    )


def activity_price_correlation(
    snapshots: DataFrame,
    fact_oil_price: DataFrame,
    series: str = BENCHMARK_SERIES,
    active_modes: Sequence[str] = ACTIVE_MODES,
) -> DataFrame:
    """Correlate total and active well counts with the price across snapshot dates."""
    prices = get_series_prices(fact_oil_price, series).withColumnRenamed(
        "price_date", "snapshot_date"
    )
    with_prices = snapshots.join(broadcast(prices), "snapshot_date")
    correlations = count_active_wells(
        with_prices, ["snapshot_date", "oil_price_usd"], active_modes
    ).agg(
        count("*").alias("dates_used"),
        correlation("wells", "oil_price_usd").alias("total_wells"),
        correlation("active_wells", "oil_price_usd").alias("active_wells"),
    )
    by_measure = correlations.unpivot(
        "dates_used", ["total_wells", "active_wells"], "measure", "correlation"
    )
    return by_measure.select("measure", "dates_used", "correlation")


def operator_price_sensitivity(
    snapshots: DataFrame,
    fact_oil_price: DataFrame,
    series: str = BENCHMARK_SERIES,
    active_modes: Sequence[str] = ACTIVE_MODES,
) -> DataFrame:
    """Regress each operator's active well count on the last known price."""
    prices = _get_last_known_prices(snapshots, fact_oil_price, series).dropna(
        subset=["oil_price_usd"]
    )
    with_operator = snapshots.filter(has_text("operator_code"))
    return (
        count_active_wells(
            with_operator, ["snapshot_date", "operator_code"], active_modes
        )
        .join(broadcast(prices), "snapshot_date")
        .groupBy("operator_code")
        .agg(
            count("*").alias("dates_used"),
            avg("active_wells").alias("avg_active_wells"),
            slope("active_wells", "oil_price_usd").alias("wells_per_dollar"),
            correlation("active_wells", "oil_price_usd").alias("correlation"),
        )
    )


def licensing_price_lags(
    wells: DataFrame, fact_oil_price: DataFrame, max_lag_months: int = 12
) -> DataFrame:
    """Correlate monthly average price with the number of licences issued ``lag_months`` later, per series and lag."""
    monthly_prices = fact_oil_price.groupBy(
        "series_code", trunc("price_date", "month").alias("price_month")
    ).agg(mean_amount("oil_price_usd").alias("price"))
    months_used = count("licences")
    return (
        monthly_prices.withColumn(
            "lag_months", explode(sequence(lit(0), lit(max_lag_months)))
        )
        .withColumn("month", _month_index("price_month") + col("lag_months"))
        .join(broadcast(_count_licences_per_month(wells)), "month", "left")
        .groupBy("series_code", "lag_months")
        .agg(
            months_used.alias("months_used"),
            when(months_used >= 3, correlation("price", "licences")).alias(
                "correlation"
            ),
        )
    )


def _group_by_current_operator(
    snapshots: DataFrame, dim_operator: DataFrame, ignore_case: bool
) -> GroupedData:
    return resolve_current_operators(snapshots, dim_operator, ignore_case).groupBy(
        "snapshot_date", "operator_code"
    )


def _get_last_known_prices(
    snapshots: DataFrame, fact_oil_price: DataFrame, series: str
) -> DataFrame:
    """Return the price as of each snapshot date. The result has one row per date, so it is safe to broadcast."""
    lookup_keys = snapshots.select(lit(series).alias("series_code"), "snapshot_date")
    prices = get_series_prices(fact_oil_price, series)
    return as_of_join(
        lookup_keys, prices, "series_code", "snapshot_date", "price_date"
    ).drop("series_code")


def _month_index(date_col: str) -> Column:
    return year(date_col) * 12 + F.month(date_col)


def _count_licences_per_month(wells: DataFrame) -> DataFrame:
    """Count licences from the first issue month to the last, zero-filling gaps. Safe to broadcast: one row per month."""
    monthly_counts = (
        wells.filter(has_text("licence_number") & isnotnull("licence_issue_date"))
        .groupBy("licence_number")
        .agg(F.min("licence_issue_date").alias("issued_on"))
        .groupBy(_month_index("issued_on").alias("month"))
        .agg(count("*").alias("licences"))
    )
    collected = monthly_counts.agg(
        collect_list(struct("month", "licences")).alias("counted")
    )
    month_range = sequence(array_min("counted.month"), array_max("counted.month"))
    zero_counts = transform(
        month_range,
        lambda month: struct(month.alias("month"), lit(0).alias("licences")),
    )
    return (
        collected.select(inline(concat("counted", zero_counts)))
        .groupBy("month")
        .agg(F.sum("licences").alias("licences"))
    )

"""Trends, trailing averages, drawdowns and spreads of the price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    unix_date,
    when,
)

from wellhouse.functions.stats import (
    correlation,
    to_hundredths,
    mean_amount,
    mean_from_totals,
)
from wellhouse.marts.common import BENCHMARK_SERIES, get_daily_prices, get_series_prices

GRAINS = ("month", "year")


def price_trend(fact_oil_price: DataFrame) -> DataFrame:
    """Aggregate each series by month and year. Years are rolled up from months, so the fact table is scanned once."""
    price = col("oil_price_usd")
    monthly_stats = fact_oil_price.groupBy(
        "series_code", trunc("price_date", "month").alias("month")
    ).agg(
        count("*").alias("days"),
        F.sum(to_hundredths(price)).alias("total"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
        min_by(price, "price_date").alias("open"),
        max_by(price, "price_date").alias("close"),
    )
    periods = array(
        *(
            struct(
                lit(grain).alias("grain"), trunc("month", grain).alias("period_start")
            )
            for grain in GRAINS
        )
    )
    return (
        monthly_stats.select("*", inline(periods))
        .groupBy("series_code", "grain", "period_start")
        .agg(
            F.sum("days").alias("price_days"),
            mean_from_totals("total", "days").alias("avg_price"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            min_by("open", "month").alias("first_price"),
            max_by("close", "month").alias("last_price"),
        )
    )


def trailing_average(fact_oil_price: DataFrame, days: int = 30) -> DataFrame:
    """Compute each series' moving average over the ``days`` calendar days ending on each price date."""
    series_window = Window.partitionBy("series_code").orderBy("day_number")
    trailing_window = series_window.rangeBetween(1 - days, 0)
    prices = get_daily_prices(fact_oil_price)
    numbered = prices.withColumns(
        {"day_number": unix_date("price_date"), "cents": to_hundredths("oil_price_usd")}
    )
    return numbered.select(
        *prices.columns,
        count("*").over(trailing_window).alias("price_days"),
        (avg("cents").over(trailing_window) / 100).alias(f"avg_price_{days}d"),
        lead("price_date").over(series_window).isNull().alias("is_latest"),
    )


def price_drawdowns(fact_oil_price: DataFrame) -> DataFrame:
    """Return each series' maximum drawdown and recovery date, breaking ties by earliest trough."""
    series_window = Window.partitionBy("series_code").orderBy("price_date")
    running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_date = col("price_date")
    price = col("oil_price_usd")
    drawdown = struct(
        (col("peak.oil_price_usd") - price).alias("fall_usd"),
        (-unix_date(price_date)).alias("earliness"),
        col("peak.price_date").alias("peak_date"),
        col("peak.oil_price_usd").alias("peak_price"),
        price_date.alias("trough_date"),
        price.alias("trough_price"),
    )
    has_recovered = (price_date > col("trough_date")) & (price >= col("peak_price"))
    return (
        get_daily_prices(fact_oil_price)
        .withColumn("peak", F.max(struct(price, price_date)).over(running_window))
        .withColumn("worst", F.max(drawdown).over(full_window))
        .select("series_code", price_date, price, "worst.*")
        .filter(col("fall_usd") > 0)
        .groupBy(
            "series_code",
            "peak_date",
            "peak_price",
            "trough_date",
            "trough_price",
            "fall_usd",
        )
        .agg(F.min(when(has_recovered, price_date)).alias("recovery_date"))
    )


def benchmark_spreads(
    fact_oil_price: DataFrame, benchmark: str = BENCHMARK_SERIES
) -> DataFrame:
    """Summarize each series' monthly spread to the benchmark on dates when both have a price. Discounts are negative."""
    benchmark_prices = get_series_prices(fact_oil_price, benchmark).select(
        "price_date", col("oil_price_usd").alias("benchmark")
    )
    spread = col("oil_price_usd") - col("benchmark")
    return (
        fact_oil_price.filter(col("series_code") != benchmark)
        .join(broadcast(benchmark_prices), "price_date")
        .groupBy("series_code", trunc("price_date", "month").alias("price_month"))
        .agg(
            count("*").alias("shared_days"),
            mean_amount(spread).alias("avg_spread"),
            F.min(spread).alias("min_spread"),
            F.max(spread).alias("max_spread"),
            correlation("oil_price_usd", "benchmark").alias("correlation"),
        )
    )

"""Next-day price forecasts with prediction intervals, fitted and backtested per series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lag,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from wellhouse.marts.common import get_daily_prices

MIN_PRICES = 50
# The last 1/N of each series is held out as the test set.
TEST_SPLIT_DIVISOR = 5
# Volatility is the mean absolute price change over this many preceding rows.
VOLATILITY_WINDOW = 30
# Prior weight, in days, that shrinks momentum toward zero, since prices are close to a random walk.
MOMENTUM_PRIOR_DAYS = 250


def backtest_forecasts(fact_oil_price: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Generate one-step-ahead forecasts for the last 20% of each price series.

    The forecast is the last price plus a momentum coefficient times the last change. The prediction
    interval is a multiple of recent volatility. Both parameters are fitted on the series' training days,
    with the multiplier calibrated to the target ``coverage``. Changes are differences rather than
    ratios because prices can be negative.
    """
    series_window = Window.partitionBy("series_code").orderBy("price_date")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price = col("oil_price_usd").cast("double")
    last_price = col("last_price")
    last_change = col("last_move")
    price_count = count("*").over(full_window)
    is_train = col("is_train")
    volatility = col("volatility")
    change = price - last_price

    features = (
        get_daily_prices(fact_oil_price)
        .withColumns(
            {
                "prices": price_count,
                "is_train": row_number().over(series_window)
                <= price_count - floor(price_count / TEST_SPLIT_DIVISOR),
                "last_price": lag(price).over(series_window),
            }
        )
        .filter(col("prices") >= MIN_PRICES)
        .withColumns(
            {
                "last_move": lag(change).over(series_window),
                "volatility": avg(F.abs(change)).over(
                    series_window.rowsBetween(-VOLATILITY_WINDOW, -1)
                ),
            }
        )
    )

    def sum_over_train(value: Column) -> Column:
        return F.sum(when(is_train, value)).over(full_window)

    ols_slope = zeroifnull(
        try_divide(
            sum_over_train(change * last_change),
            sum_over_train(last_change * last_change),
        )
    )
    momentum = (
        ols_slope
        * sum_over_train(lit(1))
        / (sum_over_train(lit(1)) + MOMENTUM_PRIOR_DAYS)
    )
    forecast = col("forecast_price")
    scaled_error = when(is_train, try_divide(F.abs(price - forecast), volatility))
    margin = col("margin")
    return (
        features.withColumn("forecast_price", last_price + momentum * last_change)
        .withColumn(
            "margin",
            volatility
            * zeroifnull(percentile_approx(scaled_error, coverage).over(full_window)),
        )
        .filter(~is_train)
        .select(
            *("series_code", "price_date"),
            col("oil_price_usd").alias("actual_price"),
            forecast,
            (forecast - margin).alias("lower_price"),
            (forecast + margin).alias("upper_price"),
            last_price,
        )
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute mean absolute error (MAE), interval coverage and the MAE of a naive last-price baseline."""
    actual = col("actual_price").cast("double")
    return forecasts.agg(
        count("*").alias("test_rows"),
        avg(F.abs(col("forecast_price") - actual)).alias("mean_error"),
        avg(F.abs(col("last_price") - actual)).alias("baseline_mean_error"),
        avg(actual.between(col("lower_price"), col("upper_price")).cast("int")).alias(
            "range_coverage"
        ),
    )

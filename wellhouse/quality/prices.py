"""Data quality checks for the raw price pages and the prices loaded into the lake and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    row_number,
    sort_array,
    unix_date,
    when,
    zeroifnull,
)

from wellhouse.cleansing.prices import (
    FETCH_ORDER,
    get_latest_records,
    cast_records,
    filter_valid_prices,
)
from wellhouse.functions.stats import to_hundredths, sum_if
from wellhouse.marts.common import get_daily_prices
from wellhouse.operators.totals import union_all

# A spike lies above or below both adjacent prices by more than this multiple of the baseline daily change.
SPIKE_THRESHOLD_FACTOR = 3
# The baseline is the mean absolute price change over this many preceding rows.
BASELINE_WINDOW = 30

_REQUEST_KEY = ("run_date", "series_code")
_PRICE_KEY = ("series_code", "price_date")
_INTEGER_PATTERN = r"\A([0-9]{1,18})\z"


def audit_pages(pages_df: DataFrame) -> DataFrame:
    """Check per run and series that the distinct periods in the flattened pages reach the reported total."""
    is_first = zeroifnull("record_no") == 0
    periods_df = pages_df.groupBy(*_REQUEST_KEY, "period").agg(
        count_if(is_first).alias("pages"),
        count_if("is_unreadable").alias("unreadable"),
        count("record_no").alias("records"),
        F.max(
            when(
                is_first, regexp_extract("total", _INTEGER_PATTERN, 1).try_cast("long")
            )
        ).alias("total"),
    )
    requests_df = periods_df.groupBy(*_REQUEST_KEY).agg(
        F.sum("pages").alias("page_count"),
        F.sum("unreadable").alias("unreadable_pages"),
        F.sum("records").alias("records"),
        count("period").alias("distinct_periods"),
        F.max("total").alias("announced_total"),
    )
    is_complete = isnotnull("announced_total") & (
        col("distinct_periods") >= col("announced_total")
    )
    return requests_df.withColumn("is_complete", is_complete)


def constraint_report(pages_df: DataFrame) -> DataFrame:
    """Count per run and series the price fact constraint violations that loading the raw records would cause."""
    is_populated = isnotnull("period") & isnotnull("value")
    daily_df = (
        cast_records(pages_df)
        .groupBy(*_REQUEST_KEY, "price_date")
        .agg(
            count("record_no").alias("records"),
            count_if(is_populated).alias("given"),
            count_if(is_populated & isnull("oil_price_usd")).alias("unpriced"),
            (count("oil_price_usd") > 1).alias("is_repeated"),
            (F.min("oil_price_usd") < F.max("oil_price_usd")).alias("is_conflicting"),
        )
    )
    has_date = isnotnull("price_date")
    requests_df = daily_df.groupBy(*_REQUEST_KEY).agg(
        F.sum("records").alias("records"),
        F.sum(col("records") - col("given")).alias("skipped"),
        sum_if("given", ~has_date).alias("bad_dates"),
        F.sum("unpriced").alias("bad_prices"),
        count_if(has_date & col("is_repeated")).alias("repeated_dates"),
        count_if(has_date & col("is_conflicting")).alias("conflicting_dates"),
    )
    return requests_df.withColumn(
        "is_loadable", greatest("bad_dates", "bad_prices", "repeated_dates") == 0
    )


def price_revisions(records_df: DataFrame, fact_oil_price: DataFrame) -> DataFrame:
    """Return every price that a run's upsert changes. The fact table does not retain this history."""
    window = Window.partitionBy(*_PRICE_KEY).orderBy(asc_nulls_first("run_date"))
    old_price = col("old_price")
    new_price = col("new_price")
    return (
        _union_stored_and_staged(records_df, get_daily_prices(fact_oil_price))
        .withColumnRenamed("oil_price_usd", "new_price")
        .withColumn("old_price", lag(new_price).over(window))
        .filter(old_price != new_price)
        .select(
            *_PRICE_KEY,
            "run_date",
            row_number().over(window).alias("revision_no"),
            *(old_price, new_price, (new_price - old_price).alias("price_change")),
        )
    )


def upserted_prices(records_df: DataFrame, fact_oil_price: DataFrame) -> DataFrame:
    """Compute in a single pass the prices that the fact table holds after all runs are upserted."""
    load_order = coalesce(unix_date("run_date"), lit(-(2**31)))
    grouped = _union_stored_and_staged(
        records_df, get_daily_prices(fact_oil_price)
    ).groupBy(*_PRICE_KEY)
    return grouped.agg(max_by("oil_price_usd", load_order).alias("oil_price_usd"))


def reconcile_lake_and_fact(
    lake_prices: DataFrame, fact_prices: DataFrame
) -> DataFrame:
    """Count per series the dates on which lake and fact table prices match, differ or exist on only one side."""
    lake_price = col("lake_price")
    fact_price = col("fact_price")
    combined_df = union_all(
        df.select(*_PRICE_KEY, col("oil_price_usd").alias(name))
        for name, df in (("lake_price", lake_prices), ("fact_price", fact_prices))
    )
    match_status = (
        when(isnull("price_date"), "undated")
        .when(count(fact_price) == 0, "lake_only")
        .when(count(lake_price) == 0, "fact_only")
        .when(
            (F.min(lake_price) == F.max(fact_price))
            & (F.max(lake_price) == F.max(fact_price)),
            "equal",
        )
        .otherwise("differing")
    )
    daily_df = combined_df.groupBy(*_PRICE_KEY).agg(
        match_status.alias("verdict"), count(lake_price).alias("lake_rows")
    )
    return daily_df.groupBy("series_code").agg(
        *(
            count_if(col("verdict") == name).alias(f"{name}_dates")
            for name in ("equal", "differing", "lake_only", "fact_only")
        ),
        sum_if("lake_rows", col("verdict") == "undated").alias("undated_rows"),
    )


def price_gaps(fact_oil_price: DataFrame) -> DataFrame:
    """Return each gap of missing trading days between consecutive prices in a series, with the price change.

    A trading day is a date on which any series has a price. Weekends and holidays therefore do not count as
    gaps, and gaps in the benchmark series are reported like any other.
    """
    # Safe to broadcast: at most one row per calendar day.
    trading_days_df = fact_oil_price.agg(
        sort_array(collect_set("price_date")).alias("days")
    ).select(posexplode("days").alias("day_number", "price_date"))
    window = Window.partitionBy("series_code").orderBy("price_date")
    return (
        get_daily_prices(fact_oil_price)
        .join(broadcast(trading_days_df), "price_date")
        .select(
            "series_code",
            lag("price_date").over(window).alias("last_priced"),
            col("price_date").alias("next_priced"),
            (col("day_number") - lag("day_number").over(window) - 1).alias(
                "missing_days"
            ),
            (col("oil_price_usd") - lag("oil_price_usd").over(window)).alias(
                "price_change"
            ),
        )
        .filter(col("missing_days") > 0)
    )


def price_spikes(
    fact_oil_price: DataFrame, threshold_factor: int = SPIKE_THRESHOLD_FACTOR
) -> DataFrame:
    """Return prices that jump from the previous day and revert the next day, which suggests a bad quote.

    ``spike_usd`` is the difference from the closer adjacent price, negative for a dip. Sustained shifts are not spikes.
    """
    window = Window.partitionBy("series_code").orderBy("price_date")
    trailing_window = window.rowsBetween(-BASELINE_WINDOW, -1)
    price = col("oil_price_usd")
    before = col("price_before")
    after = col("price_after")
    abs_change = to_hundredths(F.abs(price - before))
    spike = col("spike_usd")
    clamped_price = least(
        greatest(price, least(before, after)), greatest(before, after)
    )
    return (
        get_daily_prices(fact_oil_price)
        .withColumns(
            {
                "price_before": lag(price).over(window),
                "price_after": lead(price).over(window),
            }
        )
        .withColumns(
            {
                "moved": F.sum(abs_change).over(trailing_window),
                "moves": count(abs_change).over(trailing_window),
            }
        )
        .withColumn("spike_usd", price - clamped_price)
        .filter(
            after.isNotNull()
            & (
                to_hundredths(F.abs(spike)) * col("moves")
                > threshold_factor * col("moved")
            )
        )
        .select(
            *_PRICE_KEY,
            before,
            price,
            after,
            spike,
            (col("moved") / col("moves") / 100).alias("usual_move"),
        )
    )


def _union_stored_and_staged(records_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union stored and staged prices, at most one per series, date and run. Stored prices have a null ``run_date``."""
    staged_df = filter_valid_prices(
        get_latest_records(
            records_df.select(*_REQUEST_KEY, *FETCH_ORDER, "period", "value")
        )
    )
    return union_all(
        [stored_df, staged_df.select(*_PRICE_KEY, "run_date", "oil_price_usd")]
    )

"""Deduplicate price records from overlapping pages and cast them to typed columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from wellhouse import schemas
from wellhouse.batch import utc_now
from wellhouse.functions.casts import parse_amount, parse_iso_date, time_literal
from wellhouse.operators.ranking import top_n_per_group, latest_per_key
from wellhouse.operators.validation import Rule, passes_all, reject_reason
from wellhouse.options import CLASSIC

# Ordering columns for deduplication: among records for the same day, the highest (latest fetched) is kept.
FETCH_ORDER = ("fetched_at", "page_id", "record_no")
_REQUEST_KEY = ("run_date", "series_code")


def get_latest_records(
    df: DataFrame, limit: int | None = CLASSIC.newest_prices
) -> DataFrame:
    """Return the latest fetched record for each of the top ``limit`` periods per run and series.

    Periods are still strings at this stage, so malformed values are ranked too. Non-key columns
    pass through three shuffles, so drop any unneeded ones first.
    """
    return select_top_periods(deduplicate_by_fetch_order(df), limit)


def deduplicate_by_fetch_order(df: DataFrame) -> DataFrame:
    """Keep the latest fetched record per run, series and non-null period."""
    non_null_df = df.filter(isnotnull("period"))
    return latest_per_key(non_null_df, ["period", *_REQUEST_KEY], FETCH_ORDER).drop(
        *FETCH_ORDER
    )


def select_top_periods(df: DataFrame, limit: int | None) -> DataFrame:
    """Return the top ``limit`` records by period per run and series, or all if None. Expects deduplicated input."""
    return df if limit is None else top_n_per_group(df, _REQUEST_KEY, "period", limit)


def cast_records(df: DataFrame) -> DataFrame:
    """Add ``price_date`` and ``oil_price_usd``, each null where the source string cannot be parsed."""
    return df.withColumns(
        {"price_date": parse_iso_date("period"), "oil_price_usd": parse_amount("value")}
    )


def filter_valid_prices(df: DataFrame) -> DataFrame:
    """Return typed records that pass validation for the price fact table. Zero and negative prices are valid."""
    return cast_records(df).filter(passes_all(_fact_rules()))


def filter_invalid_prices(df: DataFrame) -> DataFrame:
    """Return records that fail validation, with a ``reject_reason`` column."""
    validated_df = cast_records(df).select(
        *df.columns, reject_reason(_fact_rules()).alias("reject_reason")
    )
    return validated_df.filter(isnotnull("reject_reason"))


def lake_prices(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Return typed lake records that have a period and a price, even if the period is not a valid date."""
    return (
        cast_records(df)
        .dropna(subset=["period", "oil_price_usd"])
        .withColumn("loaded_at", time_literal(loaded_at or utc_now()))
        .select("run_date", *schemas.LAKE_PRICES.names)
    )


def _fact_rules() -> list[Rule]:
    return [
        Rule("INVALID_DATE", isnotnull("price_date")),
        Rule("INVALID_PRICE", isnotnull("oil_price_usd")),
    ]

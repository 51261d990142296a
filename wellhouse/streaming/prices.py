"""Streaming upsert of oil prices from incoming price pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from wellhouse import schemas, star
from wellhouse.cleansing.prices import FETCH_ORDER, filter_valid_prices
from wellhouse.concurrency import run_concurrently
from wellhouse.marts.common import get_daily_prices
from wellhouse.operators.ranking import latest_per_key
from wellhouse.sources.price_pages import flatten_pages
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Table
from wellhouse.streaming.feeds import DEFAULT_TRIGGER, Feed, Pace, start_query
from wellhouse.streaming.sinks import (
    MergeOnReadTable,
    append_new_records,
    get_key_ranges,
    read_once,
)

# Each price stores its source record's identifiers, so an older record cannot overwrite it.
# Seeded prices have nulls in those columns, which sort before any streamed record.
LIVE_PRICES = MergeOnReadTable(
    Table(
        "live_oil_price",
        schemas.schema(
            series_code=schemas.TEXT,
            price_date=schemas.DATE,
            oil_price_usd=schemas.AMOUNT,
            page_id=schemas.LONG,
            fetched_at=schemas.TIME,
            record_no=IntegerType(),
        ),
    ),
    lambda prices_df: latest_per_key(
        prices_df, ["series_code", "price_date"], FETCH_ORDER
    ),
)


def seed_prices(lake: Lake, fact_oil_price: DataFrame) -> None:
    """Seed ``LIVE_PRICES`` from an existing price fact table."""
    LIVE_PRICES.upsert(
        lake,
        get_daily_prices(fact_oil_price).withColumns(
            dict.fromkeys(FETCH_ORDER, lit(None))
        ),
    )


def start_price_upsert(
    lake: Lake, feed: Feed, pace: Pace = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Upsert the latest fetched price per series and date into ``LIVE_PRICES``, and quarantine unreadable pages.

    If the table does not exist yet, it is seeded from the published price fact table.
    """
    if not LIVE_PRICES.exists(lake):
        seed_prices(lake, lake.warehouse().read(star.FACT_OIL_PRICE))

    def upsert_batch(pages_df: DataFrame, batch_id: int) -> None:
        with read_once(
            flatten_pages(pages_df).drop("series_description", "product_name", "units")
        ) as flattened_df:
            unreadable_df = flattened_df.filter("is_unreadable")
            key_ranges = get_key_ranges(unreadable_df, "page_id")
            run_concurrently(
                pages_df.sparkSession,
                lambda: LIVE_PRICES.upsert(lake, filter_valid_prices(flattened_df)),
                lambda: append_new_records(
                    lake.page_rejects, unreadable_df, ["page_id"], key_ranges, batch_id
                ),
            )

    return start_query(lake, "price_upsert", feed.stream(pace), upsert_batch, pace)

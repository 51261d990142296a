"""Load the well and price staging tables, which hold one run at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from wellhouse import schemas
from wellhouse.cleansing.prices import (
    select_top_periods,
    filter_invalid_prices,
    deduplicate_by_fetch_order,
)
from wellhouse.operators.constraints import (
    enforce_constraints,
    raise_on_violations,
    build_length_checks,
)
from wellhouse.operators.ranking import latest_per_key
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.storage.folders import repartition_for_write
from wellhouse.storage.lake import Lake


def stage_wells(lake: Lake, run_date: date, options: LoadOptions = CLASSIC) -> None:
    """Overwrite the well staging table with the run's silver rows, setting ``ingestion_date`` to null."""
    wells_df = lake.silver_wells.on(run_date).read()
    if options.dedupe_wells:
        wells_df = latest_per_key(wells_df, ["well_id"], ["row_id"])
    if options.enforce_widths:
        enforce_constraints(
            wells_df,
            "staging/silver_wells",
            build_length_checks(schemas.STAGING_MAX_LENGTHS),
        )
    lake.staging_wells.replace(wells_df.withColumn("ingestion_date", lit(None)))


def stage_prices(
    lake: Lake, run_date: date, options: LoadOptions = CLASSIC
) -> dict[str, int]:
    """Overwrite the price staging table with the run's most recent bronze records, deduplicated across pages.

    Return the ``staged_prices`` and ``prices_left_out`` (too old to stage) counts, both observed during the write.
    """
    return _write_latest_prices(lake, run_date, options, lake.staging_prices.replace)


def count_prices(
    lake: Lake, run_date: date, options: LoadOptions = CLASSIC
) -> dict[str, int]:
    """Return the counts from a dry run of ``stage_prices``, without writing to the staging table."""
    return _write_latest_prices(
        lake, run_date, options, lambda df: df.write.save(format="noop", mode="append")
    )


def quarantine_invalid_prices(
    lake: Lake,
    staged_df: DataFrame,
    dates: Sequence[date],
    options: LoadOptions = CLASSIC,
) -> None:
    """Quarantine the staged records that the upsert will skip because they lack a valid date or value."""
    lake.price_rejects.replace(
        repartition_for_write(filter_invalid_prices(staged_df)), dates
    )
    if options.fail_on_invalid_prices:
        raise_on_violations(
            "staging/oil_price",
            {"valid date and price": lake.price_rejects.read(dates).count()},
        )


def _write_latest_prices(
    lake: Lake, run_date: date, options: LoadOptions, sink: Callable[[DataFrame], None]
) -> dict[str, int]:
    input_metrics = Observation()
    staged_metrics = Observation()
    row_count = count("*").alias("rows")
    records_df = deduplicate_by_fetch_order(
        lake.bronze_prices.read([run_date])
    ).observe(input_metrics, row_count)
    sink(
        select_top_periods(records_df, options.newest_prices).observe(
            staged_metrics, row_count
        )
    )
    num_staged = staged_metrics.get["rows"]
    # Spark prunes empty stages from the plan, along with their observed metrics.
    return {
        "staged_prices": num_staged,
        "prices_left_out": input_metrics.get["rows"] - num_staged if num_staged else 0,
    }

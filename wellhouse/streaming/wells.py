"""Streaming queries over incoming well registry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, window
from pyspark.sql.streaming import StreamingQuery

from wellhouse import schemas, star
from wellhouse.batch import Batch, utc_now
from wellhouse.cleansing.wells import (
    SILVER_SOURCE_COLUMNS,
    to_quarantine,
    to_silver,
    clean_wells,
    validate_wells,
)
from wellhouse.concurrency import run_concurrently
from wellhouse.functions.text import has_text
from wellhouse.marts.common import current_wells
from wellhouse.operators.calendar import filter_run_dates, collect_run_dates
from wellhouse.operators.joins import lookup_join
from wellhouse.operators.ranking import latest_per_key
from wellhouse.operators.validation import UNDETERMINED_REASON
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.plans import gold
from wellhouse.scratch import materialize
from wellhouse.storage.folders import DatePartitionedTable
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Table
from wellhouse.streaming.feeds import DEFAULT_TRIGGER, Feed, Pace, start_query
from wellhouse.streaming.sinks import (
    MergeOnReadTable,
    append_new_records,
    get_key_ranges,
    read_once,
)

# Flag an hourly window when its percentage of rejected or unrouted rows exceeds this threshold.
ALERT_THRESHOLD_PERCENT = 2

_HOURLY_KEY_COLUMNS = ("run_date", "window_start")
_HOURLY_COUNT_COLUMNS = ("landed_rows", "clean_rows", "rejected_rows", "unrouted_rows")
_WELL_STATE_SCHEMA = schemas.schema(
    well_id=schemas.TEXT,
    first_run_date=schemas.DATE,
    last_run_date=schemas.DATE,
    row_id=schemas.LONG,
    operator_code=schemas.TEXT,
    licensee_code=schemas.TEXT,
    well_stat_code=schemas.TEXT,
    mode_desc=schemas.TEXT,
    well_total_depth=schemas.AMOUNT,
)
_ALERT_SCHEMA = schemas.schema(
    well_id=schemas.TEXT, new_operator=schemas.TEXT, stored_operator=schemas.TEXT
)


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_df = latest_per_key(
        states,
        ["well_id"],
        ["last_run_date", "row_id"],
        earliest=F.min("first_run_date"),
    )
    return latest_df.withColumn("first_run_date", col("earliest")).select(
        *states.columns
    )


def _get_latest_hourly_counts(hours: DataFrame) -> DataFrame:
    """Return the latest counts per run date and hour. Counts only increase, so the highest total is the latest."""
    return latest_per_key(hours, _HOURLY_KEY_COLUMNS, ["landed_rows"])


LATEST_STATES = MergeOnReadTable(
    Table("well_latest_state", _WELL_STATE_SCHEMA), _get_latest_states
)
HOURLY_QUALITY = MergeOnReadTable(
    Table(
        "hourly_quality",
        schemas.schema(
            run_date=schemas.DATE,
            window_start=schemas.TIME,
            **dict.fromkeys(_HOURLY_COUNT_COLUMNS, schemas.LONG),
            is_alert=schemas.FLAG,
        ),
    ),
    _get_latest_hourly_counts,
)


def start_validation(
    lake: Lake, feed: Feed, pace: Pace = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Write each incoming row exactly once: to silver if it is valid, otherwise to quarantine."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with read_once(batch_df) as validated_df:
            key_ranges = get_key_ranges(validated_df, "row_id")
            loaded_at = utc_now()
            valid_df = to_silver(
                validated_df.filter(isnull("reject_reason")), loaded_at
            )
            rejected_df = to_quarantine(
                validated_df.filter(isnotnull("reject_reason")), loaded_at
            )
            run_concurrently(
                validated_df.sparkSession,
                lambda: append_new_records(
                    lake.silver_wells, valid_df, ["row_id"], key_ranges, batch_id
                ),
                lambda: append_new_records(
                    lake.well_rejects, rejected_df, ["row_id"], key_ranges, batch_id
                ),
            )

    # Spark cannot push column pruning through foreachBatch, so select the required columns before the sink.
    stream_df = validate_wells(feed.stream(pace)).select(
        "run_date", *SILVER_SOURCE_COLUMNS, "reject_reason"
    )
    return start_query(lake, "validation", stream_df, route_batch, pace)


def start_dimension_merge(
    lake: Lake, feed: Feed, pace: Pace = DEFAULT_TRIGGER, options: LoadOptions = CLASSIC
) -> StreamingQuery:
    """Merge each new run date into both SCD Type 2 dimensions exactly once.

    All files for a date must arrive atomically, as in a bronze partition, and dates must arrive in ascending
    order. The stream is only used to detect new dates; each date is read in full, even if its files span
    multiple micro-batches. Publishing a date advances the high-water marks of these two tables, so replays
    are skipped and the daily job merges that date only into the other four tables.
    """

    def merge_new_dates(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse, tables = lake.warehouse(), (star.DIM_OPERATOR, star.DIM_WELL)
        high_water_marks = {
            table: gold.merged_through(warehouse, table) for table in tables
        }
        if new_dates := [
            day
            for day in collect_run_dates(batch_df)
            if day > min(high_water_marks.values())
        ]:
            wells_df = gold.stage_by_run(
                gold.well_attributes(
                    clean_wells(filter_run_dates(feed.read(), new_dates))
                )
            )
            for day in new_dates:
                staged = {
                    table: filter_run_dates(wells_df, [day])
                    for table in tables
                    if high_water_marks[table] < day
                }
                warehouse = gold.merge_run(warehouse, staged, Batch(day), options)

    run_dates_df = feed.stream(pace).select("run_date")
    return start_query(lake, "dimension_merge", run_dates_df, merge_new_dates, pace)


def start_quality_monitor(
    lake: Lake,
    feed: Feed,
    pace: Pace = DEFAULT_TRIGGER,
    alert_percent: float = ALERT_THRESHOLD_PERCENT,
) -> StreamingQuery:
    """Maintain ``HOURLY_QUALITY``: row counts by validation outcome in hourly tumbling windows on ``landed_at``.

    No watermark is set because late rows must still be counted. State holds one row per run date and hour.
    """
    reason = col("reject_reason")
    invalid_count = col("rejected_rows") + col("unrouted_rows")
    hourly_df = (
        validate_wells(feed.stream(pace))
        .groupBy("run_date", window("landed_at", "1 hour"))
        .agg(
            count("*").alias("landed_rows"),
            count_if(reason.isNull()).alias("clean_rows"),
            count_if(reason != UNDETERMINED_REASON).alias("rejected_rows"),
            count_if(reason == UNDETERMINED_REASON).alias("unrouted_rows"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn(
            "is_alert", invalid_count * 100 > col("landed_rows") * alert_percent
        )
    )
    return start_query(
        lake,
        "quality",
        hourly_df,
        lambda df, _: HOURLY_QUALITY.upsert(lake, df),
        pace,
        "update",
    )


def start_latest_states(
    lake: Lake, feed: Feed, pace: Pace = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Maintain ``LATEST_STATES``: each well's latest valid row by run date, regardless of arrival order."""
    wells_df = clean_wells(feed.stream(pace))
    states_df = wells_df.withColumns(
        dict.fromkeys(("first_run_date", "last_run_date"), col("run_date"))
    )
    return start_query(
        lake,
        "latest_states",
        states_df.select(*_WELL_STATE_SCHEMA.names),
        lambda df, _: LATEST_STATES.upsert(lake, df),
        pace,
    )


def transfer_alerts(lake: Lake) -> DatePartitionedTable:
    """Return the table of operator transfer alerts."""
    return lake.dated("alerts/transfers", _ALERT_SCHEMA)


def stored_operators(dim_well: DataFrame) -> DataFrame:
    """Materialize a ``stored_operator`` lookup for wells whose latest current version has an operator."""
    wells_df = current_wells(dim_well, "operator_code").filter(
        has_text("operator_code")
    )
    return materialize(
        wells_df.select("well_id", col("operator_code").alias("stored_operator")),
        "stored-operators",
    )


def start_transfer_alerts(
    lake: Lake,
    feed: Feed,
    pace: Pace = DEFAULT_TRIGGER,
    operators: DataFrame | None = None,
) -> StreamingQuery:
    """Emit one alert per run date, well and operator when the operator differs from the one in the warehouse.

    ``operators`` is the output of ``stored_operators``; by default it is built from the published well dimension.
    """
    if operators is None:
        operators = stored_operators(lake.warehouse().read_current(star.DIM_WELL))
    wells_df = clean_wells(feed.stream(pace)).filter(has_text("operator_code"))
    incoming_operators_df = wells_df.select(
        "run_date", "well_id", col("operator_code").alias("new_operator")
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        transfers_df = lookup_join(batch_df, operators, ["well_id"], "inner").filter(
            col("new_operator") != col("stored_operator")
        )
        with read_once(transfers_df) as alerts_df:
            key_cols = ["well_id", "new_operator"]
            append_new_records(
                transfer_alerts(lake),
                alerts_df,
                key_cols,
                get_key_ranges(alerts_df, "well_id"),
                batch_id,
            )

    return start_query(
        lake, "transfer_alerts", incoming_operators_df, write_alerts, pace
    )

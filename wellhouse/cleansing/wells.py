"""Validate and cast registry rows. All transformations are row-level and support both batch and streaming."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, trim

from wellhouse import schemas
from wellhouse.batch import utc_now
from wellhouse.functions.casts import parse_amount, parse_compact_date, time_literal
from wellhouse.functions.text import clean_description, has_text, unpadded_length
from wellhouse.operators.validation import (
    UNDETERMINED_REASON,
    Rule,
    passes_all,
    reject_reason,
)

# Reject reasons, in rule evaluation order.
NULL_UWI = "NULL_UWI"
INVALID_DATE = "INVALID_DATE"
NEGATIVE_DEPTH = "NEGATIVE_DEPTH"

# Lineage metadata for silver rows.
BATCH_PREFIX = "BATCH_"
SOURCE_FILE = "WellList.txt"

# Registry columns that are renamed in silver and downstream layers.
SILVER_COLUMN_MAPPING = {
    "uwi_display_format": "well_id",
    "key_list_of_wells": "well_key_id",
    "license_no": "licence_number",
    "license_issue_date": "licence_issue_date",
    "fluid_short_desc": "fluid_desc",
    "mode_short_desc": "mode_desc",
    "type_short_desc": "type_desc",
    "structure_short_desc": "structure_desc",
}
# Bronze columns retained in silver or quarantine.
SILVER_SOURCE_COLUMNS = [
    name
    for name in schemas.BRONZE_WELLS.names
    if SILVER_COLUMN_MAPPING.get(name, name) in schemas.SILVER_WELLS.names
]
DATE_COLUMNS = ("license_issue_date", "fin_drl_date", "well_stat_date")
DESCRIPTION_COLUMNS = (
    "fluid_short_desc",
    "mode_short_desc",
    "type_short_desc",
    "structure_short_desc",
)


def well_rules() -> list[Rule]:
    """Return the validation rules for raw registry rows.

    The date rule only checks length, so an invalid calendar date passes and is later cast to null. A null
    date or a non-numeric depth makes the corresponding rule evaluate to null (undetermined).
    """
    return [
        Rule(NULL_UWI, has_text("uwi_display_format")),
        Rule(INVALID_DATE, unpadded_length("license_issue_date") == len("yyyyMMdd")),
        Rule(NEGATIVE_DEPTH, parse_amount("well_total_depth") >= 0),
    ]


def is_valid_well() -> Column:
    """Return a predicate for raw rows that pass all validation rules and qualify for silver."""
    return passes_all(well_rules())


def validate_wells(raw_df: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` column: null for valid rows, ``OTHER`` if the result is undetermined."""
    return raw_df.withColumn("reject_reason", reject_reason(well_rules()))


def clean_wells(
    raw_df: DataFrame, loaded_at: datetime | None = None, blank_date: date | None = None
) -> DataFrame:
    """Return valid rows in the silver schema, without deduplicating."""
    return to_silver(raw_df.filter(is_valid_well()), loaded_at, blank_date)


def rejected_wells(
    raw_df: DataFrame, loaded_at: datetime | None = None, with_unrouted: bool = False
) -> DataFrame:
    """Return rows that fail validation, with their raw values. ``with_unrouted`` includes undetermined rows."""
    reason = col("reject_reason")
    return to_quarantine(
        validate_wells(raw_df).filter(
            reason.isNotNull() if with_unrouted else reason != UNDETERMINED_REASON
        ),
        loaded_at,
    )


def to_silver(
    valid_df: DataFrame,
    loaded_at: datetime | None = None,
    blank_date: date | None = None,
) -> DataFrame:
    """Cast and rename the columns of valid raw rows to match the silver schema."""
    column_exprs = {
        "well_name": trim("well_name"),
        "well_total_depth": parse_amount("well_total_depth"),
        **{column: parse_compact_date(column, blank_date) for column in DATE_COLUMNS},
        **{column: clean_description(column) for column in DESCRIPTION_COLUMNS},
        "batch_id": concat(lit(BATCH_PREFIX), col("run_date").cast("string")),
        "ingestion_date": time_literal(loaded_at or utc_now()),
        "source_file": lit(SOURCE_FILE),
    }
    return (
        valid_df.withColumns(column_exprs)
        .withColumnsRenamed(SILVER_COLUMN_MAPPING)
        .select("run_date", *schemas.SILVER_WELLS.names)
    )


def to_quarantine(
    rejected_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Convert raw rows that have a ``reject_reason`` to the quarantine schema."""
    timestamped_df = rejected_df.withColumn(
        "quarantine_date", time_literal(loaded_at or utc_now())
    )
    return timestamped_df.withColumnsRenamed(SILVER_COLUMN_MAPPING).select(
        "run_date", *schemas.WELL_REJECTS.names
    )

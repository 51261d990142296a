"""Data quality checks for individual registry extracts."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    length,
    lit,
    rtrim,
    struct,
    when,
)

from wellhouse import schemas
from wellhouse.cleansing.wells import (
    DATE_COLUMNS,
    is_valid_well,
    validate_wells,
    well_rules,
)
from wellhouse.functions.casts import parse_compact_date
from wellhouse.functions.stats import sum_if
from wellhouse.functions.text import (
    blank_to_null,
    comparison_key,
    empty_to_null,
    has_text,
    is_not_applicable,
)
from wellhouse.operators.ranking import latest_per_key
from wellhouse.operators.totals import with_share
from wellhouse.operators.validation import UNDETERMINED_REASON

DATE_OUTCOMES = ("missing", "unreadable", "future", "before_issue", "sound")
# Columns that should match across all wellbores under the same licence.
LICENCE_TERMS = ("licensee_code", "licence_status", "licence_issue_date")


def reconcile_layers(extracts_df: DataFrame) -> DataFrame:
    """Count each run's rows by destination: silver, quarantine (by reject reason) or neither (unrouted)."""
    reason = col("reject_reason")
    return (
        validate_wells(extracts_df)
        .groupBy("run_date", "reject_reason")
        .count()
        .groupBy("run_date")
        .agg(
            F.sum("count").alias("bronze_rows"),
            sum_if("count", reason.isNull()).alias("silver_rows"),
            sum_if("count", reason != UNDETERMINED_REASON).alias("quarantine_rows"),
            *(
                sum_if("count", reason == rule.reason).alias(
                    f"{rule.reason.lower()}_rows"
                )
                for rule in well_rules()
            ),
            sum_if("count", reason == UNDETERMINED_REASON).alias("unrouted_rows"),
        )
        .withColumn("is_balanced", col("unrouted_rows") == 0)
    )


def arrival_delays(extracts_df: DataFrame) -> DataFrame:
    """Return row counts and cumulative completeness per run and arrival delay in days.

    This shows how long a load must wait for a complete extract. Rows that arrive early count as 0 days late.
    """
    days_late = greatest(datediff(col("landed_at").cast("date"), "run_date"), lit(0))
    new_rows = count_distinct("row_id")
    arrivals_df = extracts_df.groupBy("run_date", days_late.alias("days_late")).agg(
        new_rows.alias("new_rows"), (count("*") - new_rows).alias("redelivered_rows")
    )
    window = Window.partitionBy("run_date")
    total = F.sum("new_rows")
    return arrivals_df.withColumn(
        "complete_share", total.over(window.orderBy("days_late")) / total.over(window)
    )


def profile_columns(extracts_df: DataFrame) -> DataFrame:
    """Return null, blank, N/A marker and exact distinct counts and the maximum length per run and registry column.

    Values are counted in a single scan, so each check runs once per distinct value instead of once per row.
    """
    value = col("value")
    return (
        extracts_df.unpivot(
            "run_date", list(schemas.REGISTRY_COLUMNS), "column_name", "value"
        )
        .groupBy("run_date", "column_name", "value")
        .count()
        .groupBy("run_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if("count", value.isNull()).alias("null_count"),
            sum_if("count", rtrim(value) == "").alias("blank_count"),
            sum_if("count", is_not_applicable(value)).alias("marker_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def audit_dates(extracts_df: DataFrame) -> DataFrame:
    """Count the valid rows in each ``DATE_OUTCOMES`` category, per run and date column."""
    parsed_columns = {
        f"{column}_value": parse_compact_date(column) for column in DATE_COLUMNS
    }
    missing, unparseable, future, before_issue, valid = DATE_OUTCOMES

    def classify_date(column: str) -> Column:
        parsed_date = col(f"{column}_value")
        return (
            when(~has_text(column), missing)
            .when(parsed_date.isNull(), unparseable)
            .when(parsed_date > col("run_date"), future)
            .when(parsed_date < col("license_issue_date_value"), before_issue)
            .otherwise(valid)
        )

    return (
        extracts_df.filter(is_valid_well())
        .withColumns(parsed_columns)
        .select(
            "run_date",
            *(classify_date(column).alias(column) for column in DATE_COLUMNS),
        )
        .unpivot("run_date", list(DATE_COLUMNS), "column_name", "outcome")
        .groupBy("run_date", "column_name")
        .agg(
            *(
                count_if(col("outcome") == name).alias(f"{name}_rows")
                for name in DATE_OUTCOMES
            )
        )
    )


def width_violations(
    wells_df: DataFrame, widths: Mapping[str, int] = schemas.STAGING_MAX_LENGTHS
) -> DataFrame:
    """Return one row for each cleaned row and column whose value exceeds the column's maximum length."""
    length_structs = [
        struct(
            length(column).alias("actual_length"), lit(width).alias("max_length")
        ).alias(column)
        for column, width in widths.items()
    ]
    is_too_long = reduce(
        operator.or_, (length(column) > width for column, width in widths.items())
    )
    return (
        wells_df.filter(is_too_long)
        .unpivot(
            ["row_id", "run_date", "well_id"], length_structs, "column_name", "size"
        )
        .select("row_id", "column_name", "run_date", "well_id", "size.*")
        .filter(col("actual_length") > col("max_length"))
        .distinct()
    )


def dedupe_wells(wells_df: DataFrame) -> DataFrame:
    """Return the last cleaned row per well and run, with the number of duplicates dropped and a conflict flag."""
    key = ["well_id", "run_date"]
    columns = [
        "row_id",
        "well_name",
        "operator_code",
        "licensee_code",
        "well_stat_code",
        "mode_desc",
        "well_total_depth",
    ]
    state_key = comparison_key(schemas.TRACKED_WELL_COLUMNS)
    deduplicated_df = latest_per_key(
        wells_df.select(*key, *columns),
        key,
        ["row_id"],
        rows_dropped=count("*") - 1,
        has_conflict=F.min(state_key) != F.max(state_key),
    )
    return deduplicated_df.select(
        "run_date", "well_id", *columns, "rows_dropped", "has_conflict"
    )


def licence_conflicts(wells_df: DataFrame) -> DataFrame:
    """Return each run's licences with conflicting ``LICENCE_TERMS`` values, with the minimum and maximum value.

    Wellbores that share a licence should have the same licensee, status and issue date. Blank values are ignored.
    """

    def aggregate_min_max(column: str) -> Column:
        value = blank_to_null(col(column).cast("string"))
        return struct(
            F.min(value).alias("least_value"), F.max(value).alias("greatest_value")
        ).alias(column)

    return (
        wells_df.filter(has_text("licence_number"))
        .groupBy("licence_number", "run_date")
        .agg(count("*").alias("well_rows"), *map(aggregate_min_max, LICENCE_TERMS))
        .unpivot(
            ["run_date", "licence_number", "well_rows"],
            list(LICENCE_TERMS),
            "column_name",
            "extremes",
        )
        .select("run_date", "licence_number", "column_name", "well_rows", "extremes.*")
        .filter(col("least_value") != col("greatest_value"))
    )


def status_code_meanings(wells_df: DataFrame) -> DataFrame:
    """Return each status code's description combinations and their share of the code's rows.

    A code determines the four descriptions, so it should map to one combination. Combinations found in half of
    the code's rows or fewer are flagged ``is_suspect``. Empty strings are treated as null.
    """
    description_columns = [
        empty_to_null(column).alias(column) for column in schemas.WELL_TYPE.names
    ]
    grouped = wells_df.filter(has_text("well_stat_code")).groupBy(
        "well_stat_code", *description_columns
    )
    shares_df = with_share(
        grouped.agg(count("*").alias("well_rows")),
        "well_rows",
        "code_share",
        ["well_stat_code"],
    )
    return shares_df.withColumn("is_suspect", col("code_share") <= 0.5)

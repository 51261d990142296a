"""Data quality checks for the stored star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    stack,
    struct,
    try_divide,
    when,
)

from wellhouse import schemas, star
from wellhouse.functions.stats import sum_if
from wellhouse.functions.text import comparison_key, fold_code, has_text
from wellhouse.operators.joins import flag_matches
from wellhouse.operators.periods import OPEN_END, count_overlaps, period_end
from wellhouse.operators.totals import union_all
from wellhouse.storage.warehouse import Table


def row_count_report(
    staged_wells: DataFrame, staged_prices: DataFrame, gold: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return staging and gold row counts, broken down by current and expired versions. Each table is scanned once."""
    total = count("*")
    current = count_if("is_current")
    expired = count_if(~col("is_current"))
    # The labels match the names that downstream dashboards expect.
    report_specs = [
        (staged_wells, {"staging.Silver_Wells": total}),
        (staged_prices, {"staging.OilPrice": total}),
        (
            gold[star.DIM_OPERATOR],
            {
                "gold.Dim_Operator (Total)": total,
                "gold.Dim_Operator (Current)": current,
                "gold.Dim_Operator (Expired)": expired,
            },
        ),
        (
            gold[star.DIM_WELL],
            {"gold.Dim_Well (Total)": total, "gold.Dim_Well (Current)": current},
        ),
        (gold[star.DIM_LICENCE_STATUS], {"gold.Dim_LicenceStatus": total}),
        (gold[star.DIM_WELL_TYPE], {"gold.Dim_WellType": total}),
        (gold[star.FACT_OIL_PRICE], {"gold.Fact_OilPrice": total}),
        (gold[star.FACT_WELL_SNAPSHOT], {"gold.Fact_WellSnapshot": total}),
    ]
    counts_df = union_all(
        df.agg(
            map_from_arrays(lit(list(counts)), array(*counts.values())).alias("counts")
        )
        for df, counts in report_specs
    )
    return counts_df.select(explode("counts").alias("table_name", "row_count"))


def audit_versions(dim_well: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """Return wells and operator links with multiple current rows or reversed, misflagged or overlapping versions."""
    scd_columns = ["effective_from", "effective_to", "is_current"]
    versions_df = union_all(
        df.select(
            lit(table.name).alias("dimension_name"),
            col(key).alias("business_key"),
            *extra_keys,
            *scd_columns,
        )
        for table, df, key, extra_keys in (
            (star.DIM_OPERATOR, dim_operator, "operator_code", ["licensee_code"]),
            (star.DIM_WELL, dim_well, "well_id", []),
        )
    )
    counts_df = count_overlaps(
        versions_df,
        ["business_key", "licensee_code", "dimension_name"],
        versions=lit(True),
        current_rows=col("is_current"),
        reversed_rows=period_end() < col("effective_from"),
        wrong_flag_rows=col("is_current") != (period_end() == OPEN_END),
    )
    is_invalid = (col("current_rows") > 1) | (
        greatest("reversed_rows", "wrong_flag_rows", "overlapping_rows") > 0
    )
    return counts_df.filter(is_invalid).select(
        "dimension_name", *counts_df.drop("dimension_name").columns
    )


def version_churn(dim_well: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """Count the opened, expired and redundant SCD Type 2 versions per dimension and load date.

    A new version is redundant if an identical, earlier version was still valid on its start date or ended on that
    date. Strict merges would not create these versions. As in those merges, a null licensee differs from an
    empty one, while nulls in a well's tracked columns are treated as empty strings.
    """
    dimensions = (
        (star.DIM_OPERATOR, dim_operator, struct(*schemas.OPERATOR_ATTRIBUTES.names)),
        (
            star.DIM_WELL,
            dim_well,
            comparison_key(["well_id", *schemas.TRACKED_WELL_COLUMNS]),
        ),
    )
    counts_df = union_all(
        _count_versions_per_load(df, state_key).select(
            lit(table.name).alias("dimension_name"), "*"
        )
        for table, df, state_key in dimensions
    )
    return counts_df.withColumn(
        "needless_share", try_divide("needless_versions", "opened_versions")
    )


def case_insensitive_links(wells_df: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """Group operator-licensee pairs ignoring ASCII case and trailing spaces, and flag those that are current.

    Exact-match merges treat a pair's ``spellings`` as distinct keys, whereas a case-insensitive database would not.
    """
    normalized_keys = [
        fold_code("operator_code").alias("operator_key"),
        fold_code("licensee_code").alias("licensee_key"),
    ]
    variants_df = (
        wells_df.filter(has_text("operator_code"))
        .groupBy(*schemas.OPERATOR_ATTRIBUTES.names)
        .count()
    )
    pairs_df = variants_df.groupBy(*normalized_keys).agg(
        F.sum("count").alias("row_count"), count("*").alias("spellings")
    )
    current_df = dim_operator.filter("is_current").select(*normalized_keys)
    return flag_matches(pairs_df, current_df, current_df.columns, "is_known")


def _count_versions_per_load(versions_df: DataFrame, state_key: Column) -> DataFrame:
    boundaries = stack(lit(2), "effective_from", lit(True), "effective_to", lit(False))
    is_start = col("opens")
    prior_window = (
        Window.partitionBy("state")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions_df.select("*", boundaries.alias("load_date", "opens"))
        .filter(col("load_date") < OPEN_END)
        .groupBy(state_key.alias("state"), "load_date")
        .agg(
            count_if(is_start).alias("opened"),
            count_if(~is_start).alias("expired"),
            F.max(when(is_start, period_end())).alias("held_until"),
        )
        .withColumn(
            "was_held", F.max("held_until").over(prior_window) >= col("load_date")
        )
        .groupBy("load_date")
        .agg(
            F.sum("opened").alias("opened_versions"),
            F.sum("expired").alias("expired_versions"),
            sum_if("opened", col("was_held")).alias("needless_versions"),
        )
    )

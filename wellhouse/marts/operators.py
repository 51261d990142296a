"""Current and historical reports on operators and their licensees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    datediff,
    desc,
    row_number,
    struct,
    when,
    zeroifnull,
)

from wellhouse import schemas
from wellhouse.functions.stats import sum_if
from wellhouse.functions.text import has_text
from wellhouse.marts.common import (
    count_licensees,
    get_snapshot_states,
    resolve_current_operators,
)
from wellhouse.operators.joins import lookup_join
from wellhouse.operators.periods import (
    OPEN_END,
    has_positive_duration,
    merge_periods,
    periods_to_deltas,
)
from wellhouse.operators.ranking import with_row_number
from wellhouse.operators.totals import with_share

# The field code for wells outside any designated field.
UNASSIGNED_FIELD = "000000"


def top_operators(
    snapshots: DataFrame,
    dim_operator: DataFrame,
    count: int = 10,
    ignore_case: bool = False,
) -> DataFrame:
    """Return the top current operators by well count in each snapshot, breaking ties by lowest code.

    Spark applies the limit within each task before ranking, so no single task has to rank all operators for a date.
    """
    if ignore_case:
        snapshots = resolve_current_operators(snapshots, dim_operator, ignore_case)
    well_count = count_distinct("well_id")
    holdings = snapshots.groupBy("snapshot_date", "operator_code").agg(
        well_count.alias("wells")
    )
    wells_per_date = snapshots.groupBy("snapshot_date").agg(
        well_count.alias("all_wells")
    )
    rank = row_number().over(
        Window.partitionBy("snapshot_date").orderBy(desc("wells"), "operator_code")
    )
    return (
        lookup_join(
            holdings,
            count_licensees(dim_operator, ignore_case),
            ["operator_code"],
            "inner",
        )
        .withColumn("operator_rank", rank)
        .filter(col("operator_rank") <= count)
        .join(broadcast(wells_per_date), "snapshot_date")
        .withColumn("well_share", col("wells") / col("all_wells"))
        .select(
            "snapshot_date",
            "operator_rank",
            "operator_code",
            "wells",
            "well_share",
            "licensee_count",
        )
    )


def field_concentration(snapshots: DataFrame) -> DataFrame:
    """Return ownership concentration and the leading operator per snapshot and field, breaking ties by lowest code.

    ``concentration`` is the Herfindahl index, the sum of the operators' squared shares: 1 for a field with
    one operator. Each well's latest row in the snapshot is used, and only if it has both a field and an operator.
    """
    assigned_wells = get_snapshot_states(
        snapshots, "field_code", "operator_code"
    ).filter(
        has_text("operator_code")
        & has_text("field_code")
        & (col("field_code") != UNASSIGNED_FIELD)
    )
    operator_wells = col("count")
    total_wells = F.sum("count")
    return (
        assigned_wells.groupBy("snapshot_date", "field_code", "operator_code")
        .count()
        .groupBy("snapshot_date", "field_code")
        .agg(
            total_wells.alias("wells"),
            F.count("*").alias("operators"),
            F.min(struct(-operator_wells, "operator_code"))["operator_code"].alias(
                "leading_operator"
            ),
            (F.max(operator_wells) / total_wells).alias("leading_share"),
            (F.sum(F.pow(operator_wells, 2)) / F.pow(total_wells, 2)).alias(
                "concentration"
            ),
        )
    )


def multi_licensee_operators(
    dim_operator: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return operators with more than one current licensee, ordered by licensee count descending."""
    counts = count_licensees(dim_operator, ignore_case)
    return counts.filter(col("licensee_count") > 1).orderBy(desc("licensee_count"))


def multi_licensee_share(
    dim_operator: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return the distribution of operators by licensee count, and the share with multiple licensees."""
    counts = count_licensees(dim_operator, ignore_case)
    histogram = counts.groupBy("licensee_count").agg(F.count("*").alias("operators"))
    shares = with_share(histogram, "operators", "operator_share")
    multi_licensee_total = sum_if("operators", col("licensee_count") > 1)
    return shares.withColumn(
        "multi_licensee_share",
        shares.agg(multi_licensee_total / F.sum("operators")).scalar(),
    )


def operator_footprints(
    dim_operator: DataFrame, dim_well: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return each current operator's ``licensee_count`` and its number of ``well_versions``, current or expired."""
    version_counts = (
        resolve_current_operators(dim_well, dim_operator, ignore_case)
        .groupBy("operator_code")
        .count()
    )
    joined = lookup_join(
        count_licensees(dim_operator, ignore_case), version_counts, ["operator_code"]
    )
    return joined.select(
        "operator_code", "licensee_count", zeroifnull("count").alias("well_versions")
    )


def operator_history(
    dim_operator: DataFrame, operator_codes: Sequence[str] | None = None
) -> DataFrame:
    """Return sequentially numbered operator versions with their duration in days, optionally filtered by code."""
    output_cols = ["licensee_code", "effective_from", "effective_to", "is_current"]
    versions = dim_operator.select("operator_sk", "operator_code", *output_cols)
    if operator_codes is not None:
        versions = versions.filter(col("operator_code").isin(*operator_codes))
    order_cols = ["effective_from", "licensee_code", "operator_sk"]
    days_valid = when(
        col("effective_to") != OPEN_END, datediff("effective_to", "effective_from")
    )
    return with_row_number(
        versions, ["operator_code"], order_cols, "version_no"
    ).select(
        "operator_sk",
        "operator_code",
        col("version_no").cast("int"),
        *output_cols,
        days_valid.alias("days_valid"),
    )


def ownership_transfers(dim_operator: DataFrame) -> DataFrame:
    """Return the dates on which each operator gained or lost a licensee. No-op versions produce no rows."""
    licensee_periods = dim_operator.filter(
        has_text("licensee_code") & has_positive_duration()
    )
    first_dates = licensee_periods.groupBy("operator_code").agg(
        F.min("effective_from").alias("first_day")
    )
    changes = periods_to_deltas(
        merge_periods(licensee_periods, schemas.OPERATOR_ATTRIBUTES.names)
    )
    return lookup_join(changes, first_dates, ["operator_code"]).select(
        *schemas.OPERATOR_ATTRIBUTES.names,
        "change_date",
        when(col("step") > 0, "gained").otherwise("lost").alias("change_type"),
        (col("change_date") == col("first_day")).alias("is_initial"),
    )

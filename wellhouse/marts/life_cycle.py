"""Well life cycle reports covering licensing, drilling, suspension and abandonment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    percentile,
    product,
    sequence,
    try_divide,
    when,
    year,
)

from wellhouse.functions.stats import sum_if
from wellhouse.functions.text import blank_to_null, label_blank
from wellhouse.marts.common import ABANDONED, ACTIVE_MODES, is_active
from wellhouse.operators.ranking import latest_per_key

# The mode of a non-producing well that has not been plugged.
IDLE_MODE = "SUSPENDED"
# Ageing thresholds for idle wells, in whole years.
IDLE_YEARS = (1, 5, 10)


def drilling_lead_times(wells: DataFrame) -> DataFrame:
    """Summarize days from licence issue to drilling completion by licence year, for a single run.

    A well counts towards ``timed_wells`` if drilling finished between its licence date and the run date. Wells are
    pre-aggregated by lead time, so the exact percentiles store one entry per distinct lead time rather than per well.
    """
    issue_date = col("licence_issue_date")
    drill_end_date = col("fin_drl_date")
    days, count = col("days"), col("count")
    timed_wells = sum_if(count, days.isNotNull())
    return (
        _get_latest_well_rows(wells, "licence_issue_date", "fin_drl_date")
        .filter(issue_date <= col("run_date"))
        .groupBy(
            year(issue_date).alias("licence_year"),
            when(
                drill_end_date.between(issue_date, col("run_date")),
                datediff(drill_end_date, issue_date),
            ).alias("days"),
        )
        .count()
        .groupBy("licence_year")
        .agg(
            F.sum(count).alias("wells"),
            timed_wells.alias("timed_wells"),
            try_divide(F.sum(days * count), timed_wells).alias("avg_days"),
            percentile(days, 0.5, count).alias("median_days"),
            percentile(days, 0.9, count).alias("p90_days"),
        )
    )


def idle_well_ageing(
    wells: DataFrame, active_modes: Sequence[str] = ACTIVE_MODES
) -> DataFrame:
    """Return idle well counts, ageing and the idle-to-active ratio per operator with suspended wells in a single run.

    The ratio matters because active wells fund the eventual plugging of idle ones. Idle time is measured from
    the well's status date. Blank operator codes are grouped under null.
    """
    is_idle = col("mode_desc") == IDLE_MODE
    idle_since = col("well_stat_date")
    operator_stats = (
        _get_latest_well_rows(wells, "operator_code", "mode_desc", "well_stat_date")
        .groupBy(blank_to_null("operator_code").alias("operator_code"))
        .agg(
            count_if(is_active(active_modes)).alias("active_wells"),
            count_if(is_idle).alias("idle_wells"),
            *(
                count_if(
                    is_idle & (idle_since <= add_months("run_date", -12 * years))
                ).alias(f"idle_{years}y_wells")
                for years in IDLE_YEARS
            ),
            F.min(when(is_idle, idle_since)).alias("longest_idle_since"),
        )
    )
    ratio = try_divide("idle_wells", "active_wells")
    return operator_stats.filter(col("idle_wells") > 0).withColumn(
        "idle_per_active", ratio
    )


def well_survival(wells: DataFrame) -> DataFrame:
    """Estimate the probability that a well is not yet abandoned at the end of each year after drilling, per fluid.

    Uses the Kaplan-Meier estimator on a single run. Wells that are not abandoned are right-censored at the run
    date, so young wells do not bias the curve upward. The status date is used as the abandonment date. Wells with
    missing, out-of-order or future dates are excluded. Age is the difference in calendar years, and the result
    has a row for every age from 0 to that of the fluid's oldest well.
    """
    is_abandoned = col("mode_desc").eqNullSafe(ABANDONED)
    drill_end_date = col("fin_drl_date")
    observation_end = col("seen_until")
    fluid = label_blank("fluid_desc").alias("fluid")
    counts_by_age = (
        _get_latest_well_rows(
            wells, "fluid_desc", "mode_desc", "fin_drl_date", "well_stat_date"
        )
        .withColumn(
            "seen_until",
            when(is_abandoned, col("well_stat_date")).otherwise(col("run_date")),
        )
        .filter(observation_end.between(drill_end_date, col("run_date")))
        .groupBy(
            fluid, (year(observation_end) - year(drill_end_date)).alias("last_age")
        )
        .agg(F.count("*").alias("wells"), count_if(is_abandoned).alias("abandoned"))
    )
    fluid_window = Window.partitionBy("fluid")
    conditional_survival = 1 - col("abandoned_wells") / col("wells_at_risk")
    previous_age = lag("last_age", 1, -1).over(fluid_window.orderBy("last_age"))
    return (
        counts_by_age.withColumn(
            "wells_at_risk", F.sum("wells").over(fluid_window.orderBy(desc("last_age")))
        )
        .withColumn("years", sequence(previous_age + 1, "last_age"))
        .withColumn("age_years", explode("years"))
        .withColumn(
            "abandoned_wells",
            when(col("age_years") == col("last_age"), col("abandoned")).otherwise(0),
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(fluid_window.orderBy("age_years")),
        )
        .select("fluid", "age_years", "wells_at_risk", "abandoned_wells", "survival")
    )


def _get_latest_well_rows(wells: DataFrame, *columns: str) -> DataFrame:
    return latest_per_key(
        wells.select("well_id", "row_id", "run_date", *columns), ["well_id"], ["row_id"]
    )

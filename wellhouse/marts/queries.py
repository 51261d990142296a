"""Entry points that run a report over the tables in ``data_dir``.

Reports that join wells to operators or count licensees are case-insensitive if the lakehouse was loaded that way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellhouse.cleansing.wells import clean_wells
from wellhouse.marts import (
    life_cycle,
    market,
    networks,
    operators,
    point_in_time,
    prices,
    sketches,
    transfers,
    wells,
)
from wellhouse.marts.common import ACTIVE_MODES, BENCHMARK_SERIES
from wellhouse.operators.calendar import filter_latest_date
from wellhouse.plans import gold
from wellhouse.sources.tables import read_table, read_tables
from wellhouse.storage.folders import FullRefreshTable
from wellhouse.storage.lake import Lake

# Wells and the oil price


def market_trend(
    spark: SparkSession, data_dir: str, series: str = BENCHMARK_SERIES
) -> DataFrame:
    """Return well count and average depth per snapshot date and operator, with that date's benchmark price."""
    tables = read_tables(
        spark, data_dir, "well_snapshots", "fact_oil_price", "dim_operator"
    )
    return market.market_trend(*tables, series, _ignores_case(spark, data_dir))


def market_trend_latest_price(
    spark: SparkSession, data_dir: str, series: str = BENCHMARK_SERIES
) -> DataFrame:
    """Return well counts per snapshot date and operator, with the last known benchmark price and its age."""
    tables = read_tables(
        spark, data_dir, "well_snapshots", "fact_oil_price", "dim_operator"
    )
    return market.market_trend_latest_price(
        *tables, series, _ignores_case(spark, data_dir)
    )


def activity_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate well counts with the benchmark price across snapshots."""
    return market.activity_price_correlation(
        *read_tables(spark, data_dir, "well_snapshots", "fact_oil_price")
    )


def operator_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's change in active wells per dollar increase in the benchmark price."""
    return market.operator_price_sensitivity(
        *read_tables(spark, data_dir, "well_snapshots", "fact_oil_price")
    )


def licensing_price_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' monthly price with the number of licences issued up to a year later."""
    extracts, fact_oil_price = read_tables(
        spark, data_dir, "well_extracts", "fact_oil_price"
    )
    return market.licensing_price_lags(clean_wells(extracts), fact_oil_price)


# Wells


def registry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well, operator and field counts and average depth per snapshot."""
    return wells.registry_totals(read_table(spark, data_dir, "well_snapshots"))


def active_wells_by_field_operator(
    spark: SparkSession, data_dir: str, active_modes: Sequence[str] = ACTIVE_MODES
) -> DataFrame:
    """Count total and active wells per snapshot, field and operator."""
    return wells.active_wells_by_field_operator(
        read_table(spark, data_dir, "well_snapshots"), active_modes
    )


def fluid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fluid's share of each snapshot."""
    return wells.fluid_share(read_table(spark, data_dir, "well_snapshots"))


def licence_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wells per snapshot and licence status, including unused and unknown statuses."""
    return wells.licence_status_distribution(
        *read_tables(spark, data_dir, "well_snapshots", "dim_licence_status")
    )


def well_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned wells per run and well type, with the type's dimension key."""
    extracts, dim_well_type = read_tables(
        spark, data_dir, "well_extracts", "dim_well_type"
    )
    return wells.well_type_distribution(clean_wells(extracts), dim_well_type)


def status_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current well counts and depths per status code."""
    return wells.status_code_distribution(read_table(spark, data_dir, "dim_well"))


def deepest_wells(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the ``count`` deepest current wells (100 by default)."""
    return wells.deepest_wells(read_table(spark, data_dir, "dim_well"), count)


def well_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well counts and depths for every combination of the dashboard's field, fluid and status filters."""
    return wells.well_activity_summary(read_table(spark, data_dir, "well_snapshots"))


def mode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize well mode transitions and the days spent in the previous mode."""
    return wells.mode_transitions(read_table(spark, data_dir, "dim_well"))


def drilling_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from licence issue to drilling completion by licence year, for the latest extract."""
    return life_cycle.drilling_lead_times(_read_latest_wells(spark, data_dir))


def idle_well_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each operator's suspended wells in the latest extract by idle duration."""
    return life_cycle.idle_well_ageing(_read_latest_wells(spark, data_dir))


def well_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of wells not yet abandoned, by fluid and years since drilling."""
    return life_cycle.well_survival(_read_latest_wells(spark, data_dir))


def snapshot_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the point-in-time well version key and the licence status key for every snapshot row."""
    tables = read_tables(
        spark, data_dir, "well_snapshots", "dim_well", "dim_licence_status"
    )
    return point_in_time.snapshot_dimension_keys(*tables)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the stored sketches and estimate distinct wells and operators per snapshot, per year and overall."""
    summaries = FullRefreshTable(
        spark,
        Lake.at(spark, root).path("gold/snapshot_summaries"),
        sketches.SUMMARY_SCHEMA,
    )
    summaries.replace(
        sketches.summarise_snapshots(read_table(spark, data_dir, "well_snapshots"))
    )
    return sketches.roll_up_summaries(summaries.read())


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate well depth quantiles per snapshot and fluid."""
    return sketches.depth_quantiles(read_table(spark, data_dir, "well_snapshots"))


# Operators and licensees


def top_operators(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` operators by well count in each snapshot (10 by default)."""
    tables = read_tables(spark, data_dir, "well_snapshots", "dim_operator")
    return operators.top_operators(*tables, count, _ignores_case(spark, data_dir))


def field_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ownership concentration and the leading operator per snapshot and field."""
    return operators.field_concentration(read_table(spark, data_dir, "well_snapshots"))


def multi_licensee_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operators that now have several licensees."""
    dim_operator = read_table(spark, data_dir, "dim_operator")
    return operators.multi_licensee_operators(
        dim_operator, _ignores_case(spark, data_dir)
    )


def multi_licensee_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of operators by licensee count, and the share with multiple licensees."""
    return operators.multi_licensee_share(
        read_table(spark, data_dir, "dim_operator"), _ignores_case(spark, data_dir)
    )


def operator_history(
    spark: SparkSession, data_dir: str, operator_codes: Sequence[str] = ()
) -> DataFrame:
    """Return numbered versions and their duration in days for the given operators (all by default)."""
    return operators.operator_history(
        read_table(spark, data_dir, "dim_operator"), operator_codes or None
    )


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each operator gained or lost a licensee."""
    return operators.ownership_transfers(read_table(spark, data_dir, "dim_operator"))


def operator_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's licensees as of each snapshot date."""
    return point_in_time.operator_as_of(
        *read_tables(spark, data_dir, "well_snapshots", "dim_operator")
    )


# Transfers and networks


def well_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly well transfers between each pair of operators."""
    return transfers.well_transfer_flows(read_table(spark, data_dir, "dim_well"))


def operator_portfolio_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each operator's well count between consecutive snapshots: new, bought, dropped and sold."""
    return transfers.operator_portfolio_bridge(
        read_table(spark, data_dir, "well_snapshots")
    )


def operator_holdings_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's well count over time."""
    return transfers.operator_holdings_timeline(read_table(spark, data_dir, "dim_well"))


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive corporate groups from current operator-licensee links."""
    return networks.ownership_groups(read_table(spark, data_dir, "dim_operator"))


def operator_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former operator's final successor through any number of acquisitions."""
    return networks.operator_successors(read_table(spark, data_dir, "well_snapshots"))


def acquirer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score operators by PageRank on the well transfer graph to identify consolidators."""
    return networks.acquirer_rank(read_table(spark, data_dir, "dim_well"))


# Prices


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, minimum, maximum, first and last price of each series by month and by year."""
    return prices.price_trend(read_table(spark, data_dir, "fact_oil_price"))


def price_trailing_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day moving average per series and price date."""
    return prices.trailing_average(
        read_table(spark, data_dir, "fact_oil_price"), days=30
    )


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' maximum drawdown and recovery date."""
    return prices.price_drawdowns(read_table(spark, data_dir, "fact_oil_price"))


def benchmark_spreads(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_SERIES
) -> DataFrame:
    """Return each series' monthly premium or discount to the benchmark."""
    return prices.benchmark_spreads(
        read_table(spark, data_dir, "fact_oil_price"), benchmark
    )


def _ignores_case(spark: SparkSession, data_dir: str) -> bool:
    return gold.ignores_case(Lake(spark, str(data_dir)).warehouse())


def _read_latest_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_wells(
        filter_latest_date(read_table(spark, data_dir, "well_extracts"), "run_date")
    )

"""Tests for reports against hand-computed results, including parameters that the entry points hardcode."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    create_df,
    make_raw_well,
    collect_sorted_rows,
    make_dimension_row,
)
from wellhouse import schemas
from wellhouse.cleansing.wells import clean_wells
from wellhouse.marts import life_cycle, market, operators, point_in_time, prices, wells
from wellhouse.quality import extracts
from wellhouse.quality import prices as price_audits


def day(offset):
    return DAY_1 + timedelta(days=offset)


def create_price_fact_df(spark, **series):
    """Create a price fact DataFrame with each series' daily prices starting at ``DAY_1``; None skips a day."""
    quotes = [
        (code, day(offset), price)
        for code, values in series.items()
        for offset, price in enumerate(values)
    ]
    rows = [
        (key, code, price_date, Decimal(price))
        for key, (code, price_date, price) in enumerate(quotes)
        if price is not None
    ]
    return create_df(spark, schemas.FACT_OIL_PRICE, rows)


def snapshot(spark, columns, rows):
    records = [
        {"snapshot_sk": key, "snapshot_date": DAY_2, **dict(zip(columns, row))}
        for key, row in enumerate(rows)
    ]
    return create_df(spark, schemas.WELL_SNAPSHOTS, records)


def registry(spark, columns, rows):
    raw_rows = [
        make_raw_well(row_id, f"W{row_id}", **dict(zip(columns, row)))
        for row_id, row in enumerate(rows)
    ]
    return clean_wells(create_df(spark, schemas.WELL_EXTRACTS, raw_rows))


@pytest.fixture
def dim_operator(spark):
    links = [
        ("A", "L1", True),
        ("A", "L2", True),
        ("B", "L1", True),
        ("GONE", "L1", False),
    ]
    rows = [
        make_dimension_row(
            operator_sk=key,
            operator_code=operator,
            licensee_code=licensee,
            is_current=is_current,
        )
        for key, (operator, licensee, is_current) in enumerate(links)
    ]
    return create_df(spark, schemas.DIM_OPERATOR, rows)


@pytest.fixture
def holdings(spark):
    rows = [
        ("W1", "A", 100),
        ("W1", "A", 100),
        ("W2", "A", 400),
        ("W3", "GONE", 0),
        ("W4", None, 50),
        ("W5", "B", 7),
    ]
    columns = ("well_id", "operator_code", "well_total_depth")
    return snapshot(
        spark,
        columns,
        [(well, operator, Decimal(depth)) for well, operator, depth in rows],
    )


def test_market_trend_avoids_licensee_fan_out_and_groups_unknown_operators(
    spark, holdings, dim_operator
):
    trend_df = market.market_trend(
        holdings,
        create_price_fact_df(spark, CRUDE_REF=[1, 2], HEAVY=[8, 9]),
        dim_operator,
        "HEAVY",
    )
    assert collect_sorted_rows(trend_df) == [
        (DAY_2, None, 9, 2, 25.0),
        (DAY_2, "A", 9, 2, 200.0),
        (DAY_2, "B", 9, 1, 7.0),
    ]


def test_top_operator_share_is_relative_to_all_wells(holdings, dim_operator):
    assert collect_sorted_rows(
        operators.top_operators(holdings, dim_operator, count=1)
    ) == [(DAY_2, 1, "A", 2, 0.4, 2)]


def test_multi_licensee_reports_count_only_current_non_null_licensees(
    spark, dim_operator
):
    extra_rows = [
        make_dimension_row(operator_code="A", licensee_code="L1"),
        make_dimension_row(operator_code="B"),
        make_dimension_row(operator_code="C"),
    ]
    extra_rows += [
        make_dimension_row(operator_code="B", licensee_code="L9", is_current=False),
        make_dimension_row(operator_code="D"),
    ]
    links_df = dim_operator.union(create_df(spark, schemas.DIM_OPERATOR, extra_rows))
    assert collect_sorted_rows(operators.multi_licensee_operators(links_df)) == [
        ("A", 2)
    ]
    assert collect_sorted_rows(operators.multi_licensee_share(links_df)) == [
        (0, 2, 0.5, 0.25),
        (1, 1, 0.25, 0.25),
        (2, 1, 0.25, 0.25),
    ]


def test_ignore_case_groups_wells_under_dimension_operator_code(spark):
    links = [("OP1", "l1"), ("op1 ", "L1 "), ("É", "L1"), ("É", " L1")]
    operator_df = create_df(
        spark,
        schemas.DIM_OPERATOR,
        [make_dimension_row(operator_code=a, licensee_code=b) for a, b in links],
    )
    snapshot_df = snapshot(
        spark,
        ("well_id", "operator_code"),
        [("W1", "op1"), ("w1 ", "Op1 "), ("W2", "OP1"), ("W3", "é")],
    )
    trend_df = market.market_trend(
        snapshot_df, create_price_fact_df(spark), operator_df, ignore_case=True
    )
    assert collect_sorted_rows(trend_df, "operator_code", "total_wells") == [
        (None, 1),
        ("OP1", 2),
    ]
    assert collect_sorted_rows(
        operators.top_operators(snapshot_df, operator_df, ignore_case=True)
    ) == [(DAY_2, 1, "OP1", 2, 2 / 3, 1)]
    assert collect_sorted_rows(
        operators.multi_licensee_operators(operator_df, ignore_case=True)
    ) == [("É", 2)]


def test_registry_totals_count_distinct_wells_and_average_over_rows(holdings):
    assert collect_sorted_rows(wells.registry_totals(holdings)) == [
        (DAY_2, 6, 5, 3, 0, 109.5)
    ]


def test_fluid_share_groups_null_and_blank_values(spark):
    snapshot_df = snapshot(spark, ("fluid_desc",), [("GAS",), (None,), ("",), ("  ",)])
    assert collect_sorted_rows(wells.fluid_share(snapshot_df)) == [
        (DAY_2, "Blank", 3, 0.75),
        (DAY_2, "GAS", 1, 0.25),
    ]


def test_status_distribution_includes_unused_and_groups_unknown_statuses(spark):
    rows = [("W1", "Issued"), ("W1", "Issued"), ("W2", "ISSUED"), ("W3", None)]
    status_df = create_df(
        spark, schemas.DIM_LICENCE_STATUS, [(1, "Issued"), (2, "Cancelled")]
    )
    result_df = wells.licence_status_distribution(
        snapshot(spark, ("well_id", "licence_status"), rows), status_df
    )
    assert collect_sorted_rows(result_df.drop("snapshot_date")) == [
        (None, 2, 2, 0.5),
        ("Cancelled", 0, 0, 0.0),
        ("Issued", 2, 1, 0.5),
    ]


def test_well_type_resolves_to_lowest_surrogate_key_or_null(spark):
    clean_df = registry(
        spark,
        ("fluid_short_desc", "mode_short_desc"),
        [("GAS", "N/A"), ("GAS", ""), ("OIL", None)],
    )
    well_type_df = create_df(
        spark, schemas.DIM_WELL_TYPE, [(7, "GAS", None), (3, "GAS", "")]
    )
    result_df = wells.well_type_distribution(clean_df, well_type_df)
    assert collect_sorted_rows(result_df, "fluid_desc", "well_type_sk", "wells") == [
        ("GAS", 3, 2),
        ("OIL", None, 1),
    ]


def test_status_and_depth_reports_use_latest_current_row_per_well(spark):
    rows = [
        ("W1", "A", 900, True),
        ("W1", "B", 100, True),
        ("W2", "B", 300, True),
        ("W3", "B", None, True),
    ]
    rows += [("W0", None, 300, True), ("W4", "A", 999, False)]
    columns = ("well_id", "well_stat_code", "well_total_depth", "is_current")
    versions = [
        make_dimension_row(well_sk=key, **dict(zip(columns, row)))
        for key, row in enumerate(rows)
    ]
    dim_well = create_df(spark, schemas.DIM_WELL, versions)
    assert collect_sorted_rows(wells.status_code_distribution(dim_well)) == [
        (None, 1, 0.25, 300, 300),
        ("B", 3, 0.75, 200, 300),
    ]
    assert collect_sorted_rows(
        wells.deepest_wells(dim_well, 2), "depth_rank", "well_id"
    ) == [(1, "W0"), (2, "W2")]


def test_yearly_average_is_weighted_by_day_not_month(spark):
    trend_df = prices.price_trend(
        create_price_fact_df(spark, S=[30, 10, 20, *[None] * 27, 100])
    )
    assert collect_sorted_rows(trend_df.drop("series_code")) == [
        ("month", date(2025, 4, 1), 3, 20, 10, 30, 30, 20),
        ("month", date(2025, 5, 1), 1, 100, 100, 100, 100, 100),
        ("year", date(2025, 1, 1), 4, 40, 10, 100, 30, 100),
    ]


@pytest.fixture
def sold_operator(spark):
    """Return an operator history where licensee L1 is renewed unchanged on day 1 and replaced by L2 on day 2."""
    periods = [("L1", day(0), day(1)), ("L1", day(1), day(2)), ("L2", day(2), None)]
    rows = [
        make_dimension_row(
            operator_sk=key,
            operator_code="A",
            licensee_code=licensee,
            effective_from=start,
            effective_to=end,
        )
        for key, (licensee, start, end) in enumerate(periods)
    ]
    return create_df(spark, schemas.DIM_OPERATOR, rows)


def test_ownership_transfers_exclude_renewals(sold_operator):
    assert collect_sorted_rows(
        operators.ownership_transfers(sold_operator).drop("operator_code")
    ) == [
        ("L1", day(0), "gained", True),
        ("L1", day(2), "lost", False),
        ("L2", day(2), "gained", False),
    ]


def test_operator_as_of_returns_new_licensee_on_transfer_date(spark, sold_operator):
    snapshot_df = snapshot(
        spark,
        ("snapshot_date", "operator_code"),
        [(day(offset), "A") for offset in (-1, 1, 2)],
    )
    result_df = point_in_time.operator_as_of(snapshot_df, sold_operator)
    assert collect_sorted_rows(result_df, "snapshot_date", "licensee_code") == [
        (day(-1), None),
        (day(1), "L1"),
        (day(2), "L2"),
    ]


def test_price_correlation_for_total_and_active_wells(spark):
    modes_by_day = [
        ["FLOWING"] * 2,
        ["FLOWING", None, None],
        [None] * 4,
        ["FLOWING"] * 9,
    ]
    rows = [
        (day(offset), f"W{well}", mode)
        for offset, modes in enumerate(modes_by_day)
        for well, mode in enumerate(modes)
    ]
    snapshot_df = snapshot(spark, ("snapshot_date", "well_id", "mode_desc"), rows)
    result_df = market.activity_price_correlation(
        snapshot_df, create_price_fact_df(spark, CRUDE_REF=[10, 20, 30])
    )
    assert collect_sorted_rows(result_df) == [
        ("active_wells", 3, pytest.approx(-1)),
        ("total_wells", 3, pytest.approx(1)),
    ]


def test_operator_history_filters_by_operator_code(dim_operator):
    history_df = operators.operator_history(dim_operator, ["A"])
    assert collect_sorted_rows(
        history_df, "version_no", "licensee_code", "days_valid"
    ) == [(1, "L1", None), (2, "L2", None)]


def test_active_modes_are_configurable(spark):
    snapshot_df = snapshot(
        spark,
        ("well_id", "mode_desc"),
        [("W1", "INJECTING"), ("W1", None), ("W2", "FLOWING")],
    )
    assert collect_sorted_rows(
        wells.active_wells_by_field_operator(snapshot_df, ["INJECTING"]),
        "wells",
        "active_wells",
    ) == [(2, 1)]


def test_trailing_average_window_uses_calendar_days_not_rows(spark):
    averages_df = prices.trailing_average(
        create_price_fact_df(spark, S=[10, 20, None, 60]), days=3
    )
    assert collect_sorted_rows(averages_df, "price_date", "avg_price_3d") == [
        (day(0), 10),
        (day(1), 15),
        (day(3), 40),
    ]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    drawdowns_df = prices.price_drawdowns(
        create_price_fact_df(spark, S=[5, 5, -1, 4, 6, 0], RISING=[1, 2])
    )
    assert collect_sorted_rows(drawdowns_df) == [
        ("S", day(1), 5, day(2), -1, 6, day(4))
    ]


def test_price_gaps_ignore_non_trading_days(spark):
    fact_df = create_price_fact_df(
        spark, CRUDE_REF=[1, None, 1, 1, 1], S=[5, None, 6, None, 9]
    )
    assert collect_sorted_rows(price_audits.price_gaps(fact_df)) == [
        ("S", day(2), day(4), 1, 3)
    ]


def test_benchmark_gaps_are_reported_without_affecting_other_series(spark):
    fact_df = create_price_fact_df(
        spark, CRUDE_REF=[1, None, None, 2, 2], S=[10, 20, 30, None, 50]
    )
    expected = [("CRUDE_REF", day(0), day(3), 2, 1), ("S", day(2), day(4), 1, 20)]
    assert collect_sorted_rows(price_audits.price_gaps(fact_df)) == expected


def test_price_spikes_exclude_level_shifts(spark):
    fact_df = create_price_fact_df(
        spark, MISQUOTED=[50, 51, 50, 5, 51], REPRICED=[50, 51, 50, 90, 91]
    )
    spikes_df = price_audits.price_spikes(fact_df)
    assert collect_sorted_rows(
        spikes_df, "series_code", "price_date", "spike_usd", "usual_move"
    ) == [("MISQUOTED", day(3), -45, 1.0)]


def test_survival_curve_censors_non_abandoned_wells_at_current_age(spark):
    rows = [
        ("20200601", "ABANDONED", "20210601"),
        ("20200601", "ABANDONED", "20230601"),
    ]
    rows += [
        ("20230601", "FLOWING", None),
        ("20200601", None, None),
        ("20200601", "ABANDONED", "20190601"),
    ]
    survival_df = life_cycle.well_survival(
        registry(spark, ("fin_drl_date", "mode_short_desc", "well_stat_date"), rows)
    )
    expected = [
        (4, 0, 1.0),
        (4, 1, 0.75),
        (3, 0, 0.75),
        (2, 1, 0.375),
        (1, 0, 0.375),
        (1, 0, 0.375),
    ]
    assert collect_sorted_rows(survival_df.drop("fluid")) == [
        (age, *stats) for age, stats in enumerate(expected)
    ]


def test_idle_age_reaches_one_year_on_suspension_anniversary(spark):
    states = [
        ("SUSPENDED", "20240401"),
        ("SUSPENDED", "20240402"),
        ("SUSPENDED", "20190101"),
        ("PUMPING", "20000101"),
    ]
    ageing_df = life_cycle.idle_well_ageing(
        registry(spark, ("mode_short_desc", "well_stat_date"), states)
    )
    assert collect_sorted_rows(ageing_df) == [
        ("OP1", 1, 3, 2, 1, 0, date(2019, 1, 1), 3.0)
    ]


def test_redelivered_rows_do_not_inflate_run_completeness(spark):
    rows = [make_raw_well(1)] * 3 + [
        make_raw_well(2, landed_at=datetime.fromisoformat(f"{DAY_3}T00:00"))
    ]
    delays_df = extracts.arrival_delays(create_df(spark, schemas.WELL_EXTRACTS, rows))
    assert collect_sorted_rows(delays_df) == [
        (DAY_1, 0, 1, 2, 0.5),
        (DAY_1, 2, 1, 0, 1.0),
    ]

"""Tests for data quality audits, using small inputs with synthetic errors and hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    create_df,
    page,
    make_raw_well,
    collect_sorted_rows,
    make_dimension_row,
)
from wellhouse import schemas
from wellhouse.cleansing.prices import lake_prices
from wellhouse.cleansing.wells import clean_wells
from wellhouse.quality import dimensions, extracts, prices
from wellhouse.sources.price_pages import flatten_pages, page_records


def create_price_fact_df(spark, *daily_prices):
    rows = [
        (key, "CRUDE_REF", price_date, Decimal(price))
        for key, (price_date, price) in enumerate(daily_prices)
    ]
    return create_df(spark, schemas.FACT_OIL_PRICE, rows)


def test_reconciliation_counts_first_violation_per_row_and_flags_unclassified_rows(
    spark,
):
    row_overrides = [
        {},
        {"uwi_display_format": " ", "well_total_depth": "-1"},
        {"license_issue_date": "2020"},
    ]
    row_overrides += [
        {"well_total_depth": "-1", "license_issue_date": None},
        {"well_total_depth": "deep"},
    ]
    raw_df = create_df(
        spark,
        schemas.WELL_EXTRACTS,
        [
            make_raw_well(row_id, **overrides)
            for row_id, overrides in enumerate(row_overrides)
        ],
    )
    assert collect_sorted_rows(extracts.reconcile_layers(raw_df)) == [
        (DAY_1, 5, 1, 3, 1, 1, 1, 1, False)
    ]


def test_reports_only_values_exceeding_column_width(spark):
    rows = [
        make_raw_well(1, well_name="N" * 50),
        *[make_raw_well(2, well_name="N" * 51, pool_code="P" * 12)] * 2,
    ]
    violations_df = extracts.width_violations(
        clean_wells(create_df(spark, schemas.WELL_EXTRACTS, rows))
    )
    assert collect_sorted_rows(violations_df.drop("run_date", "well_id")) == [
        (2, "pool_code", 12, 10),
        (2, "well_name", 51, 50),
    ]


def test_counts_each_type_of_scd2_violation(spark):
    expired_fields = {"effective_to": DAY_1, "is_current": False}
    versions = [
        make_dimension_row(well_id="SOUND", **expired_fields),
        make_dimension_row(well_id="SOUND", effective_from=DAY_1),
    ]
    versions += [
        make_dimension_row(well_id="TWICE"),
        make_dimension_row(well_id="TWICE"),
        make_dimension_row(well_id="FLAG", effective_to=DAY_1),
    ]
    versions += [
        make_dimension_row(well_id="REVERSED", effective_from=DAY_2, **expired_fields)
    ]
    audit_df = dimensions.audit_versions(
        create_df(spark, schemas.DIM_WELL, versions),
        create_df(spark, schemas.DIM_OPERATOR, []),
    )
    counts = collect_sorted_rows(
        audit_df,
        "business_key",
        "current_rows",
        "reversed_rows",
        "wrong_flag_rows",
        "overlapping_rows",
    )
    assert counts == [
        ("FLAG", 1, 0, 1, 0),
        ("REVERSED", 0, 1, 0, 0),
        ("TWICE", 2, 0, 0, 2),
    ]


def test_overlapping_pages_do_not_mask_missing_record(spark):
    pages = [
        page(1, [(str(DAY_1), "1"), (str(DAY_1), "1")]),
        page(2, [(str(DAY_1), "1")]),
        page(3, "<html>"),
    ]
    audit_df = prices.audit_pages(
        flatten_pages(create_df(spark, schemas.PRICE_PAGES, pages))
    )
    assert collect_sorted_rows(audit_df) == [(DAY_1, "CRUDE_REF", 3, 1, 3, 1, 2, False)]


def test_reports_fact_table_constraint_violations(spark):
    records = [
        (str(DAY_1), "1"),
        (str(DAY_1), "1.00"),
        (str(DAY_2), "2"),
        (str(DAY_2), "3"),
    ]
    records += [("2025-04", "4"), (str(DAY_3), "n/a"), (None, "5")]
    report_df = prices.constraint_report(
        flatten_pages(create_df(spark, schemas.PRICE_PAGES, [page(1, records)]))
    )
    assert collect_sorted_rows(report_df) == [
        (DAY_1, "CRUDE_REF", 7, 1, 1, 1, 2, 1, False)
    ]


def test_unchanged_price_is_not_reported_as_revision(spark):
    runs = [(DAY_1, "71"), (DAY_2, "71.00"), (DAY_3, "69")]
    pages = [
        page(page_id, [(str(DAY_1), price)], run_date)
        for page_id, (run_date, price) in enumerate(runs)
    ]
    records_df = page_records(create_df(spark, schemas.PRICE_PAGES, pages))
    revisions_df = prices.price_revisions(
        records_df, create_price_fact_df(spark, (DAY_1, 70))
    ).drop("series_code", "price_date")
    assert collect_sorted_rows(revisions_df) == [
        (DAY_1, 1, 70, 71, 1),
        (DAY_3, 2, 71, 69, -2),
    ]


def test_reconciles_lake_and_fact_prices_by_date(spark):
    pages = [
        page(
            1,
            [
                (str(DAY_1), "70"),
                (str(DAY_2), "72"),
                ("2025-05-01", "1"),
                ("soon", "1"),
            ],
        )
    ]
    lake_df = lake_prices(page_records(create_df(spark, schemas.PRICE_PAGES, pages)))
    fact_df = create_price_fact_df(spark, (DAY_1, 70), (DAY_2, 71), (DAY_3, 73))
    assert collect_sorted_rows(prices.reconcile_lake_and_fact(lake_df, fact_df)) == [
        ("CRUDE_REF", 1, 1, 1, 1, 1)
    ]

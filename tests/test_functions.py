"""Unit tests for the cast, text and statistics functions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import create_df, collect_sorted_rows
from wellhouse.functions import casts, stats, text


def assert_column_mapping(spark, column_fn, expected):
    input_df = create_df(spark, "value string", [(value,) for value in expected])
    assert (
        dict(
            collect_sorted_rows(
                input_df.select("value", column_fn("value").alias("result"))
            )
        )
        == expected
    )


def test_parse_amount_rounds_half_away_from_zero(spark):
    cases = {
        "01383.00": "1383",
        " 7.5 ": "7.5",
        "+.5": "0.5",
        "5.": "5",
        "1.235": "1.24",
        "-0.005": "-0.01",
    }
    cases |= {
        "-0.004": "0",
        "99999999.994": "99999999.99",
        "0" * 60 + "1": "1",
        "1." + "9" * 60: "2",
    }
    assert_column_mapping(
        spark,
        casts.parse_amount,
        {value: Decimal(expected) for value, expected in cases.items()},
    )


def test_parse_amount_returns_null_on_malformed_input_or_overflow(spark):
    invalid_values = [
        None,
        "",
        " ",
        ".",
        "+",
        "1e3",
        "1,5",
        "1 2",
        "1.2.3",
        "NaN",
        "\t1",
        "1\n",
        "٣",
        "99999999.995",
        "9" * 60,
    ]
    assert_column_mapping(spark, casts.parse_amount, dict.fromkeys(invalid_values))


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    valid_dates = {
        "20240229": date(2024, 2, 29),
        " 20240131 ": date(2024, 1, 31),
        "00010101": date.min,
    }
    invalid_values = [
        None,
        "",
        "20230229",
        "20249999",
        "00000101",
        "240131",
        "2024-01-31",
        "202401311",
        "20240131\n",
    ]
    assert_column_mapping(
        spark, casts.parse_compact_date, valid_dates | dict.fromkeys(invalid_values)
    )


def test_parse_compact_date_uses_default_for_blank_input(spark):
    epoch = date(1900, 1, 1)
    expected = {
        "": epoch,
        "  ": epoch,
        None: None,
        "soon": None,
        "20240131": date(2024, 1, 31),
    }
    assert_column_mapping(
        spark, lambda column: casts.parse_compact_date(column, epoch), expected
    )


def test_parse_iso_date_rejects_partial_or_padded_input(spark):
    invalid_values = [
        None,
        "2024",
        "2024-01",
        "2024-1-5",
        "2024-01-05 ",
        "2024-02-30",
        "0000-01-01",
        "2024-01-05T00:00",
    ]
    assert_column_mapping(
        spark,
        casts.parse_iso_date,
        {"2024-01-05": date(2024, 1, 5)} | dict.fromkeys(invalid_values),
    )


def test_time_literal_preserves_timestamp_in_dst_gap(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    assert collect_sorted_rows(
        spark.range(1).select(casts.time_literal(timestamp))
    ) == [(timestamp,)]


def test_spaces_are_blank_but_other_whitespace_is_not(spark):
    assert_column_mapping(
        spark,
        text.has_text,
        {None: False, "": False, "  ": False, "\t": True, " ": True, " a": True},
    )
    assert_column_mapping(
        spark, text.label_blank, {None: "Blank", " ": "Blank", " a ": " a "}
    )


def test_unpadded_length_ignores_only_trailing_spaces(spark):
    assert_column_mapping(
        spark,
        text.unpadded_length,
        {None: None, "  ": 0, " ab  ": 3, "ab\t": 3, "😀": 1},
    )


def test_clean_description_checks_null_sentinel_before_trimming(spark):
    expected = {
        "N/A": None,
        "N/A  ": None,
        None: None,
        " N/A": "N/A",
        "n/a": "n/a",
        " GAS\t ": "GAS\t",
        "  ": "",
    }
    assert_column_mapping(spark, text.clean_description, expected)


def test_fold_code_only_uppercases_ascii_and_trims_trailing_spaces(spark):
    assert_column_mapping(
        spark, text.fold_code, {" ab1 ": " AB1", "éß": "éß", "": "", None: None}
    )


@pytest.mark.parametrize(
    ("points", "correlation", "slope"),
    [
        ([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (9.0, None)], 1, 2),
        ([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], None, 0),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)], None, None),
        ([], None, None),
    ],
)
def test_correlation_and_slope_handle_degenerate_input(
    spark, points, correlation, slope
):
    actual = (
        create_df(spark, "x double, y double", points)
        .agg(stats.correlation("x", "y"), stats.slope("y", "x"))
        .first()
    )
    assert tuple(actual) == pytest.approx((correlation, slope))

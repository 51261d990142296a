"""Strict string casts that return null on invalid input.

Spark's built-in casts are more permissive than the source formats: they parse ``1e3`` as a decimal, ``2024``
as a date and ``240131`` as a year. Each parser therefore validates the format with a regex first. This
is also faster, because every failed cast throws and catches an exception.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, trim, when

from wellhouse.functions import ColumnOrName, as_column

_PLAIN_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"
_COMPACT_DATE = r"\A *+(?!0000)[0-9]{8} *\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as ``decimal(10,2)``, rounding half away from zero."""
    text = as_column(text)
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast("decimal(10,2)"))


def parse_compact_date(text: ColumnOrName, blank_as: date | None = None) -> Column:
    """Parse a valid ``yyyyMMdd`` date, ignoring surrounding spaces. Empty or space-only strings return ``blank_as``."""
    digits = trim(text)
    iso_string = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    parsed = when(as_column(text).rlike(_COMPACT_DATE), iso_string.try_cast("date"))
    return parsed if blank_as is None else parsed.when(digits == "", blank_as)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")

"""String helpers for registry data. Only U+0020 counts as a space; tabs and other whitespace are preserved."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    length,
    lit,
    nullif,
    rtrim,
    struct,
    translate,
    trim,
    when,
)

from wellhouse.functions import ColumnOrName, as_column

# The registry's placeholder for a description that does not apply.
NOT_APPLICABLE = "N/A"
# Report label for a missing category.
BLANK_LABEL = "Blank"


def has_text(text: ColumnOrName) -> Column:
    """Return false for null, empty or space-only strings and true otherwise. Never returns null."""
    return isnotnull(text) & (rtrim(text) != "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null, leaving other values untrimmed."""
    return when(rtrim(text) != "", as_column(text))


def label_blank(text: ColumnOrName) -> Column:
    """Replace null, empty or space-only strings with ``Blank``."""
    return coalesce(blank_to_null(text), lit(BLANK_LABEL))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, leaving space-only strings unchanged."""
    return nullif(text, lit(""))


def comparison_key(columns: Sequence[ColumnOrName]) -> Column:
    """Combine string columns into a struct for comparison, treating null as an empty string."""
    return struct(*(null_to_empty(column) for column in columns))


def unpadded_length(text: ColumnOrName) -> Column:
    """Return the length excluding trailing spaces, matching databases with space-padded string columns."""
    return length(rtrim(text))


def is_not_applicable(text: ColumnOrName) -> Column:
    """Check for the ``N/A`` placeholder, ignoring trailing but not leading spaces."""
    return rtrim(text) == NOT_APPLICABLE


def clean_description(text: ColumnOrName) -> Column:
    """Replace the ``N/A`` placeholder with null and trim all other values."""
    return when(~is_not_applicable(text), trim(text))


def fold_code(text: ColumnOrName) -> Column:
    """Normalize a code by trimming trailing spaces and uppercasing ASCII letters."""
    return translate(rtrim(text), string.ascii_lowercase, string.ascii_uppercase)


def normalize_case(text: ColumnOrName, ignore_case: bool) -> Column:
    """Normalize text for comparison with ``fold_code`` if ``ignore_case`` is set; otherwise return it unchanged."""
    return fold_code(text) if ignore_case else as_column(text)

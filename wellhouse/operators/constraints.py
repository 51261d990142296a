"""Not-null, unique and maximum-length constraints, which Parquet does not enforce.

Each check is a named aggregate that counts violating rows, so multiple checks can run in a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count_distinct, count_if, length

from wellhouse.concurrency import repartition_by_row_count, map_concurrently


class ConstraintViolation(ValueError):
    """Raised when a table violates constraints. ``violations`` maps each one to its violating row count."""

    def __init__(self, table: str, violations: Mapping[str, int]) -> None:
        self.violations = dict(violations)
        details = "; ".join(
            f"{count} row(s) break {name}" for name, count in violations.items()
        )
        super().__init__(f"{table}: {details}")


def not_null(columns: Sequence[str]) -> dict[str, Column]:
    """Build checks that count the nulls in each column."""
    return {f"not null {column}": F.count("*") - F.count(column) for column in columns}


def unique(*keys: Sequence[str]) -> dict[str, Column]:
    """Build checks that count duplicates of each key. As in SQL, keys containing a null are never duplicates."""
    return {
        f"unique ({', '.join(key)})": call_function("count", *key)
        - count_distinct(*key)
        for key in keys
    }


def build_length_checks(max_lengths: Mapping[str, int]) -> dict[str, Column]:
    """Build checks that count values exceeding their column's maximum character length."""
    return {
        f"width {limit} of {column}": count_if(length(column) > limit)
        for column, limit in max_lengths.items()
    }


def enforce_constraints(
    df: DataFrame, table: str, checks: Mapping[str, Column]
) -> None:
    """Run the checks in a single scan, raising ``ConstraintViolation`` if any fail."""
    if checks:
        raise_on_violations(table, _count_violations(df, checks))


def enforce_unique(
    df: DataFrame, table: str, keys: Sequence[Sequence[str]], size: int
) -> None:
    """Check ``size`` rows in bounded memory, raising ``ConstraintViolation`` for all keys with duplicates.

    Map-side aggregation does not reduce unique keys, so rows are repartitioned by each key before aggregating.
    """

    def count_duplicates(key: Sequence[str]) -> dict[str, int]:
        return _count_violations(
            repartition_by_row_count(df.select(*key), key, size), unique(key)
        )

    duplicate_counts = map_concurrently(df.sparkSession, count_duplicates, keys)
    raise_on_violations(
        table,
        {name: count for counts in duplicate_counts for name, count in counts.items()},
    )


def raise_on_violations(table: str, violation_counts: Mapping[str, int]) -> None:
    """Raise ``ConstraintViolation`` for any constraints with a non-zero violation count."""
    if violations := {name: count for name, count in violation_counts.items() if count}:
        raise ConstraintViolation(table, violations)


def _count_violations(df: DataFrame, checks: Mapping[str, Column]) -> dict[str, int]:
    return (
        df.agg(*(check.alias(name) for name, check in checks.items())).first().asDict()
    )

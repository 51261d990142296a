"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from datetime import date, datetime, time

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellhouse.operators.periods import OPEN_END
from wellhouse.sources.tables import TABLE_SCHEMAS

DAY_1 = date(2025, 4, 1)
DAY_2 = date(2025, 4, 2)
DAY_3 = date(2025, 4, 3)
DISTANT_PAST_DATE = date(2020, 1, 1)


def make_raw_well(row_id, well_id="W1", run_date=DAY_1, **values):
    """Build a synthetic registry row with valid defaults, overridden by ``values``."""
    return {
        "row_id": row_id,
        "run_date": run_date,
        "landed_at": datetime.combine(run_date, time(20)),
        "uwi_display_format": well_id,
        "license_issue_date": "20200131",
        "well_total_depth": "01000.00",
        "operator_code": "OP1",
        "licensee_code": "L1",
        **values,
    }


def page(page_id, prices, run_date=DAY_1, series="CRUDE_REF", hour=20):
    """Build a synthetic price page from a list of (period, value) pairs or a raw response body."""
    if isinstance(prices, list):
        records = [
            {"period": period, "value": value, "series-description": f"page {page_id}"}
            for period, value in prices
        ]
        prices = json.dumps({"response": {"total": str(len(records)), "data": records}})
    return {
        "page_id": page_id,
        "run_date": run_date,
        "fetched_at": datetime.combine(run_date, time(hour)),
        "series_code": series,
        "page_offset": 0,
        "body": prices,
    }


def make_dimension_row(**values):
    """Build a dimension row that is the current version unless overridden by ``values``."""
    audit_timestamps = dict.fromkeys(
        ("created_at", "updated_at"), datetime.combine(DISTANT_PAST_DATE, time())
    )
    return {
        "effective_from": DISTANT_PAST_DATE,
        "effective_to": OPEN_END,
        "is_current": True,
        **audit_timestamps,
        **values,
    }


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet_file(path, schema, rows):
    """Write rows, in a format accepted by ``create_df``, to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(data_dir, **tables):
    """Write all input tables, leaving unspecified ones empty, and return the directory path."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Sort rows with nulls first. Float values are ignored because they may differ by rounding error."""
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, 0 if isinstance(v, float) else v) for v in row
        ],
    )


def get_physical_plan(df):
    """Return the physical plan as a string. After the DataFrame is collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql, data_dir):
    """Run SQL against the input tables in DuckDB and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, sort_rows(result.fetchall())


def assert_rows_equal(actual, expected):
    """Assert that both lists contain the same rows in the same order, with a 1e-9 tolerance for floats."""
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)

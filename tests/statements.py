"""Helpers for validating a query's result against its reference SQL statement."""

from __future__ import annotations
from importlib.resources import files

from pyspark.sql.functions import col, lit, when

from tests.support import collect_sorted_rows, run_sql
from wellhouse import star
from wellhouse.catalog import discover_queries

# Queries that generate surrogate keys for new rows. Their SQL statements leave those keys null.
KEY_GENERATING_QUERIES = {
    "dim_operator_merge": star.DIM_OPERATOR,
    "dim_operator_merge_strict": star.DIM_OPERATOR,
    "dim_operator_merge_caseless": star.DIM_OPERATOR,
    "dim_well_merge": star.DIM_WELL,
    "dim_well_merge_strict": star.DIM_WELL,
    "stream_gold_merge": star.DIM_WELL,
    "dim_licence_status_merge": star.DIM_LICENCE_STATUS,
    "dim_well_type_merge": star.DIM_WELL_TYPE,
    "price_upsert": star.FACT_OIL_PRICE,
}


def get_statement_name(query_name):
    """Return the name of the query's SQL statement, or None if its result cannot be expressed in SQL."""
    package = discover_queries()[query_name].__module__.split(".")[1]
    return (
        f"{package}/{query_name}"
        if (files("wellhouse") / package / "sql" / f"{query_name}.sql").is_file()
        else None
    )


def _check_keys(result_df, key_column):
    keys = [value for (value,) in collect_sorted_rows(result_df, key_column)]
    assert len(set(keys)) == len(keys) and all(value > 0 for value in keys)


def _check_and_mask_new_keys(result_df, table, data_dir):
    key_column = table.surrogate_key
    _check_keys(result_df, key_column)
    _, [(max_existing_key,)] = run_sql(
        f"SELECT max({key_column}) FROM {table.name}", data_dir
    )
    return result_df.withColumn(
        key_column, when(col(key_column) <= lit(max_existing_key), col(key_column))
    )

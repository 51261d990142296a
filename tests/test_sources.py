"""Tests for reading pages, text files and tables. The malformed pages and lines are synthetic."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import collate, expr

from tests.support import (
    DAY_1,
    DAY_2,
    create_df,
    page,
    collect_sorted_rows,
    write_tables,
)
from wellhouse import schemas
from wellhouse.plans import gold
from wellhouse.quality.queries import price_page_audit
from wellhouse.sources.price_pages import flatten_pages, page_records, read_page_files
from wellhouse.sources.registry_database import (
    RegistryDatabase,
    qualified_name,
    build_partition_predicates,
)
from wellhouse.sources.tables import read_table
from wellhouse.streaming.queries import stream_price_upsert


def create_pages_df(spark, *bodies):
    return create_df(
        spark,
        schemas.PRICE_PAGES,
        [page(page_id, body) for page_id, body in enumerate(bodies)],
    )


def make_response_body(records_json):
    return '{"response": {"data": [' + records_json + "]}}"


def test_json_numbers_preserve_original_text(spark):
    literals = ["71.50", "-0.0", "1E3", "100", "12345678901234567890.10"]
    body = make_response_body(
        ", ".join('{"value" :\n' + literal + " }" for literal in literals)
    )
    assert collect_sorted_rows(
        page_records(create_pages_df(spark, body)), "record_no", "value"
    ) == list(enumerate(literals))


def test_json_numbers_preserve_original_text_with_escaped_field_name(spark):
    bodies = [
        make_response_body('{"' + name + '": 71.50}')
        for name in (r"\u0076alue", r"valu\u0065")
    ]
    assert (
        collect_sorted_rows(page_records(create_pages_df(spark, *bodies)), "value")
        == [("71.50",)] * 2
    )


@pytest.mark.parametrize("job", [price_page_audit, stream_price_upsert])
def test_malformed_pages_are_quarantined_with_raw_body(spark, lake, tmp_path, job):
    pages = [
        page(1, [(str(DAY_1), "70")]),
        page(2, "<html>"),
        page(3, None, DAY_2),
        page(4, make_response_body("")),
    ]
    job(spark, write_tables(tmp_path / "tables", price_pages=pages), lake.root)
    assert collect_sorted_rows(
        lake.page_rejects.read(), "page_id", "run_date", "body"
    ) == [(2, DAY_1, "<html>"), (3, DAY_2, None)]


def test_json_strings_are_decoded_but_not_trimmed(spark):
    body = make_response_body(
        r'{"value": " 1 ", "units": "é \"value\": 5, x", "Period": "other member"}'
    )
    actual = collect_sorted_rows(
        page_records(create_pages_df(spark, body)), "period", "value", "units"
    )
    assert actual == [(None, " 1 ", 'é "value": 5, x')]


def test_non_object_array_elements_preserve_record_positions(spark):
    records_df = page_records(
        create_pages_df(spark, make_response_body('null, 5, "text", {"value": 1.50}'))
    )
    assert collect_sorted_rows(records_df, "record_no", "value") == [
        (0, None),
        (1, None),
        (2, None),
        (3, "1.50"),
    ]


def test_flatten_pages_retains_body_only_for_malformed_pages(spark):
    valid = make_response_body('{"value": "1"}')
    malformed = [
        None,
        "",
        "<html>",
        valid[:-1],
        valid + " more",
        f"{valid}, {valid}",
        '{"response": {"data": {}}}',
    ]
    malformed += [
        valid + suffix
        for suffix in (
            '],"x":[1',
            '],"closed":true} junk',
            ",{}]} junk",
            f'],"page":[{valid}',
            ",",
        )
    ]
    flattened_df = flatten_pages(
        create_pages_df(spark, make_response_body(""), valid, *malformed)
    )
    expected = [
        (0, False, None),
        (1, False, None),
        *((page_id, True, body) for page_id, body in enumerate(malformed, 2)),
    ]
    assert (
        collect_sorted_rows(flattened_df, "page_id", "is_unreadable", "body")
        == expected
    )


def test_read_page_files_parses_series_and_offset_from_path(spark, tmp_path):
    for series, name in [
        ("CRUDE_REF", "0.json"),
        ("CRUDE_REF", "page-5000.json"),
        ("C5+ LIGHT", "all.json"),
    ]:
        (tmp_path / series).mkdir(exist_ok=True)
        (tmp_path / series / name).write_text("{\n}")
    pages_df = read_page_files(spark, str(tmp_path), DAY_1)
    expected = [
        ("C5+ LIGHT", 0, "{\n}"),
        ("CRUDE_REF", 0, "{\n}"),
        ("CRUDE_REF", 5000, "{\n}"),
    ]
    assert (
        collect_sorted_rows(pages_df, "series_code", "page_offset", "body") == expected
    )
    assert len(set(collect_sorted_rows(pages_df, "page_id"))) == 3


def test_qualified_name_prevents_sql_injection():
    assert qualified_name("dbo", 'x"; DROP TABLE y') == '"dbo"."x""; DROP TABLE y"'


@pytest.mark.parametrize("collation", ["UTF8_BINARY", "UTF8_LCASE_RTRIM"])
@pytest.mark.parametrize(
    "bounds", [[], ["b"], ["B", "a", "a", "b "], ["O'Neil", "x\\", "é"]]
)
def test_each_row_matches_exactly_one_partition_predicate_in_any_collation(
    spark, collation, bounds
):
    values = [None, "", " ", "A", "a", "B", "b", "b ", "O'Neil", "x\\", "é", "z"]
    df = create_df(spark, "id string", [(value,) for value in values]).select(
        collate("id", collation).alias("id")
    )
    conditions = [
        expr(condition.replace('"id"', "id"))
        for condition in build_partition_predicates("id", bounds)
    ]
    match_count = sum(
        condition.eqNullSafe(True).cast("int") for condition in conditions
    )
    assert collect_sorted_rows(df, match_count) == [(1,)] * len(values)


def test_jdbc_read_partitions_string_table_evenly_by_first_column(spark, monkeypatch):
    partition_sizes = []
    with duckdb.connect() as conn:
        conn.execute(
            "CREATE TABLE wells AS SELECT 'W' || nullif(range, 0) AS UWI, 'x' AS Name FROM range(101)"
        )

        def fake_jdbc(_reader, _url, source, predicates, properties):
            partitions = [
                conn.sql(f"FROM {source} WHERE {condition}")
                for condition in predicates or ["true"]
            ]
            partition_sizes[:] = [len(partition.fetchall()) for partition in partitions]
            return spark.createDataFrame(
                pa.concat_tables(partition.to_arrow_table() for partition in partitions)
            )

        monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
        wells_df = RegistryDatabase(
            "jdbc:made-up", "main", "wells", connections=4
        ).read(spark)
    assert wells_df.columns == ["uwi", "name"] and partition_sizes == [
        1,
        25,
        25,
        25,
        25,
    ]


def test_database_repr_hides_credentials():
    # The URL and password are dummy values.
    database = RegistryDatabase(
        "jdbc:example://host;password=made-up", properties={"password": "made-up"}
    )
    assert "made-up" not in repr(database)


def test_missing_table_error_includes_table_name(spark, lake):
    gold.create_tables(lake)
    assert read_table(spark, lake.root, "dim_well").isEmpty()
    with pytest.raises(FileNotFoundError, match="well_snapshots"):
        read_table(spark, lake.root, "well_snapshots")

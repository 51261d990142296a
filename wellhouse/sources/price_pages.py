"""Read and parse paginated JSON responses from the price API."""

from __future__ import annotations

import operator
from collections.abc import Callable
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split_part,
    struct,
    timestamp_add,
    transform,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from wellhouse import schemas
from wellhouse.concurrency import repartition_small_scan
from wellhouse.storage.folders import conform_to_schema

# Maps API record fields to output column names.
RECORD_FIELD_MAPPING = {
    "period": "period",
    "value": "value",
    "series-description": "series_description",
    "product-name": "product_name",
    "units": "units",
}

_RECORD_TYPE = (
    "struct<" + ", ".join(f"`{field}`: string" for field in RECORD_FIELD_MAPPING) + ">"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Key of the JSON envelope that wraps each body. It is random so a body cannot spoof the envelope's boundaries.
_SENTINEL = f"seal_{uuid4().hex}"
# Matches the colon and unquoted numeric value after a JSON key.
_UNQUOTED_NUMBER_PATTERN = (
    r"\s*+:\s*+(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])"
)


def read_page_files(spark: SparkSession, input_dir: str, run_date: date) -> DataFrame:
    """Read one row per page from files named ``<input_dir>/<series_code>/*<offset>.json``.

    The file modification time is used as ``fetched_at``.
    """
    raw_df = spark.read.text(
        input_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path = col("_metadata.file_path")
    series_code = url_decode(
        replace(split_part(path, lit("/"), lit(-2)), lit("+"), lit("%2B"))
    )
    mtime_micros = unix_micros("_metadata.file_modification_time")
    pages_df = raw_df.select(
        xxhash64(path, lit(run_date)).alias("page_id"),
        lit(run_date).alias("run_date"),
        timestamp_add(
            "MICROSECOND", mtime_micros, lit("1970-01-01").cast("timestamp_ntz")
        ).alias("fetched_at"),
        series_code.alias("series_code"),
        coalesce(
            regexp_extract(path, r"([0-9]+)\.json\z", 1).try_cast("int"), lit(0)
        ).alias("page_offset"),
        col("value").alias("body"),
    )
    return conform_to_schema(pages_df, schemas.PRICE_PAGES)


def flatten_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page once and explode it into one row of raw strings per record, with a zero-based ``record_no``.

    A page with no records yields one row with a null ``record_no``. ``is_unreadable`` is true if the body is
    missing, is not exactly one complete JSON value, or has no records array; ``body`` is retained only then.
    ``total`` is the record count reported by the API for the entire request.
    """
    is_unreadable = isnull("response")
    parsed_df = _parse_pages(repartition_small_scan(pages_df, "page_id")).withColumn(
        "body", when(is_unreadable, col("body"))
    )
    # With a non-outer explode, Spark would infer a filter that parses every page two more times.
    exploded_df = parsed_df.select(
        *pages_df.columns,
        is_unreadable.alias("is_unreadable"),
        "response.total",
        "response.data",
    ).select("*", posexplode_outer("data").alias("record_no", "record"))
    record_columns = [
        col("record")[field].alias(column)
        for field, column in RECORD_FIELD_MAPPING.items()
    ]
    return exploded_df.select(
        *pages_df.columns, "is_unreadable", "total", "record_no", *record_columns
    )


def page_records(pages_df: DataFrame) -> DataFrame:
    """Return the records from all parseable pages, with ``run_date`` and the bronze schema columns."""
    return (
        flatten_pages(pages_df)
        .dropna(subset=["record_no"])
        .select("run_date", *schemas.BRONZE_PRICES.names)
    )


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add a parsed ``response`` column, null for malformed pages. Numbers keep their original formatting."""
    # Spark's JSON parser stops after the first value. The envelope forces it to consume the entire body.
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['),
        _quote_numbers(col("body")),
        lit(f',{{"{_SENTINEL}":true}}]}}'),
    )
    typed_response = _parse_response(envelope, _RECORD_TYPE, lambda data: data)
    # Evaluated only if the typed parse fails. Non-object array elements become empty records.
    fallback_response = _parse_response(
        envelope, "string", lambda data: transform(data, _parse_record)
    )
    return pages_df.withColumn("response", coalesce(typed_response, fallback_response))


def _quote_numbers(body: Column) -> Column:
    """Quote numeric field values so the JSON parser does not normalize them (e.g. 71.50 to 71.5).

    A quote after a letter always closes a string, so string contents are never modified. Matching a specific
    key is much faster than checking every quote, so the general regex is used only for pages with numeric
    fields other than the price, or with Unicode escapes that could encode a key.
    """
    other_fields = [
        field for field in (*RECORD_FIELD_MAPPING, "total") if field != "value"
    ]
    patterns = [
        r"\\u00[2-7]",
        *(f'"{field}"{_UNQUOTED_NUMBER_PATTERN}' for field in other_fields),
    ]
    needs_full_quoting = reduce(operator.or_, map(body.rlike, patterns))
    fully_quoted = regexp_replace(
        body, rf'"(?<=\w"){_UNQUOTED_NUMBER_PATTERN}', '":"$1"'
    )
    return when(needs_full_quoting, fully_quoted).otherwise(
        regexp_replace(body, f'"value"{_UNQUOTED_NUMBER_PATTERN}', '"value":"$1"')
    )


def _parse_response(
    envelope: Column, element_type: str, to_records: Callable[[Column], Column]
) -> Column:
    page_type = f"struct<response: struct<total: string, data: array<{element_type}>>, {_SENTINEL}: boolean>"
    parsed = from_json(
        envelope, f"{_SENTINEL} array<{page_type}>, flaw string", _STRICT_JSON_OPTIONS
    )

    def extract_response(parsed_envelope: Column) -> Column:
        elements = parsed_envelope[_SENTINEL]
        response = get(elements, 0)["response"]
        is_valid = (
            parsed_envelope["flaw"].isNull()
            & (size(elements) == 2)
            & get(elements, 1)[_SENTINEL]
        )
        payload = struct(
            response["total"].alias("total"), to_records(response["data"]).alias("data")
        )
        return when(is_valid & response["data"].isNotNull(), payload)

    # Bind the parsed page to a lambda variable so it is parsed once, however often it is referenced.
    return transform(array(parsed), extract_response)[0]


def _parse_record(text: Column) -> Column:
    return from_json(text, _RECORD_TYPE)

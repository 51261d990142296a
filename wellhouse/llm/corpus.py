"""Reader, key definitions and column helpers for the documents table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from wellhouse.concurrency import repartition_small_scan
from wellhouse.sources.tables import table_path

# Composite key that identifies a document even if its ID is null or not unique. Rows with the same key are duplicates.
DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id long, text_hash long"
WIDE_HASH_COLUMNS = ["hash", "second_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return repartition_small_scan(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def text_or_empty(name: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, by far the most common case."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def wide_hash(name: str) -> list[Column]:
    """Compute a column's 128-bit hash as ``WIDE_HASH_COLUMNS``. 64 bits would collide on trillions of lines or sentences."""
    return [xxhash64(name), xxhash64(lit(1), name)]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the ``DOC_KEY`` and ``text`` columns."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, computed from the document ID and text."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Build a sort key that orders by ``doc_id`` (nulls last), then by the given columns."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", *tiebreakers)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_as_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return struct(*map(column, docs.columns))

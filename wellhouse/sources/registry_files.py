"""Read the registry's tab-separated text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    split,
    when,
)

from wellhouse.functions.text import empty_to_null
from wellhouse.schemas import REGISTRY_COLUMNS

HEADER_FIRST_FIELD = REGISTRY_COLUMNS[0].upper()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one row per line, each with a unique ``line_id``."""
    return spark.read.text(path, lineSep="\n").select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into registry columns, skipping empty lines and header rows anywhere in the input.

    Every tab is a delimiter and there is no quoting or escaping, so an unbalanced quote cannot merge
    adjacent fields. Empty fields become null. Lines with the wrong ``field_count`` are flagged with
    ``is_malformed`` and have nulls in all registry columns.
    """
    line = col("line_text")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    ignored_lines = [
        content + ending
        for content in ("", HEADER_FIRST_FIELD)
        for ending in ("", "\r")
    ]
    is_data_line = ~line.isin(ignored_lines) & ~line.startswith(
        f"{HEADER_FIRST_FIELD}\t"
    )
    # Count fields without splitting, so filtering on ``is_malformed`` is cheap.
    field_count = octet_length(line) - octet_length(replace(line, lit("\t"))) + 1
    fields = col("fields")
    return (
        lines_df.filter(is_data_line)
        .withColumn("field_count", field_count)
        .withColumn("is_malformed", col("field_count") != len(REGISTRY_COLUMNS))
        .withColumn("fields", when(~col("is_malformed"), split(stripped_line, "\t")))
        .withColumns(
            {
                column: empty_to_null(fields[i])
                for i, column in enumerate(REGISTRY_COLUMNS)
            }
        )
        .drop("fields")
    )

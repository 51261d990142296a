"""Read the registry table from its source database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

JDBC_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class RegistryDatabase:
    """Connection and partitioning settings for parallel JDBC reads of the registry table.

    The read is split into ``connections`` range partitions on ``split_column`` (default: the first column),
    which may be a numeric, date or string column. Alternatively, pass SQL predicates as ``slices``; each row
    must match exactly one. ``properties`` holds the JDBC connection properties, including any credentials.
    """

    url: str = field(repr=False)
    schema: str = "dbo"
    table: str = "WellList"
    split_column: str | None = None
    connections: int = 8
    slices: Sequence[str] = ()
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table and lowercase its column names."""
        table = qualified_name(self.schema, self.table)
        df = self._select(spark, table, self.slices)
        if not self.slices and self.connections > 1:
            df = self._in_ranges(spark, table, self.split_column or df.columns[0])
        return df.toDF(*(column.lower() for column in df.columns))

    def _in_ranges(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        quoted_column = _quote_identifier(column)
        min_max = f"(SELECT MIN({quoted_column}) AS least_value, MAX({quoted_column}) AS greatest_value FROM {table}) extremes"
        min_max = self._select(spark, min_max)
        if isinstance(min_max.schema[0].dataType, StringType):
            bounds = self._select(
                spark, build_quantile_query(table, column, self.connections)
            ).collect()
            return self._select(
                spark,
                table,
                build_partition_predicates(
                    column, [value for _, value in sorted(bounds)[1:]]
                ),
            )
        lower_bound, upper_bound = min_max.first()
        if lower_bound is None:
            return self._select(spark, table)
        partition_options = {
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }
        return self._select(spark, table, partitionColumn=column, **partition_options)

    def _select(
        self,
        spark: SparkSession,
        source: str,
        predicates: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        properties = {"fetchsize": str(JDBC_FETCH_SIZE), **self.properties, **options}
        return spark.read.jdbc(
            self.url, source, predicates=list(predicates) or None, properties=properties
        )


def build_quantile_query(table: str, column: str, num_partitions: int) -> str:
    """Build a pushdown subquery that returns the bucket number and minimum value of each NTILE bucket."""
    column = _quote_identifier(column)
    ntile_query = f"SELECT {column}, NTILE({num_partitions:d}) OVER (ORDER BY {column}) AS part_no FROM {table}"
    return (
        f"(SELECT part_no, MIN({column}) AS least_value"
        f" FROM ({ntile_query} WHERE {column} IS NOT NULL) numbered GROUP BY part_no) bounds"
    )


def build_partition_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build SQL predicates that range-partition a string column at ``bounds``, plus one for nulls.

    Each row is assigned to the first bound greater than its value, so it matches exactly one predicate
    regardless of how the database's collation orders the bounds.
    """
    column = _quote_identifier(column)
    # Skip bounds containing a backslash, since escaping in string literals varies between databases.
    literals = [
        "'" + bound.replace("'", "''") + "'"
        for bound in dict.fromkeys(bounds)
        if "\\" not in bound
    ]
    lower_conditions = [
        f"{column} IS NOT NULL",
        *(f"{column} >= {literal}" for literal in literals),
    ]
    range_conditions = [
        [*lower_conditions[: i + 1], f"{column} < {literal}"]
        for i, literal in enumerate(literals)
    ]
    return [
        f"{column} IS NULL",
        *map(" AND ".join, [*range_conditions, lower_conditions]),
    ]


def qualified_name(schema: str, table: str) -> str:
    """Return the schema-qualified table name with both identifiers quoted and escaped."""
    return f"{_quote_identifier(schema)}.{_quote_identifier(table)}"


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'

"""An incremental suffix index built from suffix arrays with the logarithmic method (Bentley and Saxe, 1980).

Each new batch of documents gets a sparse suffix array, which is merge-joined with every existing level
to find suffixes with the same prefix and then becomes a level itself. Levels with the same batch count
are merged, so n batches produce at most log2(n) + 1 levels, which also bounds the rewrites per suffix.

Each array is a table bucketed and sorted by prefix, with one shard per bucket, so scans and merges join
matching shards without a shuffle. All suffixes with the same prefix (a suffix array interval) are stored
as a single row, so heavily duplicated passages do not skew the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wellhouse.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from wellhouse.llm.steps import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    step_settings,
    temporary,
    union,
)
from wellhouse.llm.suffix_sampling import (
    LOCATION_COLUMNS,
    SamplingConfig,
    sample_suffixes,
)
from wellhouse.operators.joins import lookup_join
from wellhouse.scratch import ScratchDirectories
from wellhouse.storage import files

_LOCATION_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, length int, lead int"
# ``place`` is the location of the interval's only suffix. It is null if there are several, as all are already reported.
_ARRAY_SCHEMA = f"prefix binary, suffixes long, place struct<{_LOCATION_SCHEMA}>"


class Level(NamedTuple):
    """The path of a suffix array and the number of batches it covers."""

    path: str
    batches: int


class SuffixIndex:
    """Open or create a suffix index in a shared directory. An existing index keeps its sampling and shard count.

    Choose ``shards`` for the expected final corpus size; it defaults to the number of shuffle partitions.
    Each ``add`` call commits atomically by writing a state file, so a failed call is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sampling: SamplingConfig = SamplingConfig(),
        shards: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._own = ScratchDirectories(spark, folder)
        self.sampling = sampling
        self.shards = shards or get_shuffle_partitions(spark)
        self.levels: list[Level] = []
        self._match_paths: list[str] = []
        state_files = files.list_directory(spark, f"{folder}/state")
        self._version = len(state_files)
        if state_files:
            state = files.read_json(spark, f"{folder}/state/{state_files[-1]}")
            self.sampling = SamplingConfig(**state["sampling"])
            self.shards = state["shards"]
            self.levels = [Level(*level) for level in state["levels"]]
            self._match_paths = state["matches"]

    def add(self, docs: DataFrame, num_batches: int = 1) -> None:
        """Add documents to the index in one or more batches, scanning their texts only once."""
        sampled = sample_suffixes(docs, self.sampling).withColumn(
            "batch", pmod(xxhash64(*DOC_KEY), lit(num_batches))
        )
        levels = list(self.levels)
        match_paths = list(self._match_paths)
        # Each shard is a single sorted file, so Spark can skip the sort in a sort-merge join.
        settings = {
            SHUFFLE_PARTITIONS_KEY: str(self.shards),
            "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        }
        with temporary(
            sampled, "suffixes", partition_by="batch"
        ) as suffixes, step_settings(self.spark, settings):
            for batch_id in range(num_batches):
                batch = suffixes.filter(col("batch") == batch_id)
                new_level = self._write_level(_build_suffix_array(batch), 1)
                match_paths.append(self._own.new("matches"))
                self._merge_scan(batch, new_level, levels).write.parquet(
                    match_paths[-1]
                )
                while levels and levels[-1].batches == new_level.batches:
                    new_level = self._merge(levels.pop(), new_level)
                levels.append(new_level)
        self._publish(levels, match_paths)

    def matches(self) -> DataFrame:
        """Return the ``LOCATION_COLUMNS`` of every suffix that shares its prefix with another, possibly with duplicates.

        Rows flagged ``certain`` are byte ranges already known to repeat within their own text.
        """
        schema = f"{_LOCATION_SCHEMA}, certain boolean"
        return self.spark.read.schema(schema).parquet(*self._match_paths)

    def _merge_scan(
        self, batch: DataFrame, new_level: Level, levels: list[Level]
    ) -> DataFrame:
        suffix_array = self._read_level(new_level)
        shared_prefixes = suffix_array.filter(col("suffixes") > 1).select("prefix")
        locations = [
            lookup_join(
                batch.filter(isnotnull("prefix")),
                shared_prefixes,
                ["prefix"],
                "left_semi",
            ).select(*LOCATION_COLUMNS)
        ]
        for level in levels:
            joined = _join_suffix_arrays(suffix_array, self._read_level(level), "inner")
            locations.append(
                joined.select(inline(array_compact(array("place", "other_place"))))
            )
        self_repeats = batch.filter(isnull("prefix")).select(
            *LOCATION_COLUMNS, lit(True).alias("certain")
        )
        return (
            union(locations)
            .withColumn("certain", lit(False))
            .union(self_repeats)
            .hint("rebalance")
        )

    def _merge(self, older: Level, newer: Level) -> Level:
        joined = _join_suffix_arrays(
            self._read_level(older), self._read_level(newer), "full"
        )
        suffix_count = zeroifnull("suffixes") + zeroifnull("other_suffixes")
        unique_location = when(suffix_count == 1, coalesce("place", "other_place"))
        suffix_array = joined.select(
            "prefix", suffix_count.alias("suffixes"), unique_location.alias("place")
        )
        merged = self._write_level(suffix_array, older.batches + newer.batches)
        for level in {older, newer} - set(self.levels):
            self._own.discard(level.path)
        return merged

    def _publish(self, levels: list[Level], match_paths: list[str]) -> None:
        state = {
            "sampling": asdict(self.sampling),
            "shards": self.shards,
            "levels": levels,
            "matches": match_paths,
        }
        files.create_json(
            self.spark, f"{self.folder}/state/{self._version:08d}.json", state
        )
        for level in set(self.levels) - set(levels):
            self._own.discard(level.path)
        self.levels, self._match_paths, self._version = (
            levels,
            match_paths,
            self._version + 1,
        )

    def _write_level(self, suffix_array: DataFrame, num_batches: int) -> Level:
        path = self._own.new(f"level-{num_batches}")
        with self._table_name() as name:
            suffix_array.write.bucketBy(self.shards, "prefix").sortBy(
                "prefix"
            ).saveAsTable(name, "parquet", path=path)
        return Level(path, num_batches)

    def _read_level(self, level: Level) -> DataFrame:
        location = level.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_ARRAY_SCHEMA}) USING parquet "
                f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.shards} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through the catalog. Dropping an external table does not delete its files.
        """
        name = f"suffix_array_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _build_suffix_array(suffixes: DataFrame) -> DataFrame:
    unique_location = when(
        count("*") == 1, struct(*(F.min(name).alias(name) for name in LOCATION_COLUMNS))
    )
    intervals = suffixes.filter(isnotnull("prefix")).groupBy("prefix")
    return intervals.agg(count("*").alias("suffixes"), unique_location.alias("place"))


def _join_suffix_arrays(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return left.hint("merge").join(
        right.toDF("prefix", "other_suffixes", "other_place"), "prefix", how
    )

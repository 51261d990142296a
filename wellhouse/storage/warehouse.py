"""Write-audit-publish storage with atomic commits across multiple Parquet tables.

Parquet cannot be updated in place, so a load writes to new directories that readers cannot see yet, validates
them, and then commits a small release manifest listing each table's directories. Published directories are
immutable, so even long-running readers get a consistent snapshot that is unaffected by failed loads.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from wellhouse import schemas
from wellhouse.concurrency import run_concurrently
from wellhouse.operators.constraints import (
    enforce_unique,
    not_null,
    raise_on_violations,
)
from wellhouse.operators.keys import fill_surrogate_keys
from wellhouse.operators.merge import CHANGE_TYPE_COLUMN, INSERTED, UPDATED
from wellhouse.session import enable_concurrent_writers
from wellhouse.storage import files
from wellhouse.storage.folders import conform_to_schema, create_empty_df

_RELEASE_SCHEMA = """
    release long,
    marks map<string, string>,
    changed array<string>,
    tables map<string, struct<parts: array<struct<rows: long>>, inserted_rows: long, updated_rows: long>>
"""


class PublishConflict(RuntimeError):
    """Raised when a concurrent load published first, so this load was computed from a stale snapshot."""


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition and the constraints enforced on every release.

    A ``versioned`` table stores expired rows separately from current rows. A table with ``keys_restart``
    is overwritten on every load and its surrogate keys are reset. If ``partition`` is set, the values of
    that expression are tracked per directory, so a load can skip unaffected directories.
    """

    name: str
    schema: StructType
    surrogate_key: str | None = None
    natural_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    versioned: bool = False
    keys_restart: bool = False
    partition: Callable[[], Column] | None = None


@dataclass(frozen=True)
class TablePart:
    """One data directory of a table. History parts hold expired versions, which merges never read or rewrite."""

    folder: str
    rows: int
    is_history: bool = False
    partitions: Sequence[str] = ()


@dataclass(frozen=True)
class TableState:
    """A table's parts, its surrogate key high-water mark, and the change counts of the load that wrote it."""

    parts: tuple[TablePart, ...] = ()
    last_key: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> TableState:
        """Deserialize a state from the output of ``dataclasses.asdict``."""
        parts = (
            TablePart(**{**part, "partitions": tuple(part.get("partitions", ()))})
            for part in data["parts"]
        )
        return cls(**{**data, "parts": tuple(parts)})

    @property
    def rows(self) -> int:
        """The total row count across all parts."""
        return sum(part.rows for part in self.parts)

    @property
    def current(self) -> tuple[TablePart, ...]:
        """The parts containing current rows, which a merge may change."""
        return tuple(part for part in self.parts if not part.is_history)

    @property
    def history(self) -> tuple[TablePart, ...]:
        """The parts containing expired versions."""
        return tuple(part for part in self.parts if part.is_history)


@dataclass(frozen=True)
class Warehouse:
    """A snapshot of all tables at one release. ``marks`` holds the load progress markers at publish time."""

    spark: SparkSession
    root: str
    release: int = 0
    tables: Mapping[str, TableState] = field(default_factory=dict)
    marks: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, release: int | None = None
    ) -> Warehouse:
        """Open the given release under ``root``, defaulting to the latest. Release 0 has no tables."""
        if release is None:
            release = _find_latest_release(spark, root)
        if release == 0:
            return cls(spark, root)
        manifest = files.read_json(spark, _release_path(root, release))
        tables = {
            name: TableState.from_json(state)
            for name, state in manifest["tables"].items()
        }
        return cls(spark, root, release, tables, manifest["marks"])

    def state(self, table: Table) -> TableState:
        """Return the table's state in this release, or an empty state if the table is absent."""
        return self.tables.get(table.name, TableState())

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""
        return self._read(table.schema, self.state(table).parts)

    def read_with_changes(self, table: Table) -> DataFrame:
        """Read all rows of a table, including the ``CHANGE_TYPE_COLUMN`` set by the load that wrote each row."""
        return self._read(_schema_with_change_column(table), self.state(table).parts)

    def read_current(self, table: Table, state: TableState | None = None) -> DataFrame:
        """Read a table's current rows from its published state, or from an unpublished ``state`` if given."""
        return self._read(table.schema, (state or self.state(table)).current)

    def read_history(self, table: Table) -> DataFrame:
        """Read only the expired versions of a table."""
        return self._read(table.schema, self.state(table).history)

    def prepare(
        self,
        table: Table,
        rows: DataFrame,
        keep: Sequence[TablePart] = (),
        merged: bool = False,
        subfolder: Column | None = None,
    ) -> TableState:
        """Write and audit a table's next state: the unchanged parts in ``keep`` plus ``rows``.

        Missing surrogate keys are generated. Raises ``ConstraintViolation`` if the written data violates
        a constraint. The state is not visible to readers until it is published.

        If ``merged`` is set, rows with a null ``CHANGE_TYPE_COLUMN`` come from this release and are already
        audited. Only changed rows are checked for duplicates, which avoids shuffling the whole table.
        ``subfolder`` assigns a partitioned table's rows to subdirectories; the default is one per partition.
        """
        last_key = 0 if table.keys_restart else self.state(table).last_key
        unique_keys = [table.natural_key] if table.natural_key else []
        if table.surrogate_key:
            rows = fill_surrogate_keys(rows, table.surrogate_key, after=last_key)
            unique_keys += [] if merged else [(table.surrogate_key,)]
        folder = f"{table.name}/{self.release + 1:08d}-{uuid4().hex[:12]}"
        metrics = _write_and_count(table, rows, f"{self.root}/{folder}", subfolder)
        audit_row_count = (
            metrics[INSERTED] + metrics[UPDATED] if merged else metrics["rows"]
        )
        unique_keys = unique_keys if audit_row_count else []
        parts = [TablePart(folder, metrics["rows"])]
        if unique_keys or table.partition:
            written_df = self._read(
                schemas.schema(_schema_with_change_column(table), part=schemas.TEXT),
                parts,
            )
            audit_df = (
                written_df.dropna(subset=[CHANGE_TYPE_COLUMN]) if merged else written_df
            )
            _, parts = run_concurrently(
                self.spark,
                lambda: enforce_unique(
                    audit_df, table.name, unique_keys, audit_row_count
                ),
                lambda: (
                    _collect_table_parts(written_df, folder, table.partition())
                    if table.partition
                    else parts
                ),
            )
        if table.versioned:
            parts = [
                TablePart(
                    f"{folder}/part=current", metrics["rows"] - metrics["expired"]
                ),
                TablePart(
                    f"{folder}/part=history", metrics["expired"], is_history=True
                ),
            ]
        return TableState(
            parts=(*keep, *(part for part in parts if part.rows)),
            last_key=max(last_key, metrics.get("last_key") or 0),
            inserted_rows=metrics[INSERTED],
            updated_rows=metrics[UPDATED],
        )

    def publish(
        self, states: Mapping[Table, TableState], **marks: str | None
    ) -> Warehouse:
        """Atomically commit the table states and return the new release. Markers set to None are removed."""
        changed_tables = {table.name: state for table, state in states.items()}
        next_snapshot = replace(
            self,
            release=self.release + 1,
            tables={**self.tables, **changed_tables},
            marks={
                name: mark
                for name, mark in {**self.marks, **marks}.items()
                if mark is not None
            },
        )
        manifest = {
            "release": next_snapshot.release,
            "marks": next_snapshot.marks,
            "changed": list(changed_tables),
            "tables": {
                name: asdict(state) for name, state in next_snapshot.tables.items()
            },
        }
        try:
            files.create_json(
                self.spark, _release_path(self.root, next_snapshot.release), manifest
            )
        except FileExistsError as error:
            raise PublishConflict(
                f"Release {next_snapshot.release} of {self.root} exists already."
            ) from error
        return next_snapshot

    def load_log(self) -> DataFrame:
        """Return the inserted, updated and total row counts for each table changed by each release."""
        releases_df = self.spark.read.schema(_RELEASE_SCHEMA).json(
            f"{self.root}/releases"
        )
        state = col("tables")[col("table_name")]
        return (
            releases_df.filter(col("release") <= self.release)
            .withColumn("table_name", explode("changed"))
            .select(
                "release",
                "marks",
                "table_name",
                state["inserted_rows"].alias("inserted_rows"),
                state["updated_rows"].alias("updated_rows"),
                aggregate(
                    state["parts"],
                    lit(0).cast("long"),
                    lambda acc, part: acc + part["rows"],
                ).alias("total_rows"),
            )
        )

    def folders(self) -> set[str]:
        """Return the load output directories referenced by this release, relative to the root."""
        return {
            part.folder.split("/part=")[0]
            for state in self.tables.values()
            for part in state.parts
        }

    def superseded_folders(self, earlier_releases: int = 0) -> list[str]:
        """List the directories safe to delete when retaining this release and ``earlier_releases`` before it.

        These were written by older releases or failed loads. Directories of in-progress loads are excluded.
        """
        oldest = self.open(
            self.spark, self.root, max(self.release - earlier_releases, 0)
        )
        # A reload restores directories from an earlier release, so any retained release may reference old ones.
        retained = (
            self.open(self.spark, self.root, release)
            for release in range(oldest.release, self.release + 1)
        )
        referenced_folders = {
            folder for snapshot in retained for folder in snapshot.folders()
        }
        return [
            f"{self.root}/{table}/{folder}"
            for table in oldest.tables
            for folder in files.list_directory(self.spark, f"{self.root}/{table}")
            if int(folder.split("-")[0]) <= oldest.release
            and f"{table}/{folder}" not in referenced_folders
        ]

    def _read(self, schema: StructType, parts: Sequence[TablePart]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{part.folder}" for part in parts)
        )


def _release_path(root: str, release: int) -> str:
    return f"{root}/releases/{release:08d}.json"


def _find_latest_release(spark: SparkSession, root: str) -> int:
    """Find the latest release number by exponential search.

    Release numbers are contiguous, so this needs few existence checks even if a stream has published many.
    """

    def is_missing(release: int) -> bool:
        return not files.exists(spark, _release_path(root, release))

    upper_bound = next(2**exponent for exponent in count() if is_missing(2**exponent))
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _schema_with_change_column(table: Table) -> StructType:
    return schemas.schema(table.schema, **{CHANGE_TYPE_COLUMN: schemas.TEXT})


def _collect_table_parts(
    written_df: DataFrame, folder: str, partition: Column
) -> list[TablePart]:
    # count supports codegen and collect_set does not, so pre-aggregate to one row per partition first.
    counts_df = written_df.groupBy("part", partition.alias("partition")).count()
    stats = (
        counts_df.groupBy("part")
        .agg(F.sum("count"), sort_array(collect_set("partition")))
        .collect()
    )
    return [
        TablePart(f"{folder}/part={name}", rows, partitions=tuple(values))
        for name, rows, values in sorted(stats)
    ]


def _write_and_count(
    table: Table, rows: DataFrame, path: str, subfolder: Column | None
) -> dict[str, int]:
    """Write rows with their change type, enforce not-null constraints and return the write metrics.

    Metrics are observed in the write stage, where Spark does not double-count retried tasks.
    """
    rows = conform_to_schema(
        (
            rows
            if CHANGE_TYPE_COLUMN in rows.columns
            else rows.withColumn(CHANGE_TYPE_COLUMN, lit(None))
        ),
        _schema_with_change_column(table),
    )
    checks = not_null(table.not_null)
    metric_exprs = {
        "rows": F.count("*"),
        **{
            change: count_if(col(CHANGE_TYPE_COLUMN) == change)
            for change in (INSERTED, UPDATED)
        },
    }
    if table.surrogate_key:
        metric_exprs["last_key"] = F.max(table.surrogate_key)
    if table.versioned:
        metric_exprs["expired"] = count_if(~col("is_current"))
        rows = rows.withColumn(
            "part", when(col("is_current"), "current").otherwise("history")
        )
    elif table.partition:
        rows = rows.withColumn(
            "part", table.partition() if subfolder is None else subfolder
        )

    observation = Observation()
    observed_df = rows.observe(
        observation,
        *(expr.alias(name) for name, expr in {**checks, **metric_exprs}.items()),
    )
    enable_concurrent_writers(rows.sparkSession)
    observed_df.write.parquet(
        path, partitionBy="part" if "part" in rows.columns else None
    )
    metrics = observation.get
    raise_on_violations(table.name, {name: metrics[name] for name in checks})
    return {name: metrics[name] for name in metric_exprs}

"""Tests for date-partitioned tables, warehouse releases and scratch storage."""

from __future__ import annotations

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, substring

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wellhouse import schemas, scratch, star
from wellhouse.concurrency import run_concurrently
from wellhouse.operators.constraints import ConstraintViolation
from wellhouse.storage.warehouse import PublishConflict, Table

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
NAMES_SCHEMA = schemas.schema(key=schemas.LONG, name=schemas.TEXT)
FIRST = Table(
    "first",
    NAMES_SCHEMA,
    surrogate_key="key",
    natural_key=("name",),
    not_null=("name",),
)
SECOND = Table("second", NAMES_SCHEMA, surrogate_key="key")


def prepare_table(warehouse, table, *rows):
    return {
        table: warehouse.prepare(table, create_df(warehouse.spark, NAMES_SCHEMA, rows))
    }


@pytest.mark.parametrize("dates", [[DAY_2], [DAY_2, DAY_3]])
def test_rerun_overwrites_only_requested_partitions_even_with_no_rows(
    spark, lake, dates
):
    table = lake.dated("things", schemas.schema(name=schemas.TEXT))
    table.replace(
        create_df(
            spark, table.dated_schema, [("old", day) for day in (DAY_1, DAY_2, DAY_3)]
        )
    )
    table.replace(
        create_df(
            spark, table.dated_schema, [("not asked for", DAY_1), ("new", DAY_2)]
        ),
        dates,
    )
    unchanged_rows = [("old", day) for day in (DAY_1, DAY_3) if day not in dates]
    assert collect_sorted_rows(table.read()) == [("new", DAY_2), *unchanged_rows]
    assert table.dates() == [DAY_1, DAY_2, DAY_3]


def test_failed_rerun_preserves_existing_partition(spark, lake):
    table = lake.dated("things", schemas.schema(name=schemas.TEXT))
    table.replace(create_df(spark, table.dated_schema, [("old", DAY_1)]))
    failing_df = spark.range(1).select(
        raise_error("source lost").alias("name"), lit(DAY_1).alias("run_date")
    )
    with pytest.raises(Exception, match="source lost"):
        table.replace(failing_df, [DAY_1])
    assert collect_sorted_rows(table.read()) == [("old", DAY_1)]


@pytest.mark.parametrize("own_choice", [None, "0"])
def test_partitioned_write_avoids_sort_unless_session_overrides_max_writers(
    spark, lake, own_choice
):
    table = lake.dated("things", schemas.schema(name=schemas.TEXT))
    rows = [(name, DAY_1 + timedelta(days)) for name in "ab" for days in range(25)]
    with settings(spark, {MAX_WRITERS_KEY: "0"}):
        if own_choice is None:
            spark.conf.unset(MAX_WRITERS_KEY)
        table.replace(create_df(spark, table.dated_schema, rows).coalesce(1))
        max_writers = int(spark.conf.get(MAX_WRITERS_KEY))
    assert (
        max_writers == 0 if own_choice else max_writers > star.COLD_PRICE_FOLDER_COUNT
    )
    assert sorted(collect_sorted_rows(table.read())) == rows


def test_partitioned_scratch_write_avoids_sort_as_first_write_in_session(spark):
    rows = [(key, name) for key in range(3) for name in "ab"]
    with settings(spark, {MAX_WRITERS_KEY: "0"}):
        spark.conf.unset(MAX_WRITERS_KEY)
        materialized_df = scratch.materialize(
            create_df(spark, NAMES_SCHEMA, rows).coalesce(1),
            "names",
            partition_by="name",
        )
        assert int(spark.conf.get(MAX_WRITERS_KEY)) > 1
    assert collect_sorted_rows(materialized_df) == rows


def test_warehouse_resolves_latest_release(lake):
    for release in range(1, 20):
        lake.warehouse().publish({})
        assert lake.warehouse().release == release


def test_publish_is_atomic_and_old_releases_stay_readable(lake):
    warehouse = lake.warehouse()
    warehouse = warehouse.publish(
        prepare_table(warehouse, FIRST, (1, "old")), stage="one"
    )
    states = prepare_table(warehouse, FIRST, (1, "new")) | prepare_table(
        warehouse, SECOND, (1, "new")
    )
    assert lake.warehouse() == warehouse

    warehouse.publish(states)
    assert [
        collect_sorted_rows(lake.warehouse().read(table)) for table in (FIRST, SECOND)
    ] == [[(1, "new")]] * 2
    assert [
        collect_sorted_rows(lake.warehouse(1).read(table)) for table in (FIRST, SECOND)
    ] == [[(1, "old")], []]
    assert lake.warehouse().marks == {"stage": "one"}


@pytest.mark.parametrize(
    ("rows", "constraint"),
    [
        ([(1, None)], "not null name"),
        ([(1, "a"), (2, "a")], "unique (name)"),
        ([(1, "a"), (1, "b")], "unique (key)"),
    ],
)
def test_prepare_rejects_rows_that_violate_constraints(lake, rows, constraint):
    with pytest.raises(ConstraintViolation) as exc_info:
        prepare_table(lake.warehouse(), FIRST, *rows)
    assert exc_info.value.violations == {constraint: 1}


def test_prepare_collects_partition_values_from_preaggregated_counts(
    spark, lake, monkeypatch
):
    table = Table("lettered", NAMES_SCHEMA, partition=lambda: substring("name", 1, 1))
    input_df = create_df(
        spark, NAMES_SCHEMA, [(0, "a1"), (2, "a2"), (4, "b1"), (1, "c1")]
    )
    plans = []
    original_collect = type(input_df).collect
    monkeypatch.setattr(
        type(input_df),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    state = lake.warehouse().prepare(table, input_df, subfolder=col("key") % 2)
    assert [(part.rows, part.partitions) for part in state.parts] == [
        (3, ("a", "b")),
        (1, ("c",)),
    ]
    [plan] = plans
    assert "HashAggregate" in plan.rsplit("ObjectHashAggregate", 1)[1]


def test_publish_from_stale_release_raises_conflict(lake):
    warehouse = lake.warehouse()
    warehouse.publish(prepare_table(warehouse, FIRST, (1, "winner")))
    with pytest.raises(PublishConflict):
        warehouse.publish(prepare_table(warehouse, FIRST, (1, "loser")))
    assert collect_sorted_rows(lake.warehouse().read(FIRST)) == [(1, "winner")]


def test_surrogate_key_of_deleted_row_is_not_reused(lake):
    warehouse = lake.warehouse()
    for row in [(70, "removed"), (3, "kept"), (None, "new")]:
        warehouse = warehouse.publish(prepare_table(warehouse, FIRST, row))
    assert warehouse.read(FIRST).first().key > 70


def test_superseded_folders_exclude_current_and_staged_data(lake):
    first = lake.warehouse().publish(prepare_table(lake.warehouse(), FIRST, (1, "a")))
    second = first.publish(prepare_table(first, FIRST, (1, "b")))
    prepare_table(second, FIRST, (1, "under way"))
    assert first.superseded_folders() == []
    assert second.superseded_folders() == [
        f"{first.root}/{first.state(FIRST).parts[0].folder}"
    ]


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        df = scratch.materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert all(file.startswith(tmp_path.as_uri()) for file in df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "numbers"
        )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]

"""Tests that each stream matches its SQL equivalent regardless of batching, input order and restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from tests.support import (
    DAY_1,
    create_df,
    get_physical_plan,
    make_raw_well,
    collect_sorted_rows,
    settings,
    write_parquet_file,
)
from wellhouse import schemas
from wellhouse.storage.warehouse import Table
from wellhouse.streaming import feeds, queries, sinks, wells
from wellhouse.streaming.feeds import Feed, Pace

STREAMED_TABLES = {
    "stream_silver_quarantine": "well_extracts",
    "stream_gold_merge": "well_extracts",
    "stream_quality_windows": "well_extracts",
    "stream_well_latest_state": "well_extracts",
    "stream_transfer_alerts": "well_extracts",
    "stream_price_upsert": "price_pages",
}


def split_into_two_batches(query_name, rows):
    """Split rows in run date order for the gold merge; otherwise randomly, so some duplicates span batches."""
    if query_name == "stream_gold_merge":
        first_date = min(row["run_date"] for row in rows)
        return [
            [row for row in rows if (row["run_date"] == first_date) is is_first]
            for is_first in (True, False)
        ]
    shuffled = random.Random(1).sample(rows, len(rows))
    return shuffled[::2], shuffled[1::2]


def start_query_failing_before_commit(lake, name, stream, sink, *options):
    """Start a query that fails after the sink writes a micro-batch but before Spark commits it."""

    def write_and_crash(batch_df, batch_id):
        sink(batch_df, batch_id)
        raise ConnectionError("lost after writing")

    return feeds.start_query(lake, name, stream, write_and_crash, *options)


def test_small_batches_are_compacted_and_old_files_are_processed(lake):
    source = Feed.of_folders(lake.bronze_wells)
    bronze_dir = Path(lake.bronze_wells.path)

    def write_bronze_file(row):
        path = bronze_dir / f"run_date={row['run_date']}" / f"{row['row_id']}.parquet"
        write_parquet_file(path, schemas.BRONZE_WELLS, [row])
        return path

    for row_id in (2, 3, 1):
        write_bronze_file(make_raw_well(row_id))
    wells.start_latest_states(
        lake, source, Pace(max_files_per_batch=1)
    ).awaitTermination()
    assert len(wells.LATEST_STATES.read(lake).inputFiles()) == 1

    os.utime(write_bronze_file(make_raw_well(4, "W2")), (0, 0))
    wells.start_latest_states(lake, source).awaitTermination()
    assert collect_sorted_rows(wells.LATEST_STATES.read(lake), "well_id", "row_id") == [
        ("W1", 3),
        ("W2", 4),
    ]


def test_small_upserts_do_not_rewrite_large_base_part(spark, lake):
    sink = sinks.MergeOnReadTable(
        Table("numbers", schemas.schema(id=schemas.LONG)), lambda df: df.distinct()
    )
    sink.upsert(lake, spark.range(1000))
    [base_part] = sink.store(lake).state(sink.table).parts
    for row_id in range(980, 1020):
        sink.upsert(lake, spark.range(row_id, row_id + 1, 1, 1))
        parts = sink.store(lake).state(sink.table).parts
        assert parts[0] == base_part and len(parts) <= 8
    assert collect_sorted_rows(sink.read(lake)) == [(row_id,) for row_id in range(1020)]


def test_validation_reads_each_batch_once(spark, lake):
    rows = [make_raw_well(1), make_raw_well(2, ""), make_raw_well(3)]
    lake.bronze_wells.replace(create_df(spark, schemas.WELL_EXTRACTS, rows))
    query = wells.start_validation(lake, Feed.of_folders(lake.bronze_wells))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)


def test_append_new_records_pushes_down_batch_key_range(spark, lake, monkeypatch):
    table = lake.dated("numbers", schemas.schema(row_id=schemas.LONG))
    plans = []

    def append_batch(batch_id, *row_ids):
        batch_df = create_df(
            spark, table.dated_schema, [(row_id, DAY_1) for row_id in row_ids]
        )
        sinks.append_new_records(
            table,
            batch_df,
            ["row_id"],
            sinks.get_key_ranges(batch_df, "row_id"),
            batch_id,
        )

    append_batch(0, 1, 7)
    append_batch(1, 7, 9)
    assert collect_sorted_rows(table.read(), "row_id") == [(1,), (7,), (9,)]
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, _path: plans.append(get_physical_plan(writer._df)),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        append_batch(2, 20, 30)
    assert "GreaterThanOrEqual(row_id,20), LessThanOrEqual(row_id,30)" in plans[0]

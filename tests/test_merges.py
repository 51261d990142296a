"""Tests for gold table merges and rollbacks."""

from __future__ import annotations

import re
from datetime import date, datetime, time
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    DISTANT_PAST_DATE,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    make_dimension_row,
)
from wellhouse import concurrency, schemas
from wellhouse.batch import Batch
from wellhouse.operators.constraints import ConstraintViolation
from wellhouse.operators.periods import OPEN_END
from wellhouse.options import CASE_INSENSITIVE, CLASSIC, STRICT, LoadOptions
from wellhouse.plans import gold, maintenance, takeover
from wellhouse.quality.dimensions import version_churn
from wellhouse.star import (
    DIM_LICENCE_STATUS,
    DIM_OPERATOR,
    DIM_WELL,
    DIM_WELL_TYPE,
    FACT_OIL_PRICE,
)
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import TableState

THEN = datetime.combine(DISTANT_PAST_DATE, time())
NOW = datetime(2025, 4, 1, 23, 59)


def store(lake, table, rows):
    keyed_rows = [
        make_dimension_row(**{table.surrogate_key: key, **row})
        for key, row in enumerate(rows, 1)
    ]
    gold.import_tables(lake, {table: create_df(lake.spark, table.schema, keyed_rows)})


def merge(lake, table, staged, day=DAY_1, options=CLASSIC):
    schema = (
        schemas.STAGING_PRICES if table is FACT_OIL_PRICE else schemas.STAGING_WELLS
    )
    staged_df = create_df(
        lake.spark,
        schema,
        [{"row_id": row_id, **row} for row_id, row in enumerate(staged)],
    )
    return gold.merge_run(
        lake.warehouse(), {table: staged_df}, Batch(day, NOW), options
    ).read(table)


def get_merge_counts(lake, table):
    state = lake.warehouse().state(table)
    return state.inserted_rows, state.updated_rows


def links(*pairs):
    return [
        {"operator_code": operator, "licensee_code": licensee}
        for operator, licensee in pairs
    ]


def make_well(well_id, operator, **values):
    return {"well_id": well_id, "operator_code": operator, **values}


def record(period, value):
    return {
        "series_code": "S",
        "period": str(period),
        "value": value,
        "series_description": "staged",
    }


@pytest.mark.parametrize("options", [CLASSIC, STRICT], ids=["classic", "strict"])
def test_licensee_change_expires_old_version_and_inserts_new_version(lake, options):
    store(lake, DIM_OPERATOR, links(("SOLD", "OLD"), ("SAME", "L"), ("UNSTAGED", "L")))
    merged_df = merge(
        lake,
        DIM_OPERATOR,
        links(("SOLD", "NEW"), ("SAME", "L"), (" ", "L"), (None, "L")),
        options=options,
    )
    assert collect_sorted_rows(merged_df.drop("operator_sk")) == [
        ("SAME", "L", DISTANT_PAST_DATE, OPEN_END, True, THEN, THEN),
        ("SOLD", "NEW", DAY_1, OPEN_END, True, NOW, NOW),
        ("SOLD", "OLD", DISTANT_PAST_DATE, DAY_1, False, THEN, NOW),
        ("UNSTAGED", "L", DISTANT_PAST_DATE, OPEN_END, True, THEN, THEN),
    ]
    assert [
        code
        for _, code in collect_sorted_rows(merged_df, "operator_sk", "licensee_code")
    ] == ["OLD", "L", "L", "NEW"]


@pytest.mark.parametrize(
    ("table", "staged", "classic_changes"),
    [
        (DIM_OPERATOR, links(("A", "L1"), ("A", "L2")), (2, 2)),
        (DIM_OPERATOR, links(("A", None)), (1, 0)),
        (DIM_WELL, [make_well("W", "A"), make_well("W", "B")], (2, 2)),
    ],
    ids=["several licensees", "null licensee", "conflicting rows"],
)
@pytest.mark.parametrize("options", [CLASSIC, STRICT], ids=["classic", "strict"])
def test_only_classic_merge_creates_versions_for_unchanged_input(
    lake, table, staged, classic_changes, options
):
    for day in (DAY_1, DAY_2):
        merge(lake, table, staged, day, options)
    assert get_merge_counts(lake, table) == (
        classic_changes if options is CLASSIC else (0, 0)
    )


def test_change_detection_ignores_untracked_columns_and_null_vs_empty(lake):
    store(lake, DIM_WELL, [make_well("W", None, well_name="stored", mode_desc="")])
    merged_df = merge(
        lake, DIM_WELL, [make_well("W", "", well_name="renamed", mode_desc=None)]
    )
    assert collect_sorted_rows(merged_df, "well_sk", "well_name", "is_current") == [
        (1, "stored", True)
    ]


def test_strict_merge_keeps_latest_duplicate_version_current(lake):
    store(
        lake, DIM_WELL, [make_well("W", "A"), make_well("W", "A"), make_well("W", "B")]
    )
    merged_df = merge(
        lake, DIM_WELL, [make_well("W", "B"), make_well("W", "A")], options=STRICT
    )
    assert collect_sorted_rows(merged_df, "well_sk", "is_current") == [
        (1, False),
        (2, True),
        (3, False),
    ]


@pytest.mark.parametrize("strict_history", [False, True])
@pytest.mark.parametrize(
    "table",
    [DIM_OPERATOR, DIM_WELL, DIM_LICENCE_STATUS, DIM_WELL_TYPE],
    ids=lambda t: t.name,
)
def test_case_insensitive_merge_preserves_stored_casing(lake, table, strict_history):
    def make_row(text):
        return make_well(
            text, text, licensee_code=text, licence_status=text, mode_desc=text
        )

    store(lake, table, [make_row("Abc")])
    stored_rows = collect_sorted_rows(lake.warehouse().read(table))
    options = LoadOptions(ignore_case=True, strict_history=strict_history)
    merged_df = merge(
        lake,
        table,
        [make_row("ABC "), make_row("abc"), make_row(" abc")],
        options=options,
    )
    assert collect_sorted_rows(merged_df)[:1] == stored_rows
    assert get_merge_counts(lake, table) == (1, 0)


def test_upsert_updates_only_price_for_existing_date(lake):
    base_row = {
        "series_code": "S",
        "oil_price_usd": Decimal(1),
        "series_description": "stored",
    }
    store(
        lake,
        FACT_OIL_PRICE,
        [{**base_row, "price_date": day} for day in (DAY_1, DAY_2)],
    )
    merged_df = merge(
        lake,
        FACT_OIL_PRICE,
        [record(DAY_1, "n/a"), record(DAY_2, "-2"), record(DAY_3, "0")],
        DAY_3,
    )
    assert collect_sorted_rows(merged_df.drop("oil_price_sk", "series_code")) == [
        (DAY_1, Decimal(1), "stored", THEN, THEN, None),
        (DAY_2, Decimal(-2), "stored", THEN, NOW, DAY_3),
        (DAY_3, Decimal(0), "staged", NOW, NOW, DAY_3),
    ]


def test_price_audit_and_merge_scale_partitions_with_row_count(
    spark, lake, monkeypatch
):
    plans = []
    num_partitions = 3 * spark.sparkContext.defaultParallelism

    def spy_on(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def capture_plan_and_call(self, *args, **options):
            plans.append(get_physical_plan(get_df(self)))
            return original_method(self, *args, **options)

        monkeypatch.setattr(cls, method_name, capture_plan_and_call)

    spy_on(type(spark.range(0)), "first", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    for limit_name in ("MIN_TASK_ROWS", "MAX_TASK_ROWS"):
        monkeypatch.setattr(concurrency, limit_name, 10, raising=False)
    base_row = {"price_date": DAY_1, "oil_price_usd": Decimal(1)}
    store(
        lake,
        FACT_OIL_PRICE,
        [
            {**base_row, "series_code": "S" * length}
            for length in range(1, 10 * num_partitions)
        ],
    )
    assert (
        merge(lake, FACT_OIL_PRICE, [record(DAY_1, "2")]).count()
        == 10 * num_partitions - 1
    )

    shuffle_pattern = rf"Exchange hashpartitioning\([^)]*, {num_partitions}\)"
    audit_plans = [plan for plan in plans if "count(distinct" in plan]
    assert all("Aggregate" not in plan.rsplit("Exchange", 1)[1] for plan in audit_plans)
    assert [len(re.findall(shuffle_pattern, plan)) for plan in audit_plans] == [1, 1, 0]
    [upsert_plan] = [plan for plan in plans if "FullOuter" in plan]
    assert (
        len(re.findall(shuffle_pattern, upsert_plan)) == 2 and "Sort" not in upsert_plan
    )


def test_restating_one_series_does_not_rewrite_prior_years_of_other_series(lake):
    days = [date(year, 6, 1) for year in (2020, 2021, 2025)]
    key_cols = FACT_OIL_PRICE.natural_key
    stored_rows = [
        {"series_code": code, "price_date": day, "oil_price_usd": Decimal(1)}
        for code in "STU"
        for day in days
    ]
    store(lake, FACT_OIL_PRICE, stored_rows)

    def merge_and_get_untouched_keys(staged_keys, run_date):
        parts_before = lake.warehouse().state(FACT_OIL_PRICE).parts
        records = [
            {**record(day, "1"), "series_code": code} for code, day in staged_keys
        ]
        merged_df = merge(lake, FACT_OIL_PRICE, records, run_date)
        updated_df = merged_df.filter(merged_df.last_run_date == run_date)
        assert merged_df.count() == len(stored_rows) and collect_sorted_rows(
            updated_df, *key_cols, "updated_at"
        ) == [(*k, NOW) for k in staged_keys]
        untouched_state = TableState(
            tuple(set(parts_before) & set(lake.warehouse().state(FACT_OIL_PRICE).parts))
        )
        return collect_sorted_rows(
            lake.warehouse().read_current(FACT_OIL_PRICE, untouched_state), *key_cols
        )

    staged_keys = [*(("S", day) for day in days), ("T", days[2])]
    prior_year_keys = list(product("TU", days[:2]))
    assert merge_and_get_untouched_keys(staged_keys, DAY_1) == prior_year_keys
    assert merge_and_get_untouched_keys(staged_keys, DAY_2) == [
        *prior_year_keys,
        ("U", days[2]),
    ]
    assert (
        len(merge_and_get_untouched_keys([("U", days[0])], DAY_3))
        == len(stored_rows) - 2
    )


def test_case_insensitive_merge_inserts_lowest_sorting_variant_and_folds_only_ascii(
    lake,
):
    staged = links(("op1", "a"), ("OP1 ", "A"), ("OP1", "a "), ("É", "L"), ("é", "L"))
    merged_df = merge(lake, DIM_OPERATOR, staged, options=CASE_INSENSITIVE)
    assert collect_sorted_rows(merged_df, *schemas.OPERATOR_ATTRIBUTES.names) == [
        ("OP1", "a "),
        ("É", "L"),
        ("é", "L"),
    ]


def test_duplicate_current_rows_block_publish_in_strict_merge(lake, monkeypatch):
    original_merge = gold._MERGES[DIM_WELL]
    monkeypatch.setitem(
        gold._MERGES, DIM_WELL, lambda *args: original_merge(*args[:-1], CLASSIC)
    )
    with pytest.raises(ConstraintViolation, match="one current row"):
        merge(
            lake, DIM_WELL, [make_well("W", "A"), make_well("W", "B")], options=STRICT
        )
    assert lake.warehouse().release == 0


def test_version_churn_counts_redundant_versions_avoided_by_strict_merge(
    spark, tmp_path
):
    staged = links(
        ("ONE", "L"),
        ("TWO", "L1"),
        ("TWO", "L2"),
        ("NULL", None),
        ("BOTH", None),
        ("BOTH", ""),
    )
    merged_dfs = {}
    for options in (CLASSIC, STRICT):
        lake = Lake(spark, f"{tmp_path}/{options.strict_history}")
        for day in (DAY_1, DAY_2, DAY_3):
            merged_dfs[options] = merge(lake, DIM_OPERATOR, staged, day, options)
    churn_df = version_churn(
        create_df(spark, schemas.DIM_WELL, []), merged_dfs[CLASSIC]
    )
    assert collect_sorted_rows(churn_df, "load_date", "needless_versions") == [
        (DAY_1, 0),
        (DAY_2, 4),
        (DAY_3, 4),
    ]
    assert merged_dfs[CLASSIC].count() - merged_dfs[STRICT].count() == 8


def test_duplicate_staged_price_keys_block_publish(lake):
    with pytest.raises(ConstraintViolation, match="series_code, price_date"):
        merge(lake, FACT_OIL_PRICE, [record(DAY_1, "1"), record(DAY_1, "2")])
    assert lake.warehouse().release == 0


def test_import_keeps_latest_price_and_quarantines_duplicates(spark, lake):
    natural_key = {"series_code": "S", "price_date": DAY_1}
    store(
        lake,
        FACT_OIL_PRICE,
        [{**natural_key, "oil_price_usd": Decimal(price)} for price in (7, 5)],
    )
    assert collect_sorted_rows(
        lake.warehouse().read(FACT_OIL_PRICE), "oil_price_sk"
    ) == [(2,)]
    assert collect_sorted_rows(
        spark.read.parquet(lake.path("quarantine/fact_oil_price_repeats")),
        "oil_price_sk",
    ) == [(1,)]


def test_history_is_append_only_until_compaction(lake):
    store(lake, DIM_WELL, [make_well("W", "A", is_current=False), make_well("W", "B")])
    stored_history = lake.warehouse().state(DIM_WELL).history
    versions = collect_sorted_rows(merge(lake, DIM_WELL, [make_well("W", "C")]))
    assert lake.warehouse().state(DIM_WELL).history[:-1] == stored_history

    compacted = maintenance.compact_history_files(lake, DIM_WELL)
    assert len(compacted.state(DIM_WELL).history) == 1
    assert collect_sorted_rows(compacted.read(DIM_WELL)) == versions


def test_rollback_restores_table_as_of_load_date(lake):
    expected = collect_sorted_rows(
        merge(lake, DIM_WELL, [make_well("W1", "A"), make_well("W2", "A")], DAY_1).drop(
            "updated_at"
        )
    )
    merge(lake, DIM_WELL, [make_well("W1", "BAD"), make_well("W3", "BAD")], DAY_2)
    restored = maintenance.roll_back(lake, DIM_WELL, DAY_1)
    removed_df = maintenance.removed_versions_folder(
        lake, DIM_WELL, restored.release
    ).read()
    assert (
        collect_sorted_rows(restored.read_current(DIM_WELL).drop("updated_at"))
        == expected
    )
    assert restored.read_history(DIM_WELL).isEmpty()
    assert collect_sorted_rows(removed_df, "well_id", "operator_code") == [
        ("W1", "BAD"),
        ("W3", "BAD"),
    ]


def test_rename_licensee_updates_one_link_and_saves_prior_version(spark, lake):
    pairs = links(("A", "L"), ("B", "L"))
    store(lake, DIM_OPERATOR, pairs)
    lake.staging_wells.replace(create_df(spark, schemas.STAGING_WELLS, pairs))
    warehouse = takeover.rename_licensee(
        lake, takeover.Link("A", "L"), "BUYER", Batch(DAY_1)
    )
    code_cols = schemas.OPERATOR_ATTRIBUTES.names
    assert collect_sorted_rows(warehouse.read_current(DIM_OPERATOR), *code_cols) == [
        ("A", "BUYER"),
        ("B", "L"),
    ]
    assert collect_sorted_rows(
        takeover.prior_versions_folder(lake, warehouse.release).read(),
        *code_cols,
        "is_current",
    ) == [("A", "L", True)]

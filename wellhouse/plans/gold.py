"""Create the star schema and merge staged rows into it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, isnull, lit, year

from wellhouse import schemas, star
from wellhouse.batch import Batch
from wellhouse.cleansing.prices import filter_valid_prices
from wellhouse.concurrency import map_concurrently, run_concurrently
from wellhouse.functions.text import normalize_case, fold_code, has_text
from wellhouse.operators import merge
from wellhouse.operators.calendar import get_latest_date, filter_run_dates
from wellhouse.operators.constraints import (
    ConstraintViolation,
    raise_on_violations,
    unique,
)
from wellhouse.operators.ranking import latest_per_key
from wellhouse.operators.totals import union_all
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.scratch import materialize
from wellhouse.storage import files
from wellhouse.storage.folders import FullRefreshTable
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Table, TableState, Warehouse

# Release marker for the watermark: the latest run date merged into any table. Each table also has its own.
MERGED_THROUGH = "merged_through"
# Release marker set when the latest load was case-insensitive, so reports can compare values the same way.
IGNORES_CASE = "ignores_case"
# Staged well columns that are stored in at least one gold table.
MERGED_WELL_COLUMNS = tuple(
    dict.fromkeys(
        schemas.WELL_ATTRIBUTES.names
        + schemas.SNAPSHOT_ATTRIBUTES.names
        + schemas.WELL_TYPE.names
    )
)


def create_tables(lake: Lake) -> Warehouse:
    """Create both staging tables and the six gold tables as empty tables, replacing any that exist."""
    run_concurrently(lake.spark, lake.staging_wells.clear, lake.staging_prices.clear)
    return lake.warehouse().publish(
        dict.fromkeys(star.GOLD_TABLES, TableState()),
        **_cleared_markers(star.GOLD_TABLES),
    )


def import_tables(
    lake: Lake,
    source_dfs: Mapping[Table, DataFrame],
    as_of: date | None = None,
    options: LoadOptions = CLASSIC,
) -> Warehouse:
    """Publish copies of external tables, preserving their keys, as the baseline for later loads.

    ``as_of`` is the last run date they include, if known, and ``options`` describes how that run was loaded.
    """
    warehouse = lake.warehouse()
    prepared = map_concurrently(
        lake.spark,
        lambda table: _import_table(lake, warehouse, table, source_dfs[table]),
        source_dfs,
    )
    states = dict(zip(source_dfs, prepared))
    return (
        publish_run(warehouse, states, as_of, options)
        if as_of
        else warehouse.publish(states, **_cleared_markers(source_dfs))
    )


def merged_through(warehouse: Warehouse, table: Table | None = None) -> date:
    """Return the latest run date merged into ``table`` (any table by default), or ``date.min`` if there is none."""
    return date.fromisoformat(
        warehouse.marks.get(_watermark_key(table), date.min.isoformat())
    )


def ignores_case(warehouse: Warehouse) -> bool:
    """Return whether the release was loaded ignoring case and trailing spaces."""
    return IGNORES_CASE in warehouse.marks


def find_release_as_of(warehouse: Warehouse, run_date: date) -> Warehouse:
    """Return the latest release, up to and including this one, that contains no run after ``run_date``."""
    while merged_through(warehouse) > run_date:
        warehouse = Warehouse.open(
            warehouse.spark, warehouse.root, warehouse.release - 1
        )
    return warehouse


def find_releases_by_run(
    warehouse: Warehouse, run_dates: Iterable[date]
) -> dict[date, Warehouse]:
    """Apply ``find_release_as_of`` to each run date in a single backward scan of the releases."""
    releases = {}
    for run_date in sorted(run_dates, reverse=True):
        warehouse = releases[run_date] = find_release_as_of(warehouse, run_date)
    return releases


def roll_back_to_run(warehouse: Warehouse, run_date: date, **marks: str) -> Warehouse:
    """Republish the gold tables as of ``run_date``, without copying data or reusing surrogate keys."""
    target = find_release_as_of(warehouse, run_date)
    for folder in target.folders():
        if not files.exists(warehouse.spark, f"{warehouse.root}/{folder}"):
            raise FileNotFoundError(
                f"Release {target.release} cannot be restored: {folder} has been deleted."
            )
    states = {
        table: TableState(
            target.state(table).parts,
            max(release.state(table).last_key for release in (target, warehouse)),
        )
        for table in star.GOLD_TABLES
    }
    restored_markers = {
        name: target.marks.get(name) for name in _cleared_markers(star.GOLD_TABLES)
    }
    return warehouse.publish(states, **restored_markers, **marks)


def map_staged_to_gold(wells: DataFrame, prices: DataFrame) -> dict[Table, DataFrame]:
    """Map each of the six gold tables to its staged source DataFrame."""
    return {
        table: prices if table is star.FACT_OIL_PRICE else wells
        for table in star.GOLD_TABLES
    }


def operator_links(wells: DataFrame) -> DataFrame:
    """Select each run's distinct operator dimension attributes from the cleaned wells."""
    return wells.select("run_date", *schemas.OPERATOR_ATTRIBUTES.names).distinct()


def well_attributes(wells: DataFrame) -> DataFrame:
    """Select the columns needed to merge multiple runs of cleaned wells into the two SCD2 dimensions."""
    return wells.select("run_date", "row_id", *schemas.WELL_ATTRIBUTES.names)


def stage_by_run(df: DataFrame) -> DataFrame:
    """Stage multiple runs in one source scan, partitioned by run date so each merge reads only its partition."""
    return materialize(df, "staged-runs", partition_by="run_date")


def prepare_merge(
    warehouse: Warehouse,
    table: Table,
    staged_df: DataFrame,
    batch: Batch,
    options: LoadOptions = CLASSIC,
) -> TableState:
    """Merge staged rows into one table, then write and validate the result without publishing it."""
    prior_state = TableState() if table.keys_restart else warehouse.state(table)
    affected_parts, subfolder, merge_fn = prior_state.current, None, _MERGES[table]
    if table is star.FACT_OIL_PRICE:
        # Safe to collect: the number of partitions is bounded by the bucket count and the date range.
        staged_counts = dict(
            filter_valid_prices(staged_df).groupBy(table.partition()).count().collect()
        )
        staged_partitions = set(staged_counts)
        affected_parts = tuple(
            part
            for part in affected_parts
            if not part.partitions or staged_partitions.intersection(part.partitions)
        )
        subfolder = star.price_subfolder(star.in_price_partitions(staged_partitions))
        merge_fn = partial(
            merge_fn, size=TableState(affected_parts).rows + sum(staged_counts.values())
        )
    merged_df = merge_fn(
        warehouse.read_current(table, TableState(affected_parts)),
        staged_df,
        batch,
        options,
    )
    unchanged_parts = [part for part in prior_state.parts if part not in affected_parts]
    state = warehouse.prepare(
        table, merged_df, unchanged_parts, merged=True, subfolder=subfolder
    )
    raise_on_violations(
        table.name,
        {
            "stored rows stay, once each": abs(
                state.rows - state.inserted_rows - prior_state.rows
            )
        },
    )
    if table is star.DIM_WELL and options.strict_history:
        _check_one_current_row(warehouse.read_current(table, state), staged_df, options)
    return state


def publish_run(
    warehouse: Warehouse,
    states: Mapping[Table, TableState],
    run_date: date,
    options: LoadOptions = CLASSIC,
) -> Warehouse:
    """Publish a run's tables together with their updated watermarks."""
    marks = {
        _watermark_key(table): max(
            run_date, merged_through(warehouse, table)
        ).isoformat()
        for table in (None, *states)
    }
    return warehouse.publish(
        states, **marks, **{IGNORES_CASE: "true" if options.ignore_case else None}
    )


def merge_run(
    warehouse: Warehouse,
    staged_dfs: Mapping[Table, DataFrame],
    batch: Batch,
    options: LoadOptions = CLASSIC,
) -> Warehouse:
    """Merge one run into the given tables concurrently and publish them atomically."""
    states = map_concurrently(
        warehouse.spark,
        lambda table: prepare_merge(
            warehouse, table, staged_dfs[table], batch, options
        ),
        staged_dfs,
    )
    return publish_run(
        warehouse, dict(zip(staged_dfs, states)), batch.run_date, options
    )


def merge_runs(
    warehouse: Warehouse,
    staged_dfs: Mapping[Table, DataFrame],
    run_dates: Sequence[date],
    options: LoadOptions = CLASSIC,
) -> Warehouse:
    """Merge runs in date order, publishing after each. The staged DataFrames must have a ``run_date`` column."""
    for run_date in sorted(run_dates):
        run_dfs = {
            table: filter_run_dates(df, [run_date]) for table, df in staged_dfs.items()
        }
        warehouse = merge_run(warehouse, run_dfs, Batch(run_date), options)
    return warehouse


def _watermark_key(table: Table | None) -> str:
    return f"{MERGED_THROUGH}.{table.name}" if table else MERGED_THROUGH


def _cleared_markers(tables: Iterable[Table]) -> dict[str, None]:
    return dict.fromkeys([IGNORES_CASE, *map(_watermark_key, (None, *tables))])


def _prepare_comparison(
    current: DataFrame,
    staged_df: DataFrame,
    columns: Sequence[str],
    options: LoadOptions,
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Return both DataFrames and the columns to compare, adding case-folded copies when ignoring case."""
    if not options.ignore_case:
        return current, staged_df, columns
    folded_columns = {f"folded_{name}": fold_code(name) for name in columns}
    return (
        current.withColumns(folded_columns),
        staged_df.withColumns(folded_columns),
        list(folded_columns),
    )


def _merge_operators(
    current: DataFrame, wells: DataFrame, batch: Batch, options: LoadOptions
) -> DataFrame:
    code_columns = schemas.OPERATOR_ATTRIBUTES.names
    links_df = wells.filter(has_text("operator_code")).select(*code_columns).distinct()
    if options.ignore_case:
        links_df = merge.deduplicate_spellings(links_df, code_columns)
    if "well_id" in wells.columns:
        # Materialize the links: the merge reads them twice, and they are much smaller than the source wells.
        links_df = materialize(links_df, "operator-links")
    current, links_df, (operator_column, licensee_column) = _prepare_comparison(
        current, links_df, code_columns, options
    )
    if options.strict_history:
        return merge.merge_scd2_memberships(
            current, links_df, batch, key=operator_column, member=licensee_column
        )
    return merge.merge_scd2_on_change(
        current,
        links_df,
        batch,
        key=operator_column,
        tracked=[licensee_column],
        null_never_matches=True,
    )


def _merge_wells(
    current: DataFrame, wells: DataFrame, batch: Batch, options: LoadOptions
) -> DataFrame:
    wells = wells.select(
        *(["row_id"] if options.strict_history else []), *schemas.WELL_ATTRIBUTES.names
    )
    current, wells, (key, *tracked_columns) = _prepare_comparison(
        current, wells, ["well_id", *schemas.TRACKED_WELL_COLUMNS], options
    )
    if options.strict_history:
        return merge.merge_scd2_latest(
            current,
            wells,
            batch,
            key=key,
            tracked=tracked_columns,
            surrogate_key="well_sk",
            order="row_id",
        )
    return merge.merge_scd2_on_change(
        current, wells, batch, key=key, tracked=tracked_columns
    )


def _merge_licence_statuses(
    current: DataFrame, wells: DataFrame, batch: Batch, options: LoadOptions
) -> DataFrame:
    statuses_df = wells.dropna(subset=["licence_status"])
    return merge.insert_missing(
        current,
        statuses_df,
        batch,
        on=["licence_status"],
        ignore_case=options.ignore_case,
    )


def _merge_well_types(
    current: DataFrame, wells: DataFrame, batch: Batch, options: LoadOptions
) -> DataFrame:
    return merge.insert_missing(
        current,
        wells,
        batch,
        on=schemas.WELL_TYPE.names,
        null_is_empty=True,
        ignore_case=options.ignore_case,
    )


def _merge_prices(
    current: DataFrame, records: DataFrame, batch: Batch, _: LoadOptions, size: int
) -> DataFrame:
    merge_key = star.FACT_OIL_PRICE.natural_key
    prices_df = filter_valid_prices(records).select(
        *merge_key, "oil_price_usd", "series_description"
    )
    return merge.upsert(
        current, prices_df, batch, on=merge_key, update=["oil_price_usd"], size=size
    )


def _reload_snapshot(
    _current: DataFrame, wells: DataFrame, batch: Batch, _: LoadOptions
) -> DataFrame:
    return merge.snapshot(
        wells.dropna(subset=["well_id"]).select(*schemas.SNAPSHOT_ATTRIBUTES.names),
        batch,
    )


_MERGES: dict[Table, Callable[..., DataFrame]] = {
    star.DIM_OPERATOR: _merge_operators,
    star.DIM_WELL: _merge_wells,
    star.DIM_LICENCE_STATUS: _merge_licence_statuses,
    star.DIM_WELL_TYPE: _merge_well_types,
    star.FACT_OIL_PRICE: _merge_prices,
    star.FACT_WELL_SNAPSHOT: _reload_snapshot,
}


def _check_one_current_row(
    current: DataFrame, staged_df: DataFrame, options: LoadOptions
) -> None:
    combined_df = union_all(
        [current.select("well_id", "well_sk"), staged_df.select("well_id")]
    )
    counts_df = combined_df.groupBy(normalize_case("well_id", options.ignore_case)).agg(
        bool_or(isnull("well_sk")).alias("is_staged"),
        count("well_sk").alias("current_rows"),
    )
    violations_df = counts_df.filter(col("is_staged") & (col("current_rows") != 1))
    raise_on_violations(
        star.DIM_WELL.name, {"one current row per staged well": violations_df.count()}
    )


def _import_table(
    lake: Lake, warehouse: Warehouse, table: Table, df: DataFrame
) -> TableState:
    """Import one table, keeping the latest row per natural key and quarantining the duplicates."""
    df = df.withColumns(
        {name: lit(None) for name in table.schema.names if name not in df.columns}
    )
    subfolder = None
    if table is star.FACT_OIL_PRICE:
        latest_year = (get_latest_date(df, "price_date") or date.min).year
        subfolder = star.price_subfolder(year("price_date") >= latest_year - 1)
    try:
        return warehouse.prepare(table, df, subfolder=subfolder)
    except ConstraintViolation as error:
        if (
            not table.natural_key
            or error.violations.keys() != unique(table.natural_key).keys()
        ):
            raise
    latest_df = latest_per_key(df, table.natural_key, [table.surrogate_key])
    state = warehouse.prepare(table, latest_df, subfolder=subfolder)
    duplicates_df = df.join(
        warehouse.read_current(table, state), table.surrogate_key, "left_anti"
    )
    FullRefreshTable(
        lake.spark, lake.path(f"quarantine/{table.name}_repeats"), table.schema
    ).replace(duplicates_df)
    return state

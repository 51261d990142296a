"""Daily pipeline that loads raw extracts and price pages into the gold tables and archives them.

Each stage reads only the output of earlier stages and is recorded in the run ledger on completion, so an
interrupted run resumes where it stopped. Merging is the only non-idempotent step, as repeating it would
add versions. The release that publishes a run therefore also marks its date as merged for each table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from itertools import takewhile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellhouse import star
from wellhouse.batch import utc_now
from wellhouse.concurrency import map_concurrently, run_concurrently
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.plans import archive, gold, landing, refining, staging
from wellhouse.plans.ledger import RunLedger, attempt_marker_key
from wellhouse.storage.folders import FullRefreshTable
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import Table, TableState

log = logging.getLogger(__name__)

LAKE_STAGES = ("land_wells", "land_prices", "split_wells", "type_prices")
# Each stage depends only on stages before it.
STAGES = (
    *LAKE_STAGES,
    "check_layers",
    "stage_wells",
    "stage_prices",
    "check_prices",
    *(f"merge_{table.name}" for table in star.GOLD_TABLES),
    "publish",
    "archive",
)
# Ledger note key for a run's per-layer well row counts, recorded each time they are computed.
LAYER_COUNTS = "layer_counts"
_ABANDONED = "abandoned"


class RunOutOfOrder(RuntimeError):
    """Runs must execute one at a time in date order, as they share staging tables and depend on earlier runs."""


def run_day(
    spark: SparkSession,
    root: str,
    run_date: date,
    extracts: DataFrame,
    price_pages: DataFrame,
    options: LoadOptions = CLASSIC,
    stop_after: str = STAGES[-1],
) -> None:
    """Load one run date into the lakehouse under ``root``, or resume an incomplete load.

    ``extracts`` and ``price_pages`` may also contain other dates. Rerunning a finished date is a no-op.
    ``stop_after`` names the last of the ``STAGES`` to run, so a load can be inspected before it is published.
    """
    run_days(spark, root, [run_date], extracts, price_pages, options, stop_after)


def run_days(
    spark: SparkSession,
    root: str,
    dates: Iterable[date],
    extracts: DataFrame,
    price_pages: DataFrame,
    options: LoadOptions = CLASSIC,
    stop_after: str = STAGES[-1],
) -> None:
    """Backfill several run dates, equivalent to calling ``run_day`` for each in date order.

    The lake partitions for all dates are written in one pass over the sources. ``stop_after`` applies to
    the last date only.
    """
    lake = Lake(spark, root)
    run_dates = sorted(set(dates))
    last_run_stages = STAGES[: STAGES.index(stop_after) + 1]
    requested = [
        _Run(RunLedger(lake, day), last_run_stages if day == run_dates[-1] else STAGES)
        for day in run_dates
    ]
    runs = [run for run in requested if not run.ledger.is_closed]
    if not runs:
        return
    check_order(lake, runs[0].ledger.run_date)
    _fill_lake(lake, runs, extracts, price_pages, options)
    for run in runs:
        _WarehouseLoad(lake, run, options).execute()


def fill_lake(
    spark: SparkSession,
    root: str,
    dates: Iterable[date],
    extracts: DataFrame,
    price_pages: DataFrame,
    options: LoadOptions = CLASSIC,
) -> None:
    """Run only the ``LAKE_STAGES`` for the given dates. They use no shared tables, so dates may load in any order."""
    lake = Lake(spark, root)
    ledgers = (RunLedger(lake, day) for day in sorted(set(dates)))
    runs = [_Run(ledger, LAKE_STAGES) for ledger in ledgers if not ledger.is_closed]
    _fill_lake(lake, runs, extracts, price_pages, options)


def reload_day(
    spark: SparkSession,
    root: str,
    run_date: date,
    extracts: DataFrame,
    price_pages: DataFrame | None = None,
    options: LoadOptions = CLASSIC,
) -> None:
    """Reload a date from a corrected extract, and replay later dates from their landed data.

    Without ``price_pages``, the date keeps its landed prices. A single release rolls the gold tables back to
    before the date and reopens the runs, discarding corrections published since, such as takeovers. The rest
    is a normal backfill, and if it fails, ``run_days`` or another reload completes it.
    """
    lake = Lake(spark, root)
    warehouse = lake.warehouse()
    attempt_id = f"reload-{uuid4().hex[:12]}"
    ledgers = list(
        takewhile(
            lambda ledger: ledger.run_date >= run_date, RunLedger.newest_first(lake)
        )
    )
    if not ledgers or ledgers[-1].run_date != run_date:
        raise RunOutOfOrder(f"{run_date} has never been loaded.")
    replay_ledgers = [
        ledger
        for ledger in ledgers
        if ledger.run_date == run_date or ledger.outcome != _ABANDONED
    ]
    if (high_watermark := gold.merged_through(warehouse)) > replay_ledgers[0].run_date:
        raise RunOutOfOrder(
            f"{high_watermark} was merged without a finished run, so it could not be redone."
        )

    for ledger in ledgers:
        new_ledger = RunLedger(lake, ledger.run_date, attempt_id)
        if ledger not in replay_ledgers:
            new_ledger.close(_ABANDONED)
        elif ledger.run_date > run_date:
            _copy_completed_stages(ledger, new_ledger, LAKE_STAGES)
        elif price_pages is None:
            _copy_completed_stages(ledger, new_ledger, ("land_prices", "type_prices"))
    attempt_markers = {
        attempt_marker_key(ledger.run_date): attempt_id for ledger in ledgers
    }
    gold.roll_back_to_run(warehouse, run_date - timedelta(days=1), **attempt_markers)
    run_days(
        spark,
        root,
        [ledger.run_date for ledger in replay_ledgers],
        extracts,
        price_pages,
        options,
    )


def abandon_day(spark: SparkSession, root: str, run_date: date) -> None:
    """Mark a run that cannot be completed as abandoned, unblocking later dates."""
    RunLedger(Lake(spark, root), run_date).close(_ABANDONED)


def check_order(lake: Lake, run_date: date) -> None:
    """Raise ``RunOutOfOrder`` unless the date's run is already closed or can be loaded now."""
    if RunLedger(lake, run_date).is_closed:
        return
    latest = RunLedger.latest(lake)
    high_watermark = max(
        gold.merged_through(lake.warehouse()), latest.run_date if latest else date.min
    )
    if high_watermark > run_date:
        raise RunOutOfOrder(f"{run_date} cannot be loaded after {high_watermark}.")
    if latest and latest.run_date < run_date and not latest.is_closed:
        raise RunOutOfOrder(
            f"Finish or abandon the run of {latest.run_date} before {run_date}."
        )


@dataclass(frozen=True)
class _Run:
    """The ledger and requested stages for one run date."""

    ledger: RunLedger
    wanted: Sequence[str]

    def needs(self, stage: str, entry: str | None = None) -> bool:
        return stage in self.wanted and not self.ledger.has(entry or stage)

    def finish(self, stage: str, entry: str | None = None, result: Any = None) -> None:
        self.ledger.record(entry or stage, result)
        log.info("%s: %s finished", self.ledger.run_date, stage)


def _copy_completed_stages(
    source: RunLedger, target: RunLedger, stages: Sequence[str]
) -> None:
    for stage in stages:
        if not source.has(stage):
            raise RunOutOfOrder(
                f"The run of {source.run_date} has not got past {stage}; finish or abandon it first."
            )
        target.record(stage, source.result(stage))


def _fill_lake(
    lake: Lake,
    runs: Sequence[_Run],
    extracts: DataFrame,
    price_pages: DataFrame,
    options: LoadOptions,
) -> None:
    """Run the stages that write date partitions. Dates are independent here, so each stage runs once for all."""
    loaded_at = utc_now()

    def run_stage(
        name: str, stage_fn: Callable[[list[date]], Mapping[date, Any] | None]
    ) -> None:
        if pending := [run for run in runs if run.needs(name)]:
            results = stage_fn([run.ledger.run_date for run in pending]) or {}
            for run in pending:
                run.finish(name, result=results.get(run.ledger.run_date))

    def ingest_wells() -> None:
        run_stage("land_wells", lambda dates: landing.land_wells(lake, extracts, dates))
        run_stage(
            "split_wells",
            lambda dates: refining.split_wells(lake, dates, loaded_at, options),
        )
        if unchecked_ledgers := {
            run.ledger.run_date: run.ledger for run in runs if run.needs("check_layers")
        }:
            unrouted_counts = {
                day: ledger.result("split_wells")
                for day, ledger in unchecked_ledgers.items()
            }
            for day, counts in refining.count_layers(lake, unrouted_counts).items():
                unchecked_ledgers[day].note(LAYER_COUNTS, asdict(counts))

    def ingest_prices() -> None:
        run_stage(
            "land_prices", lambda dates: landing.land_prices(lake, price_pages, dates)
        )
        run_stage(
            "type_prices", lambda dates: refining.type_prices(lake, dates, loaded_at)
        )

    run_concurrently(lake.spark, ingest_wells, ingest_prices)


class _WarehouseLoad:
    """One attempt to stage, merge and archive a run. Wells and prices load concurrently and share one release."""

    def __init__(self, lake: Lake, run: _Run, options: LoadOptions) -> None:
        self.lake = lake
        self.run = run
        self.options = options
        self.day = run.ledger.run_date
        self.warehouse = lake.warehouse()
        self.batch = run.ledger.open()
        # A streaming job, or an attempt that failed after publishing, may have merged this date into some tables.
        self.tables = [
            table
            for table in star.GOLD_TABLES
            if gold.merged_through(self.warehouse, table) < self.day
        ]

    def execute(self) -> None:
        self._stage("check_layers", self._check_layers)
        if self.tables:
            run_concurrently(self.lake.spark, self._load_wells, self._load_prices)
            self._stage("publish", self._publish, entry=self._on_release("publish"))
        self._stage(
            "archive",
            lambda: archive.archive_release(
                self.lake, self.warehouse, self.day, self.options
            ),
        )
        if self.run.ledger.has("archive"):
            self.run.ledger.close("finished")

    def _load_wells(self) -> None:
        self._stage(
            "stage_wells",
            lambda: staging.stage_wells(self.lake, self.day, self.options),
        )
        tables = [
            table for table in star.GOLD_TABLES if table is not star.FACT_OIL_PRICE
        ]
        map_concurrently(
            self.lake.spark,
            lambda table: self._merge(table, self.lake.staging_wells),
            tables,
        )

    def _load_prices(self) -> None:
        self._stage(
            "stage_prices",
            lambda: staging.stage_prices(self.lake, self.day, self.options),
        )
        run_concurrently(
            self.lake.spark,
            lambda: self._stage("check_prices", self._check_prices),
            lambda: self._merge(star.FACT_OIL_PRICE, self.lake.staging_prices),
        )

    def _check_layers(self) -> None:
        refining.reconcile_row_counts(
            {self.day: refining.LayerCounts(**self.run.ledger.last_note(LAYER_COUNTS))}
        )

    def _check_prices(self) -> None:
        staged = self.lake.staging_prices.read().withColumn("run_date", lit(self.day))
        staging.quarantine_invalid_prices(self.lake, staged, [self.day], self.options)

    def _merge(self, table: Table, source: FullRefreshTable) -> None:
        def prepare_merge() -> dict[str, Any]:
            return asdict(
                gold.prepare_merge(
                    self.warehouse, table, source.read(), self.batch, self.options
                )
            )

        stage = f"merge_{table.name}"
        if table in self.tables:
            self._stage(stage, prepare_merge, entry=self._on_release(stage))

    def _publish(self) -> int:
        states = {
            table: TableState.from_json(
                self.run.ledger.result(self._on_release(f"merge_{table.name}"))
            )
            for table in self.tables
        }
        self.warehouse = gold.publish_run(
            self.warehouse, states, self.day, self.options
        )
        return self.warehouse.release

    def _on_release(self, stage: str) -> str:
        """Return a release-scoped ledger key, so that a prepared merge is recomputed if its base release changes."""
        return f"{stage}.on-release-{self.warehouse.release}"

    def _stage(
        self, name: str, stage_fn: Callable[[], Any], entry: str | None = None
    ) -> None:
        if self.run.needs(name, entry):
            self.run.finish(name, entry, stage_fn())

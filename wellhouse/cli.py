"""Load, inspect and maintain a lakehouse from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from wellhouse import star
from wellhouse.batch import Batch, utc_now
from wellhouse.catalog import discover_queries
from wellhouse.operators.constraints import ConstraintViolation
from wellhouse.options import CLASSIC, LoadOptions
from wellhouse.plans import (
    daily,
    dashboard,
    gold,
    landing,
    maintenance,
    restore,
    run_reports,
    takeover,
    views,
)
from wellhouse.plans.ledger import RunLedger
from wellhouse.quality.dimensions import row_count_report
from wellhouse.session import build_session
from wellhouse.sources.price_pages import read_page_files
from wellhouse.sources.registry_database import RegistryDatabase
from wellhouse.sources.registry_files import read_lines
from wellhouse.sources.tables import read_gold_tables, read_table
from wellhouse.storage.lake import Lake
from wellhouse.storage.warehouse import PublishConflict
from wellhouse.streaming import prices as price_streams
from wellhouse.streaming import wells as well_streams
from wellhouse.streaming.feeds import Feed, Pace

VERSIONED_TABLES = {table.name: table for table in star.GOLD_TABLES if table.versioned}
STREAMS = {
    "validation": well_streams.start_validation,
    "dimension-merge": well_streams.start_dimension_merge,
    "quality": well_streams.start_quality_monitor,
    "latest-states": well_streams.start_latest_states,
    "transfer-alerts": well_streams.start_transfer_alerts,
    "prices": price_streams.start_price_upsert,
}
LIVE_TABLES = (
    well_streams.HOURLY_QUALITY,
    well_streams.LATEST_STATES,
    price_streams.LIVE_PRICES,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wellhouse").setLevel(logging.INFO)
    args = _build_parser().parse_args(arguments)
    try:
        args.run(args)
    except (
        ConstraintViolation,
        PublishConflict,
        daily.RunOutOfOrder,
        FileNotFoundError,
    ) as error:
        raise SystemExit(str(error)) from error


def _init(args: argparse.Namespace) -> None:
    """Create the star schema, empty or from tables kept elsewhere."""
    lake = Lake(build_session(), args.root)
    if lake.warehouse().release:
        raise SystemExit(f"{lake.root} holds a warehouse already.")
    if args.stored:
        gold.import_tables(lake, read_gold_tables(lake.spark, args.stored))
    else:
        gold.create_tables(lake)


def _daily(args: argparse.Namespace) -> None:
    """Load one run date from the sources to the archives, or finish loading it."""
    lake = _open_lake(args)
    ledger = RunLedger(lake, args.date)
    if ledger.is_closed:
        print(
            f"The run of {args.date} is {ledger.outcome}, so nothing was done. Use reload to load it again."
        )
        return
    daily.check_order(lake, args.date)
    # Once a source has landed, it is not asked again.
    extracts = (
        lake.bronze_wells.read([args.date])
        if ledger.has("land_wells")
        else _read_extracts(lake, args)
    )
    pages = (
        lake.raw_pages.read([args.date])
        if ledger.has("land_prices")
        else _load_price_pages(lake, args)
    )
    daily.run_day(
        lake.spark,
        lake.root,
        args.date,
        extracts,
        pages,
        _build_load_options(args),
        args.stop_after,
    )


def _reload(args: argparse.Namespace) -> None:
    """Load a date again from a corrected extract, and redo all later dates."""
    lake = _open_lake(args)
    pages = (
        _load_price_pages(lake, args) if args.page_files or args.page_table else None
    )
    daily.reload_day(
        lake.spark,
        lake.root,
        args.date,
        _read_extracts(lake, args),
        pages,
        _build_load_options(args),
    )


def _dashboard(args: argparse.Namespace) -> None:
    """Rebuild the dashboard's datasets from the latest load, and show the headlines of all loads."""
    lake = _open_lake(args)
    warehouse = lake.warehouse()
    if (run_date := gold.merged_through(warehouse)) not in lake.well_rejects.dates():
        raise SystemExit("No daily run has been published yet.")
    headlines = dashboard.refresh(
        lake, warehouse, lake.well_rejects.read([run_date])
    ).read(dashboard.HEADLINE_KPIS)
    _write_or_show(headlines.orderBy("run_date", ascending=False), args)


def _abandon(args: argparse.Namespace) -> None:
    """Give up a run that cannot be finished, so that later dates may start."""
    lake = _open_lake(args)
    daily.abandon_day(lake.spark, lake.root, args.date)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in bronze."""
    lake = _open_lake(args)
    feed = Feed.of_folders(
        lake.raw_pages if args.name == "prices" else lake.bronze_wells
    )
    options = LoadOptions(
        strict_history=args.strict_history, ignore_case=args.ignore_case
    )
    merging = {"options": options} if args.name == "dimension-merge" else {}
    STREAMS[args.name](
        lake, feed, Pace(args.interval, args.max_files), **merging
    ).awaitTermination()


def _list(_args: argparse.Namespace) -> None:
    """Name every job, audit, report and model that the query command can run."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a job, audit, report or model on a lakehouse or a folder of tables."""
    query = discover_queries()[args.name]
    destination = {"root": args.into} if args.into else {}
    if args.into and "root" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} writes nothing to a lakehouse; use --output to keep its result."
        )
    parameters = dict(_parse_parameter(query, setting) for setting in args.set)
    _write_or_show(
        query(build_session(), args.data, **{**parameters, **destination}), args
    )


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL on views of the gold tables, the dated folders, the dashboard and the tables that streams keep."""
    lake = _open_lake(args)
    views.register_views(lake.warehouse(args.release))
    views.register_lake_views(lake)
    for name, rows in dashboard.read_published(lake).items():
        rows.createOrReplaceTempView(f"dashboard_{name}")
    for live in LIVE_TABLES:
        live.read(lake).createOrReplaceTempView(live.table.name)
    _write_or_show(lake.spark.sql(args.statement), args)


def _log(args: argparse.Namespace) -> None:
    """Show what each release changed, the latest first."""
    loads = _open_lake(args).warehouse().load_log()
    _write_or_show(
        loads.orderBy(["release", "table_name"], ascending=[False, True]), args
    )


def _runs(args: argparse.Namespace) -> None:
    """Show how each run's rows divide over the layers, and whether it was published."""
    _write_or_show(run_reports.reconciliation_report(_open_lake(args)), args)


def _counts(args: argparse.Namespace) -> None:
    """Count the staging tables and the published gold tables, to validate a load."""
    lake = _open_lake(args)
    warehouse = lake.warehouse()
    published = {table: warehouse.read(table) for table in star.GOLD_TABLES}
    _write_or_show(
        row_count_report(
            lake.staging_wells.read(), lake.staging_prices.read(), published
        ),
        args,
    )


def _export(args: argparse.Namespace) -> None:
    """Copy the latest release into a database."""
    views.export_release(
        _open_lake(args).warehouse(),
        args.jdbc_url,
        args.schema,
        args.connections,
        _read_jdbc_properties(args),
    )


def _rollback(args: argparse.Namespace) -> None:
    """Restore a versioned dimension to its state after a date."""
    maintenance.roll_back(_open_lake(args), VERSIONED_TABLES[args.table], args.date)


def _restore(args: argparse.Namespace) -> None:
    """Rebuild the gold tables from a lakehouse's archives, in it or in a new lakehouse."""
    spark = build_session()
    source = Lake(spark, args.root)
    target = Lake(spark, args.into or args.root)
    if target.warehouse().release:
        raise SystemExit(
            f"{target.root} holds a warehouse already; name a new folder with --into."
        )
    if not source.gold_prices.dates():
        raise SystemExit(f"{source.root} holds no archives.")
    restore.restore_warehouse(source, target, LoadOptions(ignore_case=args.ignore_case))


def _takeover(args: argparse.Namespace) -> None:
    """Give an operator's licensee a new code in the latest run, and merge the operators again."""
    lake = _open_lake(args)
    latest = RunLedger.latest(lake)
    link = takeover.Link(args.operator, args.licensee)
    if not latest or latest.run_date != gold.merged_through(lake.warehouse()):
        raise SystemExit("The staging table does not hold a published run.")
    options = LoadOptions(
        strict_history=args.strict_history,
        ignore_case=gold.ignores_case(lake.warehouse()),
    )
    takeover.rename_licensee(lake, link, args.new_code, Batch(latest.run_date), options)


def _tidy(args: argparse.Namespace) -> None:
    """Pack the dimensions' history files, and print the folders that recent releases no longer need."""
    lake = _open_lake(args)
    for table in VERSIONED_TABLES.values():
        maintenance.compact_history_files(lake, table)
    for store in (
        lake.warehouse(),
        dashboard.store(lake),
        *(table.store(lake) for table in LIVE_TABLES),
    ):
        for folder in store.superseded_folders(args.earlier_releases):
            print(folder)


def _open_lake(args: argparse.Namespace) -> Lake:
    lake = Lake(build_session(), args.root)
    if not lake.warehouse().release:
        raise SystemExit(
            f"{lake.root} holds no warehouse; create one with the init command."
        )
    return lake


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        **{option.name: getattr(args, option.name) for option in fields(LoadOptions)}
    )


def _parse_parameter(query: Callable[..., DataFrame], setting: str) -> tuple[str, Any]:
    """Read ``name=value`` as the type of that parameter's default. Commas separate the items of a list."""
    name, _, text = setting.partition("=")
    defaults = {
        each.name: each.default
        for each in list(inspect.signature(query).parameters.values())[2:]
    }
    if name not in defaults:
        raise SystemExit(
            f"{query.__name__} has no parameter {name}. It has: {', '.join(defaults) or 'none'}."
        )
    readers = {
        int: int,
        date: date.fromisoformat,
        tuple: lambda items: items.split(","),
    }
    try:
        return name, readers.get(type(defaults[name]), str)(text)
    except ValueError as error:
        raise SystemExit(f"{name}: {error}") from error


def _read_extracts(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.well_table:
        return read_table(lake.spark, args.well_table, "well_extracts")
    if args.registry_files:
        landing.load_registry_files(lake, read_lines(lake.spark, args.registry_files))
        registry = lake.registry.read().withColumnRenamed("line_id", "row_id")
    else:
        place = (args.jdbc_url, args.schema, args.table)
        database = RegistryDatabase(
            *place,
            args.split_column,
            args.connections,
            args.slice,
            _read_jdbc_properties(args),
        )
        registry = database.read(lake.spark)
    return landing.as_extract(registry, Batch(args.date))


def _load_price_pages(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """The run's price pages, which are kept as they came so that they can be audited later."""
    if args.page_files:
        pages = read_page_files(lake.spark, args.page_files, args.date)
    else:
        pages = read_table(lake.spark, args.page_table, "price_pages")
    lake.raw_pages.replace(pages, [args.date])
    return lake.raw_pages.read([args.date])


def _read_jdbc_properties(args: argparse.Namespace) -> dict[str, str]:
    return json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wellhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    root, result, database = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    root.add_argument("root", help="the lakehouse's folder")
    result.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")
    database.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file with the login and other properties",
    )
    database.add_argument(
        "--connections", type=int, default=RegistryDatabase.connections
    )

    def command(
        run: Callable[[argparse.Namespace], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.strip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=shared,
        )
        added.set_defaults(run=run)
        return added

    command(_init, root).add_argument(
        "--stored", help="a folder with the dimensions and the price fact"
    )
    load = command(_daily, root, database)
    reload = command(_reload, root, database)
    load.add_argument(
        "--date",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today in UTC",
    )
    load.add_argument(
        "--stop-after", choices=daily.STAGES, default=daily.STAGES[-1], metavar="STAGE"
    )
    _add_load_arguments(load, needs_pages=True)
    reload.add_argument("--date", type=date.fromisoformat, required=True)
    _add_load_arguments(reload, needs_pages=False)
    command(_dashboard, root, result)
    command(_abandon, root).add_argument("date", type=date.fromisoformat)

    stream = command(_stream, root)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    stream.add_argument(
        "--max-files",
        type=int,
        default=Pace.max_files_per_batch,
        help="the most files in one batch",
    )
    for option in ("--strict-history", "--ignore-case"):
        stream.add_argument(
            option,
            action="store_true",
            help="for dimension-merge, as for the daily job",
        )

    command(_list)
    query = command(_query, result)
    query.add_argument(
        "data", help="a lakehouse's folder, or a folder of Parquet tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--into",
        help="the lakehouse that a job, stream or model writes to; default: a scratch one",
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )

    sql = command(_sql, root, result)
    sql.add_argument("statement")
    sql.add_argument(
        "--release", type=int, help="read the gold tables as of this release"
    )
    command(_log, root, result)
    command(_runs, root, result)
    command(_counts, root, result)

    export = command(_export, root, database)
    export.add_argument("jdbc_url")
    export.add_argument("--schema", default="gold")

    rollback = command(_rollback, root)
    rollback.add_argument("table", choices=VERSIONED_TABLES)
    rollback.add_argument("date", type=date.fromisoformat)

    rebuild = command(_restore, root)
    rebuild.add_argument(
        "--into", help="a new lakehouse's folder, if this one still has a warehouse"
    )
    rebuild.add_argument(
        "--ignore-case",
        action="store_true",
        help="the archives were loaded with this option",
    )

    renaming = command(_takeover, root)
    for code in ("operator", "licensee", "new_code"):
        renaming.add_argument(code)
    renaming.add_argument(
        "--strict-history",
        action="store_true",
        help="leave all other operators' versions alone",
    )

    command(_tidy, root).add_argument(
        "--earlier-releases", type=int, default=7, help="how many must stay readable"
    )
    return parser


def _add_load_arguments(parser: argparse.ArgumentParser, needs_pages: bool) -> None:
    wells = parser.add_mutually_exclusive_group(required=True)
    wells.add_argument(
        "--registry-files", help="the registry as tab-separated text files"
    )
    wells.add_argument("--jdbc-url", help="the registry's database")
    wells.add_argument("--well-table", help="a folder that holds well_extracts.parquet")
    parser.add_argument("--schema", default=RegistryDatabase.schema)
    parser.add_argument("--table", default=RegistryDatabase.table)
    parser.add_argument(
        "--split-column",
        help="the column by which to read the table in parallel; default: the first",
    )
    parser.add_argument(
        "--slice",
        action="append",
        default=[],
        help="instead, one SQL condition per connection",
    )

    prices = parser.add_mutually_exclusive_group(required=needs_pages)
    prices.add_argument(
        "--page-files", help="a folder of pages saved as <series>/<offset>.json"
    )
    prices.add_argument("--page-table", help="a folder that holds price_pages.parquet")

    options = parser.add_argument_group(
        "load options", "See wellhouse.options.LoadOptions."
    )
    for option in fields(LoadOptions):
        if option.default is False:
            options.add_argument(
                f"--{option.name.replace('_', '-')}", action="store_true"
            )
    options.add_argument("--blank-date", type=date.fromisoformat)
    options.add_argument("--newest-prices", type=int, default=CLASSIC.newest_prices)
    options.add_argument(
        "--all-prices", dest="newest_prices", action="store_const", const=None
    )

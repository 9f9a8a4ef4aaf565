"""Command-line interface for scheduled and manual runs: `python -m coverhouse <command> --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from coverhouse import jobs, models, quality, reports
from coverhouse.plans import dashboards
from coverhouse.plans.backfill import backfill
from coverhouse.plans.dimensions import DIMENSIONS, load_dimensions
from coverhouse.plans.facts import FACTS
from coverhouse.plans.incremental import reload_facts, update_facts
from coverhouse.plans.lineage import get_delivery_usage, get_row_lineage
from coverhouse.plans.refresh import (
    RunMode,
    initialize,
    refresh,
    require_initialized,
    star_schema_tables,
)
from coverhouse.quality.completeness import NIGHTLY_NAMES
from coverhouse.quality.star_schema import constraint_report
from coverhouse.session import build_session
from coverhouse.sources.catalog import MissingSourceError, Sources
from coverhouse.sources.database import SAVE_MODES, Database
from coverhouse.sources.operational import OperationalSnapshot
from coverhouse.sources.stores import CatalogSchema, CsvFolder, ParquetFolder
from coverhouse.storage.table import Warehouse
from coverhouse.streaming.arrivals import start_stream
from coverhouse.streaming.claims import CLAIM_FEED
from coverhouse.streaming.customers import CUSTOMER_FEED
from coverhouse.streaming.sales import build_sales_feed
from coverhouse.streaming.service import DAILY_FEED, EPISODE_FEED

Options = argparse.Namespace

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}
_FACTS = {fact.name: fact for fact in FACTS}
_FEEDS = {
    feed.name: feed for feed in (CUSTOMER_FEED, CLAIM_FEED, DAILY_FEED, EPISODE_FEED)
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs, checks, reports and models by their leading `spark, source` parameters."""
    jobs_by_name = {}
    for package in (jobs, quality, reports, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                is_local = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                if is_local and [*inspect.signature(member).parameters][:2] == [
                    "spark",
                    "source",
                ]:
                    jobs_by_name[name] = member
    return jobs_by_name


def _build_database(
    url: str, options_file: Path | None, optional: bool = False
) -> Database:
    options = json.loads(options_file.read_text()) if options_file else {}
    return Database(url, options, optional=optional)


def _build_sources(spark: SparkSession, options: Options) -> Sources:
    """Build sources as of the run date from the configured stores, in order of precedence."""
    stores = []
    if options.jdbc_url:
        stores.append(
            _build_database(
                options.jdbc_url, options.jdbc_options, options.jdbc_optional
            )
        )
    if options.catalog_schema:
        stores.append(CatalogSchema(options.catalog_schema))
    if options.parquet:
        stores.append(ParquetFolder(options.parquet))
    if options.csv:
        stores.append(
            CsvFolder(options.csv, line_ending=None if options.operational else "\n")
        )
    if not stores:
        raise MissingSourceError(
            "Give --parquet, --csv, --jdbc-url or --catalog-schema"
        )
    if options.operational:
        stores = [OperationalSnapshot(store, options.run_date) for store in stores]
    return Sources(spark, tuple(stores), through=options.run_date)


def _open_existing_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    require_initialized(warehouse)
    return warehouse


def _init(spark: SparkSession, options: Options) -> None:
    """Create the missing warehouse tables and load the calendar."""
    created = initialize(Warehouse(spark, options.warehouse), options.run_date)
    print(f"Created {', '.join(created) or 'nothing'}")


def _refresh(spark: SparkSession, options: Options) -> None:
    """Run the nightly refresh: dimensions, facts and dashboards."""
    if options.after and not options.incremental:
        raise ValueError(
            "--after needs --incremental; a full refresh reads all deliveries"
        )
    paths = refresh(
        _build_sources(spark, options).delivered(options.after),
        Warehouse(spark, options.warehouse),
        options.exports,
        options.run_date,
        run_mode=options.run_mode,
        skip_init=options.skip_init,
        close_missing=options.close_missing,
        months_lookback=options.months_lookback,
        dashboards=options.dashboards,
        incremental=options.incremental,
        require_rows=options.require_rows,
        native_headers=options.native_headers,
        run_id=options.run_id,
        max_rejected_pct=options.max_rejected_pct,
    )
    print(*paths.values(), sep="\n")


def _load(spark: SparkSession, options: Options) -> None:
    """Load one dimension or fact."""
    warehouse = _open_existing_warehouse(spark, options)
    sources = _build_sources(spark, options)
    if options.table in _DIMENSIONS:
        if options.after:
            raise ValueError(
                "--after is for facts; a dimension knows which extracts are new"
            )
        load_dimensions(warehouse, sources, [_DIMENSIONS[options.table]])
    elif options.after:
        batch = sources.delivered(options.after, options.run_date)
        update_facts(warehouse, batch, options.run_date, [_FACTS[options.table]])
    else:
        reload_facts(warehouse, sources, options.run_date, [_FACTS[options.table]])


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill late-arriving extracts into the dimensions and their downstream tables."""
    warehouse = _open_existing_warehouse(spark, options)
    sources = _build_sources(spark, options)
    backfilled = backfill(
        warehouse, sources, options.days, map(_DIMENSIONS.get, options.tables)
    )
    lines = [
        f"{name}: {', '.join(map(str, dates))}" for name, dates in backfilled.items()
    ]
    print("\n".join(lines) or "Nothing to backfill")


def _export(spark: SparkSession, options: Options) -> None:
    """Export dashboards without refreshing the warehouse."""
    paths = dashboards.export(
        _open_existing_warehouse(spark, options),
        options.exports,
        options.run_date,
        options.months_lookback,
        options.dashboards,
        options.calendar_order,
        options.native_headers,
    )
    print(*paths.values(), sep="\n")


def _stream(spark: SparkSession, options: Options) -> None:
    """Load the files that have arrived in a landing folder."""
    feed = _FEEDS.get(options.feed) or build_sales_feed(options.run_date or date.today)
    warehouse = _open_existing_warehouse(spark, options)
    start_stream(feed, warehouse, options.landing, options.every).awaitTermination()


def _verify(spark: SparkSession, options: Options) -> int:
    """Check the warehouse's constraints; the exit status is 1 if any is violated."""
    report = constraint_report(_open_existing_warehouse(spark, options)).collect()
    failed_checks = [row for row in report if row.violations]
    for row in failed_checks:
        print(
            f"{row.table_name}.{row.column_name}: {row.violations} break {row.constraint_type}"
        )
    print(f"{len(report) - len(failed_checks)} of {len(report)} constraints hold")
    return 1 if failed_checks else 0


def _deliveries(spark: SparkSession, options: Options) -> None:
    """List each run's source deliveries and their load outcomes, newest first."""
    usage_df = get_delivery_usage(_open_existing_warehouse(spark, options))
    if options.set_aside:
        usage_df = usage_df.filter("outcome != 'applied'")
    _write_or_show(
        usage_df.orderBy(desc("run_number"), desc("extract_date")), options.output
    )


def _trace(spark: SparkSession, options: Options) -> None:
    """Show a record's lineage: the source deliveries its stored rows were loaded from."""
    table = (_DIMENSIONS | _FACTS)[options.table]
    df = get_row_lineage(_open_existing_warehouse(spark, options), [table])
    df.filter(col("record_id") == options.id).orderBy("extract_date").show(
        1_000, False, True
    )


def _backup(spark: SparkSession, options: Options) -> None:
    """Back up source tables as CSV."""
    sources = _build_sources(spark, options)
    backup_store = CsvFolder(options.to)
    sources.require(options.tables)
    for name in options.tables:
        backup_store.write(sources.read(name), name)


def _publish(spark: SparkSession, options: Options) -> None:
    """Copy warehouse tables to a relational database for downstream tools."""
    database = _build_database(options.to, options.jdbc_options)
    tables = star_schema_tables(_open_existing_warehouse(spark, options))
    for name in options.tables or tables:
        database.publish(tables[name], name, options.if_exists)


def _run(spark: SparkSession, options: Options) -> None:
    """Run a job, check, report or model by name."""
    job = discover_jobs()[options.name]
    cli_kwargs = {"run_date": options.run_date, "folder": options.folder}
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in cli_kwargs.items() if name in parameters
    }
    _write_or_show(
        job(spark, _build_sources(spark, options), **job_kwargs), options.output
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


def month_count(text: str) -> int:
    if int(text) < 0:
        raise argparse.ArgumentTypeError("cannot be negative")
    return int(text)


def _build_source_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group(
        "sources, each table from the first that has it"
    ).add_argument
    add("--jdbc-url", metavar="URL")
    add(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON with user, password and the like",
    )
    add(
        "--jdbc-optional",
        action="store_true",
        help="fall back also if it cannot be reached",
    )
    add("--catalog-schema", metavar="NAME")
    add("--parquet", metavar="FOLDER", help="holds <table>.parquet")
    add("--csv", metavar="FOLDER", help="holds <table>.csv")
    add(
        "--operational",
        action="store_true",
        help="tables have the operational system's layout",
    )
    return parser


def _build_export_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--exports", required=True, metavar="FOLDER")
    parser.add_argument(
        "--months-lookback",
        type=month_count,
        default=dashboards.DEFAULT_LOOKBACK_MONTHS,
    )
    parser.add_argument("--dashboards", nargs="+", choices=dashboards.DASHBOARDS)
    parser.add_argument(
        "--native-headers",
        action="store_true",
        help="name columns as the operational system does",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coverhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List what the run command can run.")
    source_args = _build_source_parser()
    export_args = _build_export_parser()
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("--warehouse", required=True, metavar="FOLDER")
    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today(), metavar="DATE"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    add_command("init", _init, warehouse_args, date_args)
    add_command("verify", _verify, warehouse_args)

    add = add_command(
        "refresh", _refresh, source_args, warehouse_args, export_args, date_args
    )
    add(
        "--run-mode",
        choices=[mode.value for mode in RunMode],
        default=RunMode.FULL.value,
    )
    add("--skip-init", action="store_true")
    add(
        "--close-missing",
        action="store_true",
        help="close versions that an extract lacks",
    )
    add(
        "--require-rows", action="store_true", help="refuse to run if a source is empty"
    )
    add(
        "--max-rejected-pct",
        type=float,
        default=100,
        help="hold back a fact that rejects more",
    )
    add(
        "--incremental",
        action="store_true",
        help="update the event facts without a reload",
    )
    add(
        "--after",
        type=date.fromisoformat,
        metavar="DATE",
        help="read only later deliveries",
    )
    add(
        "--run-id",
        help="the scheduler's name for this run, which is recorded with its deliveries",
    )

    add = add_command("deliveries", _deliveries, warehouse_args)
    add(
        "--set-aside",
        action="store_true",
        help="only those that were not wholly applied",
    )
    add(
        "--output",
        metavar="FOLDER",
        help="a new folder for the list; else its start is shown",
    )

    add = add_command("trace", _trace, warehouse_args)
    add("table", choices=[*_DIMENSIONS, *_FACTS])
    add("id", help="the record's id in its source")

    add = add_command("load", _load, source_args, warehouse_args, date_args)
    add("table", choices=[*_DIMENSIONS, *_FACTS])
    add(
        "--after",
        type=date.fromisoformat,
        metavar="DATE",
        help="upsert only later deliveries",
    )

    add = add_command("backfill", _backfill, source_args, warehouse_args, date_args)
    add(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="default: those with records set aside",
    )
    add("--tables", nargs="+", choices=_DIMENSIONS, default=[*_DIMENSIONS])

    add = add_command("export", _export, warehouse_args, export_args, date_args)
    add(
        "--calendar-order",
        action="store_true",
        help="sort months by date and not by name",
    )

    add = add_command("stream", _stream, warehouse_args)
    add(
        "--run-date",
        type=date.fromisoformat,
        metavar="DATE",
        help="default: each batch's day",
    )
    add("feed", choices=[*_FEEDS, "sales"])
    add("--landing", required=True, metavar="FOLDER")
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running and look again, as in '5 minutes'",
    )

    add = add_command("backup", _backup, source_args, date_args)
    add("--to", required=True, metavar="FOLDER")
    add("--tables", nargs="+", choices=NIGHTLY_NAMES, default=NIGHTLY_NAMES)

    add = add_command("publish", _publish, warehouse_args)
    add("--to", required=True, metavar="JDBC_URL")
    add(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON with user, password and the like",
    )
    add("--tables", nargs="+", choices=["dim_time", *_DIMENSIONS, *_FACTS])
    add("--if-exists", choices=SAVE_MODES, default="fail")

    add = add_command("run", _run, source_args, date_args)
    add("name", choices=discover_jobs(), metavar="name")
    add("--folder", help="keeps the tables, files and models that the job makes")
    add(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; else its start is shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coverhouse").setLevel(logging.INFO)
    try:
        return (
            options.handler(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except (MissingSourceError, FileNotFoundError, ValueError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")

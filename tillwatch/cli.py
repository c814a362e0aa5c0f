"""The command line: ``python -m tillwatch --help``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwatch import models, plans, streaming
from tillwatch.functions.dates import MINUTE
from tillwatch.operators.rules import AmountProbe, Rules, TwoCities
from tillwatch.plans import daily, intake
from tillwatch.plans.acceptance import MAX_LOST_SHARE, validate_deliveries
from tillwatch.plans.retention import archive_before
from tillwatch.plans.workspace import Locations
from tillwatch.schemas import MART
from tillwatch.session import build_session
from tillwatch.sources.export import export_csv, export_workbooks
from tillwatch.sources.landing import Landing
from tillwatch.sources.operational import JdbcSource, OperationalSource, Snapshots
from tillwatch.sources.tables import open_tables
from tillwatch.warehouse.lifecycle import (
    compact_transactions,
    create_warehouse,
    reset_warehouse,
    take_over,
)
from tillwatch.warehouse.mart import rebuild_report
from tillwatch.warehouse.store import Warehouse


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of ``(spark, data_dir)``, by name."""
    modules = (
        import_module(found.name)
        for package in (plans, streaming, models)
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _source(spark: SparkSession, args: argparse.Namespace) -> OperationalSource:
    if args.snapshots:
        return Snapshots(open_tables(spark, args.snapshots))
    return JdbcSource(spark, as_of=args.day, **json.loads(args.database.read_text()))


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(
        TwoCities(args.city_minutes * MINUTE),
        AmountProbe(args.probe_minutes * MINUTE, args.probe_length),
    )


def _add_threshold_arguments(options: argparse.ArgumentParser) -> None:
    thresholds = {
        "--city-minutes": (
            TwoCities.seconds // MINUTE,
            "a change of city in less time is an alert",
        ),
        "--probe-minutes": (
            AmountProbe.seconds // MINUTE,
            "a probe must be over in less time",
        ),
        "--probe-length": (
            AmountProbe.length,
            "the operations in a probe, the success included",
        ),
    }
    for name, (default, meaning) in thresholds.items():
        options.add_argument(
            name,
            type=int,
            default=default,
            metavar="N",
            help=f"{meaning} (default: {default})",
        )


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse, empty or on top of existing tables, whose transactions it stores by day."""
    if args.take_over:
        take_over(spark, args.root.warehouse, open_tables(spark, args.take_over))
        compact_transactions(spark, args.root.warehouse)
    else:
        create_warehouse(spark, args.root.warehouse)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, report, export and archive one business day."""
    print(
        daily.run_day(
            spark,
            args.root,
            _source(spark, args),
            args.day,
            _build_rules(args),
            args.describe,
        )
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work off every pending day in date order."""
    print(
        daily.catch_up(
            spark, args.root, _source(spark, args), _build_rules(args), args.describe
        )
    )


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Empty all tables and seed the watermarks."""
    reset_warehouse(spark, args.root.warehouse)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reset the warehouse and load all archived and pending days again."""
    print(
        daily.reset_and_replay(
            spark, args.root, _source(spark, args), _build_rules(args), args.describe
        )
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring each day's transactions together in one folder."""
    compact_transactions(spark, args.root.warehouse)


def _stale(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the warehouse no longer uses. Nothing is removed."""
    for folder in Warehouse(spark, args.root.warehouse).stale_folders():
        print(folder)


def _landing(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the files in the landing folder."""
    return intake.describe_landing(spark, Landing(spark, args.root.landing)).orderBy(
        "run_no", "kind"
    )


def _vet(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Judge the pending files, and move empty, misdated or truncated ones to the quarantine folder."""
    return validate_deliveries(spark, args.root, args.max_lost_share).orderBy(
        "business_date", "kind"
    )


def _retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move transactions and ended versions from before a day to the archive tables."""
    archive_before(Warehouse(spark, args.root.warehouse), args.before)


def _rebuild_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Judge the transactions that one day brought again, and replace their report."""
    warehouse = Warehouse(spark, args.root.warehouse)
    rebuild_report(warehouse, args.day, _build_rules(args))
    warehouse.publish()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the whole mart to a new folder."""
    export = export_workbooks if args.xlsx else export_csv
    export(Warehouse(spark, args.root.warehouse).read(MART), args.folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the warehouse's tables with Spark SQL."""
    Warehouse(spark, args.root.warehouse).register_views()
    return spark.sql(args.query)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job over a warehouse or a folder of tables."""
    job = jobs()[args.name]
    stores = "work_dir" in inspect.signature(job).parameters
    return job(spark, args.data_dir, **({"work_dir": args.work_dir} if stores else {}))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="A card warehouse and its fraud mart."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs.").set_defaults(action=None)

    def command(
        action: Callable,
        *,
        root: bool = True,
        judges: bool = False,
        result: bool = False,
    ):
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        if root:
            options.add_argument(
                "root",
                type=Locations.under,
                help="holds landing, archive, warehouse and export",
            )
        if judges:
            yesterday = date.today() - timedelta(1)
            options.add_argument(
                "--day",
                type=date.fromisoformat,
                default=yesterday,
                help="default: yesterday",
            )
            _add_threshold_arguments(options)
        if result:
            options.add_argument(
                "--out",
                help="write the whole result here as Parquet instead of showing its top",
            )
        return options

    command(_init).add_argument(
        "--take-over", metavar="DATA_DIR", help="facts and histories to go on from"
    )
    for load in (_run, _catch_up, _replay):
        options = command(load, judges=True)
        options.add_argument(
            "--describe",
            action="store_true",
            help="spell the event types out in the export",
        )
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--snapshots",
            metavar="DATA_DIR",
            help="dated copies of the operational tables",
        )
        source.add_argument(
            "--database",
            type=Path,
            metavar="JSON_FILE",
            help="JDBC options, and table names",
        )
    command(_reset)
    command(_compact)
    command(_stale)
    command(_landing, result=True)
    lost = (
        "the share of the known terminals that a list may lack (default: %(default)s)"
    )
    command(_vet, result=True).add_argument(
        "--max-lost-share", type=float, default=MAX_LOST_SHARE, help=lost
    )
    command(_retire).add_argument(
        "--before", type=date.fromisoformat, required=True, metavar="DAY"
    )
    command(_rebuild_report, judges=True)
    export = command(_export)
    export.add_argument("folder")
    export.add_argument("--xlsx", action="store_true", help="workbooks instead of CSV")
    command(_sql, result=True).add_argument("query")
    job = command(_job, root=False, result=True)
    job.add_argument("name", choices=jobs(), metavar="name")
    job.add_argument("data_dir")
    job.add_argument("--work-dir", help="where a job that stores tables keeps them")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in sorted(jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    result = args.action(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(50, truncate=False)

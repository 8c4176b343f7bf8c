"""Command-line entry points. Each processes what is there and stops, so any scheduler can run it."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace import plans
from millrace.errors import MillraceError
from millrace.plans.retail.customers import CustomerPipeline
from millrace.plans.retail.orders import CITIES, OrderPipeline
from millrace.plans.shop.activity import ActivityPipeline
from millrace.plans.shop.refresh import refresh_shop
from millrace.plans.students.feed import apply_change_feed
from millrace.plans.trackers.continuous import ContinuousPipeline
from millrace.plans.trackers.drift import load_saved_schema
from millrace.plans.trackers.layers import TrackerLayers
from millrace.plans.trackers.live import (
    REFRESH_INTERVAL,
    DeviceCounts,
    WindowedAverages,
)
from millrace.plans.trackers.readings import PATIENT_SCHEMA
from millrace.session import build_session
from millrace.sources.delimited import CsvFormat
from millrace.streaming.ingest import EXPORT_CSV, SPLITTABLE_CSV, ingest_files
from millrace.streaming.typed import ingest_typed
from millrace.tables import Table
from millrace.tables.copies import deep_copy, shallow_clone
from millrace.tables.layout import cluster, compact, suggest_target_file_bytes
from millrace.tables.retention import MIN_RETAIN_HOURS, expire_versions

log = logging.getLogger(__name__)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``millrace.plans`` that turn a folder of data sets into a result, by name."""
    found = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                found[name] = function
    return dict(sorted(found.items()))


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report over a folder of Parquet data sets."""
    result = discover_reports()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each new JSON or CSV file once into a bronze table."""
    options = {
        "max_files": args.max_files,
        **({"csv": _get_csv_format(args)} if args.format == "csv" else {}),
    }
    if args.infer_types:
        ingest_typed(
            args.source, args.format, Table(spark, args.table), args.progress, **options
        )
    else:
        hints = (
            load_saved_schema(Table(spark, args.saved_fields))
            if args.saved_fields
            else args.hints
        )
        ingest_files(
            args.source,
            args.format,
            Table(spark, args.table),
            args.progress,
            hints=hints,
            **options,
        )


def trackers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry new tracker files through bronze, silver and gold."""
    layers = TrackerLayers(spark, args.storage, args.database, _get_csv_format(args))
    layers.refresh(args.source, args.patient_files, args.label)
    layers.run_log().orderBy("run_no", ascending=False).show(1)


def trackers_two_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """The same where patients keep arriving too, publishing all tables in a database."""
    TrackerLayers(
        spark, args.storage, args.database, _get_csv_format(args)
    ).refresh_from_two_feeds(args.source)


def trackers_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the readings that were refused for their sign to silver."""
    TrackerLayers(spark, args.storage, csv=_get_csv_format(args)).repair_signs(
        args.patient_files
    )


def trackers_reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the tracker tables and their progress afresh."""
    print(TrackerLayers.reset(spark, args.storage).location)


def trackers_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the counts per device and the three-minute averages; with --every, keep doing so."""
    counts = DeviceCounts(spark, f"{args.storage}/devices")
    counts.append_readings(args.source, args.every)
    counts.count(args.every)
    WindowedAverages(spark, f"{args.storage}/averages").refresh(args.source, args.every)
    if args.every:
        spark.streams.awaitAnyTermination()


def trackers_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the tables bronze, silver and gold of a database by streaming SQL; with --every, keep doing so."""
    layers = ContinuousPipeline(spark, args.storage, args.database)
    layers.start(
        args.source,
        _get_csv_format(args).read(spark, args.patient_files, PATIENT_SCHEMA),
        args.every,
    )
    try:
        if args.every:
            spark.streams.awaitAnyTermination()
    finally:
        layers.stop()


def retail_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry new customer files through to counts per state."""
    CustomerPipeline(spark, args.storage, args.database, _get_csv_format(args)).refresh(
        args.source
    )


def retail_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry new order and customer files through to daily sales per city."""
    layers = OrderPipeline(
        spark, args.storage, args.cities, args.database, _get_csv_format(args)
    )
    layers.refresh(args.order_files, args.customer_files)


def shop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the shop's tables from history and apply the latest feeds."""
    refresh_shop(spark, args.data_dir, args.order_files, args.storage).show()


def active_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry the click history and new message files through to the number of users per day."""
    ActivityPipeline(spark, args.storage, args.database).refresh(
        args.message_files, spark.read.parquet(args.history)
    )


def students(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the deliveries of a Parquet change feed that the table does not hold yet."""
    apply_change_feed(spark.read.parquet(args.feed), Table(spark, args.table))


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the newest versions of a table."""
    Table(spark, args.table).history().drop("parameters").show(truncate=False)


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make an earlier version the newest one."""
    Table(spark, args.table).restore(args.version)


def optimize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table's small files, or rewrite it clustered by some columns."""
    table = Table(spark, args.table)
    target_bytes = args.target_bytes or suggest_target_file_bytes(table)
    if args.cluster_by:
        cluster(table, args.cluster_by, target_bytes)
    else:
        compact(table, target_bytes)


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that only old versions need; with --apply, those versions can no longer be read."""
    table = Table(spark, args.table)
    expiry = expire_versions(
        table,
        args.hours,
        dry_run=not args.apply,
        allow_short_retention=args.allow_short,
    )
    log.info(
        "%s %d versions",
        "expired" if args.apply else "would expire",
        len(expiry.versions),
    )
    log.info(
        "removed %d folders and left %d, which earlier runs wrote",
        len(expiry.removed),
        len(expiry.left),
    )
    for folder in expiry.left:
        print(folder)


def copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make or update an independent copy of a table; with --shallow, start a clone on its files."""
    (shallow_clone if args.shallow else deep_copy)(
        Table(spark, args.table), Table(spark, args.destination)
    )


def build_parser() -> argparse.ArgumentParser:
    """The commands and their arguments."""
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *arguments: str, multiline: bool | None = None
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in arguments:
            options.add_argument(name)
        if multiline is not None:
            about = "whether CSV fields may hold line breaks, so that files cannot be split (default: %(default)s)"
            options.add_argument(
                "--multiline",
                action=argparse.BooleanOptionalAction,
                default=multiline,
                help=about,
            )
        return options

    options = command(report)
    options.add_argument("name", choices=discover_reports(), metavar="name")
    options.add_argument("data_dir")
    options.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}"
        for name, run in discover_reports().items()
    )

    options = command(ingest, "source", "table", "progress", multiline=False)
    options.add_argument("--format", choices=("json", "csv"), default="json")
    types = options.add_mutually_exclusive_group()
    types.add_argument(
        "--hints",
        default="",
        help='column types, such as "time double"; other columns are text',
    )
    types.add_argument(
        "--saved-fields",
        metavar="TABLE",
        help="take the hints from a table of discovered fields",
    )
    types.add_argument(
        "--infer-types",
        action="store_true",
        help="infer every column's type from its first values",
    )
    options.add_argument("--max-files", type=int, help="files per batch")

    options = command(
        trackers, "source", "patient_files", "storage", "--database", multiline=True
    )
    options.add_argument(
        "--label", help="a name for the run in the log and the tables' histories"
    )
    command(trackers_two_feeds, "source", "storage", "database", multiline=True)
    command(trackers_repair, "patient_files", "storage", multiline=True)
    command(trackers_reset, "storage")
    for options in (
        command(trackers_live, "source", "storage"),
        command(
            trackers_sql,
            "source",
            "patient_files",
            "storage",
            "database",
            multiline=True,
        ),
    ):
        options.add_argument(
            "--every",
            nargs="?",
            const=REFRESH_INTERVAL,
            help=f"by default {REFRESH_INTERVAL}",
        )
    command(retail_customers, "source", "storage", "--database", multiline=True)
    options = command(
        retail_orders,
        "order_files",
        "customer_files",
        "storage",
        "--database",
        multiline=True,
    )
    options.add_argument("--cities", nargs="+", default=CITIES)
    command(shop, "data_dir", "order_files", "storage")
    command(active_users, "message_files", "history", "storage", "--database")
    command(students, "feed", "table")

    command(history, "table")
    command(restore, "table").add_argument("version", type=int)
    options = command(optimize, "table")
    options.add_argument("--target-bytes", type=int)
    options.add_argument("--cluster-by", nargs="+", metavar="COLUMN")
    options = command(expire, "table")
    options.add_argument(
        "--hours",
        type=float,
        default=MIN_RETAIN_HOURS,
        help="how long superseded versions are kept",
    )
    options.add_argument(
        "--allow-short",
        action="store_true",
        help=f"accept fewer than {MIN_RETAIN_HOURS} hours",
    )
    options.add_argument("--apply", action="store_true")
    command(copy, "table", "destination").add_argument("--shallow", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if the library refused it."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(f"millrace {args.run.__name__}"), args)
    except MillraceError as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def _get_csv_format(args: argparse.Namespace) -> CsvFormat:
    return EXPORT_CSV if args.multiline else SPLITTABLE_CSV

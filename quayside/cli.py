"""The command line: ``python -m quayside <command> --help`` describes each command."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside import settings
from quayside.batch.backfill import backfill
from quayside.batch.convert import convert_objects
from quayside.batch.load_by_key import load_by_key
from quayside.operators.routing import DEFAULT_VERSION, Layout
from quayside.plans import (
    consumers,
    csv_reading,
    ingestion,
    messages,
    publishing,
    registry,
    stewardship,
)
from quayside.sinks.catalog_lake import open_lake
from quayside.sinks.lake import Lake
from quayside.sinks.register import Register
from quayside.sources.file_store import FileStore
from quayside.sources.queue import FolderQueue
from quayside.sources.store import DialectDetectingStore, ObjectStore, landed
from quayside.streaming.consumer import RESTART_DELAY_SECONDS, run_with_restarts
from quayside.streaming.ingest import Ingest, IngestOptions, VersionedIngest
from quayside.streaming.intake import MessageIntake, read_raw_messages
from quayside.streaming.monitors import create_message_archive
from quayside.streaming.registration import Registration, sweep
from quayside.streaming.reload import FolderReload

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        consumers,
        csv_reading,
        ingestion,
        messages,
        publishing,
        registry,
        stewardship,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _store(lake: Lake, args: argparse.Namespace) -> ObjectStore:
    store = FileStore(lake.spark, args.store)
    if args.guess_dialects:
        store = DialectDetectingStore(
            lake.spark, store, lake.state_path("store", "skipped-titles")
        )
    return lake.private_copy(store)


def _consume_queue(
    lake: Lake, args: argparse.Namespace, run: Callable[[DataFrame, float | None], None]
) -> None:
    _run_stream(args, partial(run, FolderQueue(lake.spark, args.queue).stream()))


def _run_stream(args: argparse.Namespace, run: Callable[[float | None], None]) -> None:
    """Drain a stream, or with ``--follow`` keep consuming it and restart after every error."""
    run_with_restarts(
        lambda: run(args.follow), args.restart_delay, 0 if args.follow is None else None
    )


def _intake(lake: Lake, args: argparse.Namespace) -> None:
    """Give raw JSON notifications ids and times, and append them to the queue."""
    bodies = read_raw_messages(lake.spark, args.lines, args.files)
    _run_stream(
        args,
        partial(MessageIntake(lake, FolderQueue(lake.spark, args.queue)).run, bodies),
    )


def _ingest(lake: Lake, args: argparse.Namespace) -> None:
    """Publish each notified CSV file as a typed table, and announce the new tables."""
    options = IngestOptions(
        Layout(
            version=args.version,
            shared_bucket=args.shared_bucket,
            append_load_id=args.append_load_id,
        ),
        keep_staging=args.debug,
        delete_source=args.delete_source,
        overwrite=args.overwrite,
        strict=args.strict,
    )
    ingest = Ingest(lake, _store(lake, args), options)
    run = partial(ingest.run, batch_size=args.batch_size)
    if args.follow is None:
        _consume_queue(lake, args, run)
        ingest.announcer().run()
        ingest.ledger.read().groupBy("status").count().show()
    else:
        ingest.announcer().start(args.follow)
        _consume_queue(lake, args, run)


def _versions(lake: Lake, args: argparse.Namespace) -> None:
    """Publish each notified CSV file as a version of its table, named after its delivery folder."""
    ingest = VersionedIngest(lake, _store(lake, args), args.shared_bucket)
    _consume_queue(lake, args, partial(ingest.run, batch_size=args.batch_size))


def _register(lake: Lake, args: argparse.Namespace) -> None:
    """Add the eTag of each notified CSV file to the register."""
    _consume_queue(lake, args, Registration(lake, Register(lake)).run)


def _reload(lake: Lake, args: argparse.Namespace) -> None:
    """On each upload, rebuild the dataset's table from the whole notified folder."""
    _consume_queue(
        lake, args, FolderReload(lake, _store(lake, args), args.namespace).run
    )


def _archive(lake: Lake, args: argparse.Namespace) -> None:
    """Append every message to the archive."""
    _consume_queue(
        lake,
        args,
        lambda stream, follow: create_message_archive(lake, stream, args.run_no).run(
            follow
        ),
    )


def _sweep(lake: Lake, args: argparse.Namespace) -> None:
    """Send an upload message for each landed CSV file that the register lacks."""
    sent = sweep(
        _store(lake, args).listing(),
        Register(lake),
        FolderQueue(lake.spark, args.queue),
    )
    print(f"Sent {sent.count()} messages")


def _load(lake: Lake, args: argparse.Namespace) -> int:
    """Load one landed CSV file by its key into a new table."""
    outcome = load_by_key(
        lake, _store(lake, args), args.key, args.dataset, args.delete_source, args.debug
    )
    print(outcome.status, outcome.target_table or "")
    return int(outcome.status != "loaded")


def _convert(lake: Lake, args: argparse.Namespace) -> None:
    """Convert all landed CSV files to typed Parquet, and list them in the table conversions.latest."""
    store = _store(lake, args)
    converted = convert_objects(lake, store, landed(store.listing()), args.destination)
    lake.replace(converted, "conversions.latest").groupBy("status").count().show()


def _backfill(lake: Lake, args: argparse.Namespace) -> int:
    """Publish all landed deliveries of each feed as one typed table."""
    outcomes = backfill(lake, _store(lake, args))
    outcomes.orderBy("name").show(truncate=False)
    return int(not outcomes.where("status = 'failed'").isEmpty())


def _mount(lake: Lake, args: argparse.Namespace) -> None:
    """Enter a folder of CSV files in the catalog as one all-string table, without copying it."""
    lake.staging.mount_csv(args.table, args.folder, args.columns, args.delimiter)
    lake.staging.table(args.table).show()


def _recover(lake: Lake, args: argparse.Namespace) -> None:
    """Enter all published tables in the catalog, and optionally run a query on them."""
    tables = lake.recover().select("name", "location", "columns").orderBy("name")
    (lake.spark.sql(args.sql) if args.sql else tables).show(truncate=False)


def _export(lake: Lake, args: argparse.Namespace) -> None:
    """Copy a published table into another catalog or table format."""
    lake.export(args.table, args.target, args.provider)


def _job(lake: Lake, args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of input tables, and publish its result as reports.<job>."""
    lake.spark.conf.set(settings.LAKE_ROOT_CONF, lake.root)
    try:
        lake.replace(
            JOBS[args.name](lake.spark, args.data_dir), f"reports.{args.name}"
        ).show()
    finally:
        lake.spark.conf.unset(settings.LAKE_ROOT_CONF)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Turn landed CSV files into typed Spark tables."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--store",
        required=True,
        help="folder whose top-level folders are the store's buckets",
    )
    store.add_argument(
        "--guess-dialects",
        action="store_true",
        help="also guess titles, quoting and date formats",
    )
    queue = argparse.ArgumentParser(add_help=False)
    queue.add_argument(
        "--queue",
        required=True,
        help="folder in which notifications arrive as Parquet files",
    )
    stream = argparse.ArgumentParser(add_help=False, parents=[queue])
    stream.add_argument(
        "--follow",
        type=float,
        metavar="SECONDS",
        help="poll without end instead of draining once",
    )
    stream.add_argument(
        "--restart-delay", type=float, default=RESTART_DELAY_SECONDS, metavar="SECONDS"
    )
    bucket = argparse.ArgumentParser(add_help=False)
    bucket.add_argument(
        "--shared-bucket", action="store_true", help="put all datasets into one bucket"
    )
    bucket.add_argument(
        "--batch-size",
        type=int,
        metavar="N",
        help="handle at most this many messages at once",
    )
    load = argparse.ArgumentParser(add_help=False)
    load.add_argument(
        "--delete-source",
        action="store_true",
        help="mark a source deleted once it is published",
    )
    load.add_argument(
        "--debug",
        action="store_true",
        help="keep the staged Parquet copy and its table",
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.add_argument(
            "--lake",
            required=True,
            help="root folder of the tables and of the jobs' progress",
        )
        added.add_argument(
            "--catalog",
            help="a configured Spark catalog that is to create and commit the tables",
        )
        added.add_argument(
            "--format",
            default="parquet",
            help="table format, such as orc or, if installed, iceberg",
        )
        added.set_defaults(run=run)
        return added

    intake = command(_intake, stream)
    intake.add_argument(
        "--lines", metavar="FOLDER", help="folder of files with one message per line"
    )
    intake.add_argument(
        "--files", metavar="FOLDER", help="folder of files with one message each"
    )
    ingest = command(_ingest, store, stream, bucket, load)
    ingest.add_argument(
        "--version", default=DEFAULT_VERSION, help="suffix and folder of the tables"
    )
    ingest.add_argument(
        "--append-load-id",
        action="store_true",
        help="give each new content a table of its own",
    )
    ingest.add_argument(
        "--overwrite", action="store_true", help="let a later upload replace a table"
    )
    ingest.add_argument(
        "--strict", action="store_true", help="stop at a rejected message"
    )
    command(_versions, store, stream, bucket)
    command(_register, stream)
    command(_reload, store, stream).add_argument("--namespace", default="reloaded")
    command(_archive, stream).add_argument("--run-no", type=int, required=True)
    command(_sweep, store, queue)
    by_key = command(_load, store, load)
    by_key.add_argument("key", help="key of the file in the landing bucket")
    by_key.add_argument(
        "--dataset", help="start of the table's name; by default the key's folders"
    )
    command(_convert, store).add_argument("--destination", default="loading/converted")
    command(_backfill, store)
    mount = command(_mount)
    mount.add_argument("table", help="the new table, as <namespace>.<table>")
    mount.add_argument("folder", help="folder of CSV files that each have a header")
    mount.add_argument("columns", nargs="+", help="column names, bound by position")
    mount.add_argument("--delimiter", default=",")
    command(_recover).add_argument("--sql", help="a query to run on the tables")
    export = command(_export)
    export.add_argument("table", help="the published table, as <namespace>.<table>")
    export.add_argument(
        "target", help="the new table, as <catalog>.<namespace>.<table>"
    )
    export.add_argument(
        "--provider",
        required=True,
        help="table format, whose connector must be installed",
    )
    job = command(_job)
    job.add_argument(
        "name", choices=sorted(JOBS), metavar="job", help="one of: %(choices)s"
    )
    job.add_argument(
        "--data-dir",
        required=True,
        help="folder that holds the input tables as <name>.parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return (
        args.run(
            open_lake(settings.build_session(), args.lake, args.catalog, args.format),
            args,
        )
        or 0
    )

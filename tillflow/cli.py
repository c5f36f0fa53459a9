"""The command line. Options may also be read from a file, one per line, named as `@file`."""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession

from tillflow.ingest.producer import DEFAULT_PACE, BadExportError, publish_csv
from tillflow.maintenance.compaction import MAX_ROWS_PER_FILE, compact_folder
from tillflow.operators.staging import scratch_scope
from tillflow.plans.catalog import QUERIES
from tillflow.session import build_session
from tillflow.sources.country_folder import count_committed_rows
from tillflow.sources.exports import stream_exports
from tillflow.sources.topics import KAFKA_PACKAGE, FolderTopic, KafkaTopic, Topic
from tillflow.streaming.aggregates import HeavyProducts, HourlyRevenue, ProductDemand
from tillflow.streaming.enriching import (
    COMMIT_INTERVAL_SECONDS,
    start_enriching,
    start_enriching_with_dead_letters,
    start_reprocessing,
)
from tillflow.streaming.export_loader import FolderLoader
from tillflow.streaming.flows import VerificationError
from tillflow.streaming.job import AVAILABLE_NOW, CheckpointMismatchError, StreamingJob
from tillflow.streaming.lateness import LateLines
from tillflow.streaming.live_table import REFRESH_INTERVAL_SECONDS
from tillflow.streaming.positions import ConsumerGroup
from tillflow.streaming.prices import LatestPrices
from tillflow.streaming.resends import FirstSends
from tillflow.streaming.returns import CheckedReturns
from tillflow.streaming.sessions import CustomerSessions, InvoiceDeliveries
from tillflow.streaming.sql_consumer import (
    CHECKPOINT_INTERVAL_SECONDS,
    start_sql_consumer,
)

log = logging.getLogger(__name__)

LIVE_TABLES = {
    kind.name: kind
    for kind in (
        HourlyRevenue,
        ProductDemand,
        HeavyProducts,
        CustomerSessions,
        InvoiceDeliveries,
        FirstSends,
        CheckedReturns,
        LateLines,
        LatestPrices,
    )
}

# Faults that the operator can act on, reported without a traceback.
_EXPECTED_ERRORS = (
    BadExportError,
    CheckpointMismatchError,
    FileExistsError,
    FileNotFoundError,
    VerificationError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    if args.run is _list:
        _list()
        return 0
    packages = (
        {"spark.jars.packages": KAFKA_PACKAGE}
        if vars(args).get("bootstrap_servers")
        else {}
    )
    try:
        args.run(
            spark or build_session(f"tillflow-{args.command}", settings=packages), args
        )
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish CSV exports as Avro messages keyed by invoice, and print how many were sent."""
    with _trap_stop_signals() as stop:
        sent = publish_csv(
            spark,
            args.csv_path,
            _topic(args),
            batch_size=args.batch_size,
            delay=args.delay,
            chunks_per_release=args.chunks_per_release,
            quarantine=args.quarantine,
            strict=args.strict,
            checkpoint=args.checkpoint,
            stop=stop,
        )
    print(sent)


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the topic in Parquet by country, with invoice time and line total added."""
    job = start_enriching(
        spark,
        _topic(args),
        args.output,
        args.checkpoint,
        quarantine=args.quarantine,
        strict=args.strict,
        keep_position=args.keep_position,
        group=_get_consumer_group(args),
        interval=args.interval,
    )
    _await_termination(job)


def _route(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land only fully usable lines, and keep all other messages as dead letters."""
    places = (args.output, args.dead_letters, args.checkpoint)
    _await_termination(
        start_enriching_with_dead_letters(
            spark, _topic(args), *places, interval=args.interval
        )
    )


def _reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the topic again in a new output, from a point in time on."""
    places = (args.output, args.checkpoint)
    _await_termination(
        start_reprocessing(
            spark, _topic(args), args.since, *places, interval=args.interval
        )
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the topic unchanged in Parquet by country, through a SQL statement."""
    job = start_sql_consumer(
        spark,
        _topic(args),
        args.output,
        args.checkpoint,
        delay=args.delay,
        table=args.table,
        savepoint=args.from_savepoint,
        quarantine=args.quarantine,
        strict=args.strict,
        group=_get_consumer_group(args),
        progress=args.progress,
        interval=args.interval,
    )
    _await_termination(job)
    if args.savepoint:
        job.stop_with_savepoint(args.savepoint)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the number of committed rows in an output."""
    rows = count_committed_rows(spark, args.output)
    print(rows)
    if args.expect not in (None, rows):
        raise VerificationError(f"{args.output} holds {rows} rows, not {args.expect}")


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a result table current from the topic."""
    table = LIVE_TABLES[args.table](spark, args.output)
    _await_termination(
        table.start(_topic(args).stream(spark), args.checkpoint, interval=args.interval)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the exports that arrive in a folder, each content once, and keep a ledger."""
    loader = FolderLoader(spark, args.output)
    arrivals = stream_exports(spark, args.folder)
    _await_termination(loader.start(arrivals, args.checkpoint, interval=args.interval))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy an output of many small files into a new one of few large files."""
    compact_folder(
        spark, args.source, args.target, max_rows_per_file=args.max_rows_per_file
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables, and show or store its result."""
    query = QUERIES[args.name]
    if args.keep and "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} stores no table or model to keep")
    with scratch_scope(spark):
        result = query(
            spark, args.data_dir, **({"output": args.keep} if args.keep else {})
        )
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def _list() -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _topic(args: argparse.Namespace) -> Topic:
    if args.bootstrap_servers:
        return KafkaTopic(
            args.bootstrap_servers, args.topic, args.group_id, args.batch_limit
        )
    return FolderTopic(args.topic, max_files_per_batch=args.batch_limit)


def _get_consumer_group(args: argparse.Namespace) -> ConsumerGroup | None:
    return args.positions and ConsumerGroup(
        args.group_id or args.command, args.positions
    )


def _await_termination(job: StreamingJob) -> None:
    """Wait until the job ends or is asked to stop."""
    with _trap_stop_signals() as stop:
        while not job.wait(timeout=1):
            if stop.is_set():
                job.stop()


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """An event that Ctrl-C and SIGTERM set, instead of ending the process."""
    stop = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    handlers = {
        number: signal.signal(number, lambda *_: stop.set()) for number in signals
    }
    try:
        yield stop
    finally:
        for number, handler in handlers.items():
            signal.signal(number, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillflow", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *option_groups: argparse.ArgumentParser) -> Callable:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=option_groups
        )
        added.set_defaults(run=run)
        return added.add_argument

    topic, faults = _topic_options(), _fault_options()

    add = command(_publish, topic, faults)
    add("csv_path", help="a Latin-1 CSV file, a folder of them or a pattern")
    add(
        "--batch-size", type=int, default=DEFAULT_PACE.chunk_rows, help="rows per chunk"
    )
    add(
        "--delay",
        type=float,
        default=DEFAULT_PACE.pause_seconds,
        help="seconds between chunks",
    )
    add(
        "--chunks-per-release",
        type=int,
        default=1,
        help="chunks that fall due after each delay",
    )
    add(
        "--checkpoint",
        help="where to record progress, so that a stopped run can be resumed",
    )

    add = command(_enrich, topic, _stream_options(COMMIT_INTERVAL_SECONDS), faults)
    add("--keep-position", action="store_true", help="also store partition and offset")
    add("--positions", help="the table in which to store the group's read positions")

    add = command(_route, topic, _stream_options(COMMIT_INTERVAL_SECONDS))
    add(
        "--dead-letters",
        required=True,
        help="the Parquet folder for the other messages",
    )

    add = command(_reprocess, topic, _stream_options(COMMIT_INTERVAL_SECONDS))
    add(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="a send time, without zone",
    )

    add = command(_land, topic, _stream_options(CHECKPOINT_INTERVAL_SECONDS), faults)
    add("--delay", type=float, default=0.0, help="seconds to wait per row")
    add("--table", help="also declare the output in the catalog under this name")
    add("--positions", help="the table in which to store the group's read positions")
    add("--progress", help="the folder in which to record every batch")
    add("--savepoint", help="on stopping, keep a savepoint at this new path")
    add(
        "--from-savepoint",
        help="resume from this savepoint; the checkpoint must be new",
    )

    add = command(_verify)
    add("output", help="a folder partitioned by country")
    add("--expect", type=int, help="fail unless there are exactly this many rows")

    add = command(_live, topic, _stream_options(REFRESH_INTERVAL_SECONDS))
    add("table", choices=LIVE_TABLES)

    add = command(_load, _stream_options(REFRESH_INTERVAL_SECONDS))
    add("folder", help="where exports arrive")

    add = command(_compact)
    add("source", help="a folder partitioned by country, which is left as it is")
    add("target", help="a new folder")
    add("--max-rows-per-file", type=int, default=MAX_ROWS_PER_FILE)

    add = command(_query)
    add("name", choices=QUERIES, metavar="name", help="one of those that `list` prints")
    add("data_dir", help="the folder that holds the tables")
    add("--output", help="store the result in this new Parquet folder")
    add(
        "--keep",
        help="keep the topic, table or model that the query stores at this new path",
    )

    command(_list)
    return parser


def _topic_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument_group("topic").add_argument
    name = os.environ.get("KAFKA_TOPIC")
    add(
        "--topic",
        default=name,
        required=not name,
        help="a Kafka topic, or else a folder",
    )
    add("--bootstrap-servers", default=os.environ.get("KAFKA_BOOTSTRAP_SERVERS"))
    add("--group-id", default=os.environ.get("KAFKA_GROUP_ID"))
    add(
        "--batch-limit",
        type=int,
        help="most Kafka messages, or files, that a batch consumes",
    )
    return options


def _stream_options(interval: float) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument_group("stream").add_argument
    add("--output", required=True)
    add("--checkpoint", required=True, help="where progress is kept for restarts")
    add(
        "--interval",
        type=float,
        default=interval,
        help="seconds between commits (%(default)s)",
    )
    add(
        "--once",
        dest="interval",
        action="store_const",
        const=AVAILABLE_NOW,
        help="work off what is there now, then stop",
    )
    return options


def _fault_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument_group("bad data").add_argument
    add("--quarantine", help="the Parquet folder that takes what cannot be processed")
    add("--strict", action="store_true", help="fail on it instead")
    return options

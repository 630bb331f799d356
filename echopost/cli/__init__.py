"""Command-line interface. Master and resource settings come from spark-submit or the Spark configuration.

Each command takes a SparkSession and the parsed arguments, and returns a StreamingQuery if it leaves one running.
"""

import argparse
import inspect
import json
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from echopost.cli import deliver, ingest, observe, recover
from echopost.streaming.launch import ensure_no_late_rows_dropped, stopping

_POLL_SECONDS = 2


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using each handler's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="echopost", description="Timed re-delivery of JSON records on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (deliver, ingest, recover, observe):
        for name, (handler, *option_groups) in module.COMMANDS.items():
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
            )
            subparser.set_defaults(run=handler)
            for add_options in option_groups:
                add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own SparkSession."""
    args = build_parser().parse_args(argv)
    with SparkSession.builder.appName(
        f"echopost {args.command}"
    ).getOrCreate() as spark:
        run_command(spark, args)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. A stream runs until SIGINT or SIGTERM, or with ``--once`` until it has caught up."""
    if query := args.run(spark, args):
        with stopping(query), _shutdown_on_signal() as stop_requested:
            next_batch_id, done = 0, False
            while not done:
                done = query.awaitTermination(_POLL_SECONDS) or stop_requested.is_set()
                next_batch_id = _print_metrics(query, next_batch_id)
                ensure_no_late_rows_dropped(query)


def _print_metrics(query: StreamingQuery, next_batch_id: int) -> int:
    """Print a JSON line of metrics for each new micro-batch with output, and return the next batch id to report."""
    for progress in query.recentProgress:
        for metrics in progress.observedMetrics.values():
            if progress.batchId >= next_batch_id and any(metrics):
                print(
                    json.dumps({"batch": progress.batchId, **metrics.asDict()}),
                    flush=True,
                )
                next_batch_id = progress.batchId + 1
    return next_batch_id


@contextmanager
def _shutdown_on_signal() -> Iterator[threading.Event]:
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)

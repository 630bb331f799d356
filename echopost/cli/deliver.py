"""Commands that run the re-delivery service."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from echopost.cli import options
from echopost.operators.ordering import enforce_offset_order
from echopost.operators.schedule import resume
from echopost.plans import recovery
from echopost.plans.backfill import backfill, coalesced_backfill, deliver_recoverable
from echopost.plans.scheduled import ScheduledRedelivery
from echopost.policy import epoch_ms, now_ms
from echopost.sources import schemas
from echopost.sources.topics import Folder, Outlets
from echopost.streaming.coalesced import read_open_entries, start_coalescing_service
from echopost.streaming.feeds import wall_clock_feed
from echopost.streaming.replay import Replay
from echopost.streaming.service import read_pending, start_delay_queue, start_service


def serve(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Run the service using wall-clock time."""
    feed = wall_clock_feed(options.source(args).stream(spark), options.pace(args))
    policy, backlog = options.build_policy(args), None
    if args.take_over:
        changelogs = (
            Folder(path).read(spark, schemas.CHANGE) for path in args.take_over
        )
        backlog = recovery.take_over_stores(
            *changelogs, f"{args.checkpoint}/taken_over", now_ms(), policy
        )
    elif args.backlog:
        backlog = resume(
            Folder(args.backlog).read(spark, schemas.OPEN_ENTRY), now_ms(), policy
        )
    start_query = start_coalescing_service if args.coalesce else start_service
    return start_query(feed, _outlets(args), args.checkpoint, policy, backlog=backlog)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay stored records through the service using their recorded timestamps."""
    records_df = options.source(args).read(spark)
    replayer = Replay(
        records_df if args.any_order else enforce_offset_order(records_df),
        f"{args.checkpoint}/replay",
    )
    start_query = start_coalescing_service if args.coalesce else start_service
    replayer.play(
        start_query(
            replayer.feed(), _outlets(args), args.checkpoint, options.build_policy(args)
        )
    )


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the immediate and delayed copies of stored records in one batch, each with its send time."""
    job = coalesced_backfill if args.coalesce else backfill
    job(
        options.source(args).read(spark),
        options.outlets(args),
        options.build_policy(args),
    )


def drain(spark: SparkSession, args: Namespace) -> None:
    """Deliver recoverable payloads from the quarantine to their intended output."""
    deliver_recoverable(
        spark,
        options.outlets(args),
        Folder(args.recovered),
        now_ms(),
        options.build_policy(args),
    )


def run_scheduled(spark: SparkSession, args: Namespace) -> None:
    """Run one incremental batch: send records that have arrived or are due by the cutoff, and keep the rest pending."""
    job = ScheduledRedelivery(
        spark, options.outlets(args), args.state, options.build_policy(args)
    )
    job.run(options.source(args).read(spark), args.cutoff)


def delay(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Run a plain delay queue that emits each record once, unchanged, when it is due."""
    feed = wall_clock_feed(options.source(args).stream(spark), options.pace(args))
    return start_delay_queue(
        feed, options.output(args), args.checkpoint, options.build_policy(args)
    )


def pending(spark: SparkSession, args: Namespace) -> None:
    """List the delayed copies still pending in a service's checkpoint."""
    read_state = read_open_entries if args.coalesce else read_pending
    options.save_or_show(read_state(spark, args.checkpoint), args)


def _outlets(args: Namespace) -> Outlets:
    return options.outlets(args) if args.any_order else options.outlets(args).in_order()


def _add_coalesce_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--coalesce",
        action="store_true",
        help="equal payloads that wait together share a copy",
    )


def _add_takeover_args(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--backlog",
        metavar="FOLDER",
        help="what 'pending --save' wrote for a stopped service",
    )
    group.add_argument(
        "--take-over",
        nargs=2,
        metavar=("PAYLOADS", "SCHEDULES"),
        help="the changelogs of a stopped service's stores",
    )


def _add_schedule_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--state",
        required=True,
        metavar="FOLDER",
        help="the series' ledger and pending table",
    )
    parser.add_argument(
        "--cutoff",
        required=True,
        type=epoch_ms,
        metavar="TIME",
        help="ISO 8601; UTC by default",
    )


_add_recovered_arg = options.folder(
    "--recovered", "the topic that the recovered payloads pass through"
)

COMMANDS = {
    "serve": (
        serve,
        options.add_job,
        options.add_stream,
        _add_coalesce_arg,
        _add_takeover_args,
    ),
    "replay": (replay, options.add_job, options.add_checkpoint, _add_coalesce_arg),
    "backfill": (run_backfill, options.add_job, _add_coalesce_arg),
    "drain": (
        drain,
        options.add_outlets,
        _add_recovered_arg,
        options.add_connection,
        options.add_policy,
    ),
    "scheduled": (run_scheduled, options.add_job, _add_schedule_args),
    "delay": (
        delay,
        options.add_source,
        options.add_output,
        options.add_policy,
        options.add_stream,
    ),
    "pending": (pending, options.add_checkpoint, _add_coalesce_arg, options.add_report),
}

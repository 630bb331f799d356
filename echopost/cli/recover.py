"""Recovery commands for a service that kept its backlog in changelog-backed state stores."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from echopost.cli import options
from echopost.plans import recovery
from echopost.policy import epoch_ms, now_ms
from echopost.sources import schemas
from echopost.sources.topics import Folder
from echopost.streaming.consumers import start_store_mirror


def restore(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the backlog from the payload and schedule changelogs, quarantining entries that cannot be resumed."""
    changelogs = (
        Folder(path).read(spark, schemas.CHANGE)
        for path in (args.payloads, args.schedules)
    )
    recovery.restore_stores(
        *changelogs, args.backlog, args.set_aside, options.build_policy(args)
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Reschedule backlog entries that have no timer on any worker."""
    restored_df = recovery.read_restored(spark, args.backlog)
    timers_df = Folder(args.timers).read(spark, schemas.TIMER)
    recovery.resume_schedules(
        restored_df, timers_df, args.into, args.at, options.build_policy(args)
    )


def resend(spark: SparkSession, args: Namespace) -> None:
    """Send the missing delayed copy of payloads that were sent once and are no longer pending in the store."""
    sent_df = Folder(args.sent).read(spark, schemas.SENT_RECORD)
    changelog_df = Folder(args.payloads).read(spark, schemas.CHANGE)
    recovery.resend_missing_copies(
        sent_df, changelog_df, options.output(args), args.at, options.build_policy(args)
    )


def mirror(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream the payload store's changelog into a table of its current state."""
    changelog_df = Folder(args.payloads).stream(spark, schemas.CHANGE)
    return start_store_mirror(
        changelog_df, args.into, args.checkpoint, options.pace(args)
    )


def _add_point_in_time_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--at",
        type=epoch_ms,
        default=now_ms(),
        metavar="TIME",
        help="ISO 8601; default: now",
    )
    options.add_policy(parser)


_add_payloads_arg = options.folder("--payloads", "the changelog of the payload store")
_add_schedules_arg = options.folder(
    "--schedules", "the changelog of the schedule store"
)
_add_backlog_arg = options.folder("--backlog", "the complete entries")
_add_set_aside_arg = options.folder(
    "--set-aside", "the incomplete and unreadable entries"
)
_add_timers_arg = options.folder(
    "--timers", "the entries for which a worker holds a timer"
)
_add_sent_arg = options.folder("--sent", "the output topic as a consumer saw it")

COMMANDS = {
    "restore": (
        restore,
        _add_payloads_arg,
        _add_schedules_arg,
        _add_backlog_arg,
        _add_set_aside_arg,
        options.add_policy,
    ),
    "resume": (
        resume,
        _add_backlog_arg,
        _add_timers_arg,
        options.add_into,
        _add_point_in_time_args,
    ),
    "resend": (
        resend,
        _add_sent_arg,
        _add_payloads_arg,
        options.add_output,
        options.add_connection,
        _add_point_in_time_args,
    ),
    "mirror": (mirror, _add_payloads_arg, options.add_into, options.add_stream),
}

"""Commands that monitor and report on the service's input, output and logs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from echopost.cli import options
from echopost.functions import envelope
from echopost.plans.logs import load_logs
from echopost.queries import all_queries
from echopost.sources import schemas
from echopost.sources.hourly import HourlyTopic
from echopost.sources.topics import Folder
from echopost.streaming import consumers, monitors
from echopost.streaming.feeds import wall_clock_feed

_SECOND_COPY_KEY_PATTERNS = {
    "content": envelope.CONTENT_KEY,
    "decimal": envelope.DECIMAL_KEY,
}


def watch(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Monitor an input topic and write an archive, metrics or alerts to a folder."""
    records_df = options.source(args).stream(spark)
    policy = options.build_policy(args)
    trigger = options.pace(args)
    if args.job == "archive":
        return consumers.start_archive(records_df, args.into, args.checkpoint, trigger)
    if args.job == "lag":
        return monitors.start_lag_monitor(
            records_df, args.into, args.checkpoint, policy, pace=trigger
        )
    if args.job == "heavy-payloads":
        return monitors.start_heavy_payload_monitor(
            records_df, args.into, args.checkpoint, policy, pace=trigger
        )
    start_query = (
        monitors.start_reject_alerts
        if args.job == "rejects"
        else monitors.start_burst_watch
    )
    return start_query(
        wall_clock_feed(records_df, trigger), Folder(args.into), args.checkpoint, policy
    )


def consume(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Consume an output topic and write a deduplicated or hourly copy, current subscriptions or alerts to a folder."""
    sent_df = (
        options.source(args).stream(spark).withColumnRenamed("record_id", "sent_id")
    )
    sink = Folder(args.into)
    trigger = options.pace(args)
    key_pattern = _SECOND_COPY_KEY_PATTERNS[args.keys]
    if args.job == "subscriptions":
        return consumers.start_subscriptions(
            sent_df, args.into, args.checkpoint, trigger
        )
    if args.job == "hourly":
        return consumers.start_hourly_copy(
            sent_df,
            HourlyTopic(spark, args.into),
            args.checkpoint,
            trigger,
            args.retention,
        )
    if args.job == "dedupe":
        return consumers.start_deduplication(
            sent_df, sink, args.checkpoint, key_pattern, trigger
        )
    feed = wall_clock_feed(sent_df, trigger)
    policy = options.build_policy(args)
    return monitors.start_missing_copy_alerts(
        feed, sink, args.checkpoint, policy, key_pattern=key_pattern
    )


def logs(spark: SparkSession, args: Namespace) -> None:
    """Parse worker log lines into a table."""
    load_logs(Folder(args.lines).read(spark, schemas.LOG_LINE), Folder(args.into))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    options.save_or_show(all_queries()[args.name](spark, args.tables), args)


def _add_watch_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=["archive", "lag", "heavy-payloads", "rejects", "bursts"]
    )


def _add_consume_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=["dedupe", "hourly", "subscriptions", "missing-copies"]
    )
    parser.add_argument(
        "--retention",
        type=options.seconds,
        default="604800",
        metavar="SECONDS",
        help="for hourly",
    )
    parser.add_argument(
        "--keys",
        choices=_SECOND_COPY_KEY_PATTERNS,
        default="content",
        help="how second copies are keyed",
    )


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument("tables", metavar="FOLDER")


_STREAMING_OPTIONS = (
    options.add_source,
    options.add_into,
    options.add_policy,
    options.add_stream,
)

COMMANDS = {
    "watch": (watch, _add_watch_args, *_STREAMING_OPTIONS),
    "consume": (consume, _add_consume_args, *_STREAMING_OPTIONS),
    "logs": (logs, options.folder("--lines", "the raw log lines"), options.add_into),
    "query": (query, _add_query_args, options.add_report),
}

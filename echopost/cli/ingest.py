"""Commands that ingest and repair input records."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from echopost.cli import options
from echopost.plans import ingest
from echopost.plans.backfill import typed_backfill
from echopost.sources.topics import Folder


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish records, such as key:json lines, to a topic unchanged."""
    ingest.publish(options.source(args).read(spark), options.outlets(args))


def requests(spark: SparkSession, args: Namespace) -> None:
    """Publish typed requests as JSON records, or backfill their immediate and delayed copies into a typed table."""
    exports_df = spark.read.parquet(args.exports)
    output = options.output(args)
    if args.job == "publish":
        ingest.publish_requests(exports_df, output)
    elif isinstance(output, Folder):
        typed_backfill(exports_df, output, options.build_policy(args))
    else:
        raise SystemExit("a typed table must be a folder")


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Validate stored records, routing valid ones to the output and invalid ones to the quarantine."""
    ingest.quarantine_invalid(
        options.source(args).read(spark),
        options.outlets(args),
        options.build_policy(args),
    )


def redrive(spark: SparkSession, args: Namespace) -> None:
    """Republish payloads from records that were rejected only for being batched or double-encoded."""
    ingest.redrive(
        options.source(args).read(spark),
        options.outlets(args),
        options.build_policy(args),
    )


def _add_ingest_args(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=["publish", "backfill"])
    parser.add_argument(
        "--exports",
        required=True,
        metavar="FOLDER",
        help="Parquet files in the request schema",
    )


COMMANDS = {
    "publish": (publish, options.add_source, options.add_outlets),
    "requests": (
        requests,
        _add_ingest_args,
        options.add_output,
        options.add_connection,
        options.add_policy,
    ),
    "quarantine": (quarantine, options.add_job),
    "redrive": (redrive, options.add_job),
}

"""Shared CLI options. Each ``add_*`` function declares an option group, and the function after it reads the values."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from echopost.policy import DEFAULT_POLICY, Policy
from echopost.sources.kafka import KafkaTopic, read_connection_options
from echopost.sources.keyed_lines import KeyedLines
from echopost.sources.topics import Folder, Outlets, Topic
from echopost.streaming.launch import TRIGGER_AVAILABLE_NOW, TriggerConfig, every

_TOPIC_FORMATS_HELP = "a Parquet folder, json:FOLDER, orc:FOLDER or kafka:TOPIC"


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def folder(flag: str, help_text: str) -> Callable[[ArgumentParser], object]:
    """Return a function that adds a required folder option to a parser."""
    return lambda parser: parser.add_argument(
        flag, required=True, metavar="FOLDER", help=help_text
    )


add_checkpoint = folder("--checkpoint", "the stream's progress and state")
add_into = folder("--into", "where the result is kept")


def add_connection(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--connection",
        metavar="FILE",
        help="Kafka client settings, one name=value per line",
    )
    parser.add_argument(
        "--any-order",
        action="store_true",
        help="send in no fixed order, which saves a sort",
    )


def _parse_topic(spec: str, args: Namespace) -> Topic:
    scheme, _, name = spec.partition(":")
    if scheme == "kafka":
        return KafkaTopic(
            name,
            read_connection_options(args.connection) if args.connection else {},
            not args.any_order,
        )
    return Folder(name, scheme) if scheme in ("json", "orc") else Folder(spec)


def add_source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help=f"{_TOPIC_FORMATS_HELP}; or lines:FOLDER for key:json text files",
    )
    parser.add_argument(
        "--separator",
        default=":",
        help="what stands between key and value in text files",
    )
    add_connection(parser)


def source(args: Namespace) -> Topic | KeyedLines:
    scheme, _, name = args.source.partition(":")
    return (
        KeyedLines(name, args.separator)
        if scheme == "lines"
        else _parse_topic(args.source, args)
    )


def add_output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help=_TOPIC_FORMATS_HELP)


def output(args: Namespace) -> Topic:
    return _parse_topic(args.output, args)


def add_outlets(parser: ArgumentParser) -> None:
    add_output(parser)
    parser.add_argument(
        "--quarantine",
        required=True,
        help="where invalid records go, in the same forms",
    )


def outlets(args: Namespace) -> Outlets:
    return Outlets(output(args), _parse_topic(args.quarantine, args))


def add_policy(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--wait",
        type=seconds,
        default=DEFAULT_POLICY.wait,
        metavar="SECONDS",
        help="default: 60",
    )
    parser.add_argument(
        "--pointer",
        default=DEFAULT_POLICY.pointer,
        help="member to stamp; default: %(default)s",
    )
    parser.add_argument(
        "--value",
        type=json.loads,
        default=json.dumps(DEFAULT_POLICY.value),
        help="as JSON; default: %(default)s",
    )


def build_policy(args: Namespace) -> Policy:
    return Policy(args.wait, args.pointer, args.value)


def add_job(parser: ArgumentParser) -> None:
    """Add the source, output, quarantine and policy options."""
    add_source(parser)
    add_outlets(parser)
    add_policy(parser)


def add_stream(parser: ArgumentParser) -> None:
    add_checkpoint(parser)
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--every",
        type=seconds,
        default="1",
        metavar="SECONDS",
        help="time per micro-batch",
    )
    group.add_argument(
        "--once",
        action="store_true",
        help="stop when the source is read and what is due is sent",
    )


def pace(args: Namespace) -> TriggerConfig:
    return TRIGGER_AVAILABLE_NOW if args.once else every(args.every)


def add_report(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows to a new Parquet folder, not a preview",
    )


def save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=64)

"""Shared CLI options and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace, _SubParsersAction
from collections.abc import Callable
from datetime import date

from learnflow.sources.database import Database
from learnflow.sources.topics import (
    RECORDS_PER_FILE,
    TOPIC_PARTITIONS,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from learnflow.streaming.runner import BATCH_SECONDS, RATE_CAP, JobSettings

# Credentials come from the environment, which keeps them out of process lists and shell history.
DATABASE_ENV_VARS = {"user": "LEARNFLOW_DB_USER", "password": "LEARNFLOW_DB_PASSWORD"}

DEFAULT_HELP = "(default: %(default)s)"

Commands = _SubParsersAction


def add_command(
    subparsers: Commands, name: str, handler: Callable[[Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using its handler's docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=summary(handler), description=inspect.getdoc(handler)
    )
    parser.set_defaults(command=handler)
    return parser


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def add_topic_options(parser: ArgumentParser, default_topic: str | None) -> None:
    """Add the options for ``topic_from_args``; ``--topic`` is required if there is no default."""
    group = parser.add_argument_group("topic")
    location_group = group.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="Kafka brokers of the topic"
    )
    location_group.add_argument(
        "--topic-path", metavar="PATH", help="Parquet records instead of a broker"
    )
    group.add_argument(
        "--topic",
        default=default_topic,
        required=default_topic is None,
        help=f"its name {DEFAULT_HELP}",
    )
    group.add_argument(
        "--partitions",
        type=int,
        help=f"how many it has (default: ask the brokers; {TOPIC_PARTITIONS} in a folder)",
    )
    group.add_argument(
        "--records-per-file",
        type=int,
        default=RECORDS_PER_FILE,
        help=f"in a folder, where a batch is made of whole files {DEFAULT_HELP}",
    )
    add_key_value_option(group, "--kafka-option", "passed on to the Kafka connector")


def topic_from_args(
    args: Namespace, name: str | None = None, path: str | None = None
) -> Topic:
    """Build a Kafka or file-backed topic from ``args``, optionally overriding its name or path."""
    name = name or args.topic
    if args.brokers:
        return KafkaTopic(name, args.brokers, args.partitions, dict(args.kafka_option))
    num_partitions = args.partitions or TOPIC_PARTITIONS
    return FolderTopic(
        name, path or args.topic_path, num_partitions, args.records_per_file
    )


def add_job_options(
    parser: ArgumentParser, rate_cap: int = RATE_CAP, tables: bool = True
) -> None:
    """Add the options for ``settings_from_args``."""
    group = parser.add_argument_group("job")
    group.add_argument(
        "--tables", required=tables, metavar="FOLDER", help="where its tables lie"
    )
    group.add_argument(
        "--checkpoint", metavar="FOLDER", help="default: inside --tables"
    )
    group.add_argument(
        "--batch-seconds",
        type=float,
        default=BATCH_SECONDS,
        help=f"batch interval {DEFAULT_HELP}",
    )
    group.add_argument(
        "--rate-cap",
        type=int,
        default=rate_cap,
        help="most records per second and partition, 0 for no cap; it is kept as a total for the "
        f"topic, so a busy partition may use what others leave {DEFAULT_HELP}",
    )
    group.add_argument(
        "--drain", action="store_true", help="stop at the topic's present end"
    )
    group.add_argument(
        "--stop-marker",
        metavar="PATH",
        help="finish the batch and stop once this file exists",
    )


def settings_from_args(
    args: Namespace, database: Database | None = None
) -> JobSettings:
    """Build streaming job settings from ``args``."""
    return JobSettings(
        folder=args.tables,
        batch_seconds=args.batch_seconds,
        rate_cap=args.rate_cap or None,
        drain=args.drain,
        checkpoint=args.checkpoint,
        database=database,
    )


def add_consumer_group_options(parser: ArgumentParser, default_group: str) -> None:
    """Add the options for a job that tracks consumer group offsets."""
    group = parser.add_argument_group("stored offsets and totals")
    group.add_argument(
        "--group", default=default_group, help=f"the consumer group {DEFAULT_HELP}"
    )
    bootstrap_group = group.add_mutually_exclusive_group()
    bootstrap_group.add_argument(
        "--start-from",
        metavar="FOLDER",
        help="take them from this data folder on the first run",
    )
    bootstrap_group.add_argument(
        "--jdbc-url",
        metavar="URL",
        help="take them from this database on the first run, and keep it current; "
        f"credentials are read from {' and '.join(DATABASE_ENV_VARS.values())}",
    )
    add_key_value_option(group, "--jdbc-option", "passed on to the JDBC connector")


def database_from_args(args: Namespace) -> Database | None:
    """Build a ``Database`` from ``args``, or return None if no JDBC URL is given."""
    if args.jdbc_url is None:
        return None
    credentials = {
        key: os.environ[name]
        for key, name in DATABASE_ENV_VARS.items()
        if name in os.environ
    }
    return Database(args.jdbc_url, dict(args.jdbc_option) | credentials)


def add_archive_option(parser: ArgumentParser) -> None:
    """Add the option for the archive root directory shared by all topics."""
    parser.add_argument(
        "--archive", required=True, metavar="FOLDER", help="base of the archive"
    )


def add_key_value_option(parser: ArgumentParser, flag: str, description: str) -> None:
    """Add a repeatable ``NAME=VALUE`` option that is parsed into a list of pairs."""

    def parse_key_value(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not (name and separator):
            raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
        return name, value

    help_text = f"{description}; may be repeated"
    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def day(text: str) -> str:
    """Convert an ISO date, with or without dashes, to the partition format ``yyyyMMdd``."""
    return date.fromisoformat(text).strftime("%Y%m%d")

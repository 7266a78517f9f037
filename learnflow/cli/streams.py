"""CLI subcommands for streaming jobs that consume a topic until stopped."""

from __future__ import annotations

import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from learnflow import schemas
from learnflow.cli import options
from learnflow.cli.options import DEFAULT_HELP
from learnflow.operators.mastery import QUESTIONS_PER_POINT
from learnflow.session import build_session
from learnflow.sources.ip_ranges import read_ip_ranges
from learnflow.sources.topics import Topic
from learnflow.state.mirror import import_tables
from learnflow.state.tables import OFFSETS, resume_from
from learnflow.storage.files import Files
from learnflow.storage.store import Store, Table
from learnflow.storage.workspace import resolve_job_dir
from learnflow.streaming import (
    deduplicated_mastery,
    hourly_activity,
    hourly_funnel,
    ip_bursts,
    landing,
    mastery,
    milestones,
    page_sessions,
    pages,
    registrations,
    sliding_provinces,
    tail,
    video_progress,
    view_to_attempt,
)
from learnflow.streaming.runner import JobSettings, StreamJob

_POLL_SECONDS = 0.5


def add_commands(subparsers: options.Commands) -> None:
    """Register one subcommand per streaming job."""

    def add_stream_command(
        name: str, handler: Callable, topic: str | None, **job_options: int
    ) -> ArgumentParser:
        parser = options.add_command(subparsers, name, handler)
        options.add_topic_options(parser, topic)
        options.add_job_options(parser, **job_options)
        return parser

    parser = add_stream_command("mastery", _mastery, schemas.EXERCISE_TOPIC)
    options.add_consumer_group_options(parser, schemas.MASTERY_GROUP)
    _add_questions_per_point_option(parser)

    parser = add_stream_command("pages", _pages, schemas.PAGE_TOPIC)
    options.add_consumer_group_options(parser, schemas.PAGE_GROUP)
    _add_ip_ranges_option(parser)

    parser = add_stream_command("land", _land, None, rate_cap=landing.LANDING_RATE_CAP)
    options.add_consumer_group_options(parser, schemas.LANDING_GROUP)
    options.add_archive_option(parser)
    parser.add_argument(
        "--by-clock",
        action="store_true",
        help="file lines by the day they land, not arrive",
    )

    parser = add_stream_command(
        "registrations", _registrations, schemas.REGISTRATION_TOPIC
    )
    parser.add_argument(
        "--group", default=schemas.REGISTRATION_GROUP, help=DEFAULT_HELP
    )

    parser = add_stream_command("tail", _tail, schemas.EXERCISE_TOPIC, tables=False)
    parser.set_defaults(kafka_option=[("startingOffsets", "latest")])
    parser.add_argument(
        "--rows",
        type=int,
        default=tail.MAX_RECORDS_PER_SLOT,
        help=f"rows printed per slot {DEFAULT_HELP}",
    )

    parser = add_stream_command(
        "deduplicated-mastery", _deduplicated_mastery, schemas.EXERCISE_TOPIC
    )
    _add_questions_per_point_option(parser)

    add_stream_command("hourly-activity", _hourly_activity, schemas.EXERCISE_TOPIC)
    add_stream_command("milestones", _milestones, schemas.EXERCISE_TOPIC)
    add_stream_command("page-sessions", _page_sessions, schemas.PAGE_TOPIC)
    add_stream_command("video-progress", _video_progress, schemas.VIDEO_TOPIC)

    parser = add_stream_command("hourly-funnel", _hourly_funnel, schemas.PAGE_TOPIC)
    _add_max_lateness_option(parser)

    parser = add_stream_command("ip-bursts", _ip_bursts, schemas.PAGE_TOPIC)
    parser.add_argument(
        "--min-views",
        type=int,
        default=ip_bursts.MIN_BURST_VIEWS,
        help=f"in one minute {DEFAULT_HELP}",
    )
    _add_max_lateness_option(parser)

    parser = add_stream_command(
        "sliding-provinces", _sliding_provinces, schemas.PAGE_TOPIC
    )
    _add_ip_ranges_option(parser)
    _add_max_lateness_option(parser)

    parser = add_stream_command("view-to-attempt", _view_to_attempt, schemas.PAGE_TOPIC)
    parser.add_argument(
        "--exercise-topic", default=schemas.EXERCISE_TOPIC, help=DEFAULT_HELP
    )
    parser.add_argument(
        "--exercise-topic-path", metavar="PATH", help="goes with --topic-path"
    )
    _add_max_lateness_option(parser)


def run_until_stopped(job: StreamJob, stop_marker: str | None = None) -> None:
    """Wait for a job. On SIGINT, SIGTERM or a stop marker, stop after the current batch commits."""
    stop_requested = threading.Event()

    def stop_marker_exists() -> bool:
        return bool(stop_marker) and Files(job.store.spark, stop_marker).exists(
            stop_marker
        )

    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handler = signal.signal(signum, lambda *_: stop_requested.set())
            stack.callback(signal.signal, signum, previous_handler)
        while (
            job.query.isActive
            and not stop_requested.is_set()
            and not stop_marker_exists()
        ):
            stop_requested.wait(_POLL_SECONDS)
    if job.query.isActive:
        job.stop()
    job.wait()


def _mastery(args: Namespace) -> None:
    """Continuously update each learner's question history and mastery."""
    spark = build_session("mastery")
    settings = _bootstrap_job(spark, args, *mastery.STORED_TABLES)
    topic = options.topic_from_args(args)
    job = mastery.start_mastery(
        spark, topic, settings, args.group, args.questions_per_point
    )
    run_until_stopped(job, args.stop_marker)


def _pages(args: Namespace) -> None:
    """Maintain page totals, funnel rates, province totals and the top three provinces."""
    spark = build_session("pages")
    settings = _bootstrap_job(spark, args, *pages.STORED_TABLES)
    ip_ranges = read_ip_ranges(spark, args.ip_ranges)
    job = pages.start_pages(
        spark, options.topic_from_args(args), ip_ranges, settings, args.group
    )
    run_until_stopped(job, args.stop_marker)


def _land(args: Namespace) -> None:
    """Append a topic's raw lines to the archive as Snappy-compressed text partitioned by day."""
    spark = build_session(f"land {args.topic}")
    topic = options.topic_from_args(args)
    settings = _bootstrap_job(spark, args, OFFSETS)
    job = landing.start_landing(
        spark, topic, args.archive, settings, args.group, not args.by_clock
    )
    run_until_stopped(job, args.stop_marker)


def _registrations(args: Namespace) -> None:
    """Maintain daily and cumulative registration counts per app."""
    spark = build_session("registrations")
    topic = options.topic_from_args(args)
    settings = options.settings_from_args(args)
    job = registrations.start_registrations(spark, topic, settings, args.group)
    run_until_stopped(job, args.stop_marker)


def _tail(args: Namespace) -> None:
    """Print a topic's first values per three-second window without affecting consumer groups."""
    args.tables = args.tables or resolve_job_dir(build_session("tail"), "tail")
    _run_checkpointed_job(args, tail.start_console_tail, per_slot=args.rows)


def _deduplicated_mastery(args: Namespace) -> None:
    """Continuously update mastery, deduplicating resent answers."""
    start_job = deduplicated_mastery.start_deduplicated_mastery
    _run_checkpointed_job(args, start_job, questions_per_point=args.questions_per_point)


def _hourly_activity(args: Namespace) -> None:
    """Maintain attempt counts, learner counts and correct-answer rates per course and hour."""
    _run_checkpointed_job(args, hourly_activity.start_hourly_activity)


def _milestones(args: Namespace) -> None:
    """Record when learners reach 10, 20 and 30 questions for a knowledge point."""
    _run_checkpointed_job(args, milestones.start_milestones)


def _page_sessions(args: Namespace) -> None:
    """Maintain a table of page view sessions per device."""
    _run_checkpointed_job(args, page_sessions.start_page_sessions)


def _video_progress(args: Namespace) -> None:
    """Track watch progress per learner and video."""
    _run_checkpointed_job(args, video_progress.start_video_progress, line="msg_value")


def _hourly_funnel(args: Namespace) -> None:
    """Maintain hourly funnel counts and conversion rates."""
    _run_checkpointed_job(
        args, hourly_funnel.start_hourly_funnel, max_lateness=args.max_lateness
    )


def _ip_bursts(args: Namespace) -> None:
    """Flag IP addresses that generate a burst of page views within a minute."""
    start_job = ip_bursts.start_ip_bursts
    _run_checkpointed_job(
        args, start_job, min_views=args.min_views, max_lateness=args.max_lateness
    )


def _sliding_provinces(args: Namespace) -> None:
    """Track the top three provinces by traffic in each one-hour sliding window."""
    start_job = sliding_provinces.start_sliding_provinces
    ip_ranges = read_ip_ranges(build_session(start_job.__name__), args.ip_ranges)
    _run_checkpointed_job(
        args, start_job, ip_ranges=ip_ranges, max_lateness=args.max_lateness
    )


def _view_to_attempt(args: Namespace) -> None:
    """Join course page views to exercise attempts that follow within 30 minutes."""
    if args.topic_path and not args.exercise_topic_path:
        raise SystemExit("--topic-path needs --exercise-topic-path too")
    start_job = view_to_attempt.start_view_to_attempt
    exercise_topic = options.topic_from_args(
        args, args.exercise_topic, args.exercise_topic_path
    )
    exercises_df = _read_stream(build_session(start_job.__name__), exercise_topic, args)
    _run_checkpointed_job(
        args, start_job, exercises=exercises_df, max_lateness=args.max_lateness
    )


def _run_checkpointed_job(
    args: Namespace, start_job: Callable[..., StreamJob], **job_kwargs: object
) -> None:
    """Run a job that has no consumer group and resumes solely from its checkpoint."""
    records_df = _read_stream(
        build_session(start_job.__name__), options.topic_from_args(args), args
    )
    job = start_job(records_df, settings=options.settings_from_args(args), **job_kwargs)
    run_until_stopped(job, args.stop_marker)


def _read_stream(spark: SparkSession, topic: Topic, args: Namespace) -> DataFrame:
    return topic.stream(spark, batch_cap=options.settings_from_args(args).batch_cap)


def _bootstrap_job(spark: SparkSession, args: Namespace, *tables: Table) -> JobSettings:
    """Import missing tables from the configured source, if any, and return the job settings."""
    settings = options.settings_from_args(args, options.database_from_args(args))
    if settings.database:
        import_tables(Store(spark, settings.folder), settings.database, *tables)
    elif args.start_from:
        resume_from(spark, settings.folder, args.start_from, *tables)
    return settings


def _add_questions_per_point_option(parser: ArgumentParser) -> None:
    help_text = f"questions that complete a point {DEFAULT_HELP}"
    parser.add_argument(
        "--questions-per-point", type=int, default=QUESTIONS_PER_POINT, help=help_text
    )


def _add_ip_ranges_option(parser: ArgumentParser) -> None:
    help_text = "the address dictionary, as Parquet or as a .txt file"
    parser.add_argument("--ip-ranges", required=True, metavar="PATH", help=help_text)


def _add_max_lateness_option(parser: ArgumentParser) -> None:
    help_text = "such as '1 hour': forget older periods and ignore their stragglers (default: never)"
    parser.add_argument("--max-lateness", metavar="INTERVAL", help=help_text)

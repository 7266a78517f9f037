"""CLI subcommands for batch jobs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from learnflow import schemas
from learnflow.catalog import discover_jobs, get_job_parameters
from learnflow.cli import options
from learnflow.cli.options import DEFAULT_HELP
from learnflow.functions.times import wall_clock
from learnflow.plans.archive import audit_archive, compact_archive, reprocess_pages
from learnflow.plans.repair import repair_mastery
from learnflow.session import build_session
from learnflow.storage.archive import TARGET_FILE_BYTES, Archive
from learnflow.storage.store import Store
from learnflow.streaming.replay import ACKS, LogReplay, publish_logs

LOG_TOPICS = {
    "exercises": schemas.EXERCISE_TOPIC,
    "pages": schemas.PAGE_TOPIC,
    "videos": schemas.VIDEO_TOPIC,
    "registrations": schemas.REGISTRATION_TOPIC,
}


def add_commands(subparsers: options.Commands) -> None:
    """Register the subcommands for replay, archive maintenance, reports and table inspection."""
    for log_name, topic in LOG_TOPICS.items():
        parser = options.add_command(subparsers, f"replay-{log_name}", _replay)
        parser.add_argument("path", help="the log's text files")
        options.add_topic_options(parser, topic)
        acks_help = (
            f"who must acknowledge: -1 all replicas, 1 the leader {DEFAULT_HELP}"
        )
        parser.add_argument("--acks", default=ACKS[topic], help=acks_help)

    parser = options.add_command(subparsers, "compact", _compact)
    _add_archive_options(parser, topic=None)
    parser.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help=DEFAULT_HELP
    )
    _add_result_options(parser)

    parser = options.add_command(subparsers, "reprocess", _reprocess)
    _add_archive_options(parser, schemas.PAGE_TOPIC)
    parser.add_argument(
        "--tables", required=True, metavar="FOLDER", help="where the counts lie"
    )
    _add_result_options(parser)

    parser = options.add_command(subparsers, "audit", _audit)
    options.add_topic_options(parser, None)
    options.add_archive_option(parser)
    _add_day_range(parser)
    _add_result_options(parser)

    parser = options.add_command(subparsers, "repair", _repair_mastery)
    parser.add_argument("folder", help="where the stopped mastery job's tables lie")
    _add_result_options(parser)

    options.add_command(subparsers, "jobs", _list_jobs)

    parser = options.add_command(subparsers, "run", _run_job)
    parser.add_argument("job", help="a name that the command 'jobs' lists")
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    options.add_key_value_option(
        parser, "--set", "a parameter of the job, such as output=FOLDER"
    )
    _add_result_options(parser)

    parser = options.add_command(subparsers, "table", _show_table)
    parser.add_argument("folder", help="where a job's tables lie")
    parser.add_argument("name", nargs="?", help="leave out to list the tables")
    _add_result_options(parser)

    parser = options.add_command(subparsers, "leftovers", _list_obsolete_dirs)
    parser.add_argument("folder", help="where a job's tables lie")


def _replay(args: Namespace) -> None:
    """Publish a log's text files to its topic, one message per line."""
    replay = LogReplay(args.path, options.topic_from_args(args), args.acks)
    publish_logs(build_session(f"replay {args.topic}"), [replay])


def _compact(args: Namespace) -> None:
    """Compact small files in the archive's daily partitions."""
    archive = Archive(build_session("compact"), args.archive, args.topic)
    _output_result(
        compact_archive(archive, args.target_bytes, args.first_day, args.last_day), args
    )


def _reprocess(args: Namespace) -> None:
    """Rebuild daily page counts from the archive for a date range."""
    spark = build_session("reprocess")
    archive = Archive(spark, args.archive, args.topic)
    store = Store(spark, args.tables)
    _output_result(reprocess_pages(archive, store, args.first_day, args.last_day), args)


def _audit(args: Namespace) -> None:
    """Reconcile a topic with its archive, counting unmatched lines per day."""
    spark = build_session("audit")
    day_range = args.first_day, args.last_day
    archive_df = Archive(spark, args.archive, args.topic).read(*day_range)
    _output_result(
        audit_archive(
            archive_df, options.topic_from_args(args).read(spark), *day_range
        ),
        args,
    )


def _repair_mastery(args: Namespace) -> None:
    """Repair mastery rows that are inconsistent with their question history or the formulas."""
    outcomes_df = repair_mastery(
        Store(build_session("repair"), args.folder), wall_clock()
    )
    _output_result(outcomes_df.filter("outcome != 'kept'"), args)


def _list_jobs(_: Namespace) -> None:
    """List the jobs available to 'run', with their parameters."""
    for name, job in discover_jobs().items():
        parameters = ", ".join(
            f"{key}={value}" for key, value in get_job_parameters(job).items()
        )
        print(f"{name}({parameters})\n    {options.summary(job)}")


def _run_job(args: Namespace) -> None:
    """Run a report, model or catch-up job on the tables in a data directory."""
    job = discover_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"there is no job {args.job}; the command 'jobs' lists them")
    defaults, parameters = get_job_parameters(job), {}
    for name, value in args.set:
        if name not in defaults:
            raise SystemExit(f"{args.job} has no parameter {name}")
        parameters[name] = (
            value if defaults[name] is None else type(defaults[name])(value)
        )
    _output_result(job(build_session(args.job), args.data, **parameters), args)


def _show_table(args: Namespace) -> None:
    """Show or export a table that a job maintains."""
    snapshot = Store(build_session("table"), args.folder).snapshot()
    if args.name is None:
        print(*sorted(snapshot.tables), sep="\n")
    elif args.name in snapshot.tables:
        _output_result(snapshot.read(snapshot.tables[args.name]), args)
    else:
        raise SystemExit(f"{args.folder} has no table {args.name}")


def _list_obsolete_dirs(args: Namespace) -> None:
    """List the directories that a stopped job's tables no longer need."""
    print(*Store(build_session("leftovers"), args.folder).unused_folders(), sep="\n")


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help=f"else print so many rows {DEFAULT_HELP}"
    )


def _add_archive_options(parser: ArgumentParser, topic: str | None) -> None:
    options.add_archive_option(parser)
    parser.add_argument(
        "--topic", default=topic, required=topic is None, help=DEFAULT_HELP
    )
    _add_day_range(parser)


def _add_day_range(parser: ArgumentParser) -> None:
    parser.add_argument("--first-day", type=options.day, help="default: the earliest")
    parser.add_argument(
        "--last-day", type=options.day, help="included; default: the latest"
    )

"""Run streaming jobs, reports and maintenance tasks on the school's event logs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from learnflow.cli import batch, streams


def build_parser() -> ArgumentParser:
    """Build the CLI parser; each subcommand sets ``command`` to its handler."""
    parser = ArgumentParser(
        prog="learnflow",
        description=__doc__,
        epilog="Write @FILE to read further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    streams.add_commands(subparsers)
    batch.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("learnflow").setLevel(logging.INFO)
    args.command(args)

"""CLI entry point. Run with ``python -m newsmill <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from newsmill.cli.commands import COMMANDS, DataQualityError
from newsmill.cli.options import OBJECT_STORE
from newsmill.periods import MonthRange
from newsmill.plans.catch_up import ScorerMismatchError
from newsmill.plans.ingest import NoLoadableFilesError
from newsmill.serving.lookup import DatasetNotFoundError
from newsmill.session import ObjectStoreConfig, build_session

# Usage errors exit with 2; all other failures exit with 1.
EXIT_CODES = {
    NoLoadableFilesError: 3,
    DatasetNotFoundError: 4,
    DataQualityError: 5,
    ScorerMismatchError: 6,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="newsmill", description=sys.modules["newsmill"].__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in (*options, OBJECT_STORE):
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Options are validated before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        store_config = ObjectStoreConfig(
            args.s3_endpoint, args.s3_access_key, args.s3_secret_key
        )
        if "start" in args:
            args.months = MonthRange(args.start, args.end)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsmill").setLevel(logging.INFO)
    try:
        args.run(build_session(f"newsmill {args.command}", store_config), args)
    except tuple(EXIT_CODES) as error:
        print(f"newsmill {args.command}: {error}", file=sys.stderr)
        return EXIT_CODES[type(error)]
    return 0

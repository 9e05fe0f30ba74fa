"""Shared CLI options and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from newsmill.models.sentiment import SentimentModel
from newsmill.operators.scoring import Lexicon, Scorer, neutral_scorer, python_scorer
from newsmill.periods import Month
from newsmill.sources.dumps import LAYOUTS
from newsmill.storage.lake import Lake

Option = Callable[[Any], object]
"""A callable that adds arguments to an ``argparse`` parser or group."""

_MAX_DISPLAY_ROWS = 100


def option(*flags: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def combine_options(*options: Option) -> Option:
    return lambda parser: [add_option(parser) for add_option in options]


def mutually_exclusive(*options: Option, required: bool = False) -> Option:
    return lambda parser: combine_options(*options)(
        parser.add_mutually_exclusive_group(required=required)
    )


def month(text: str) -> Month:
    try:
        return Month.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def count(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


SOURCE = option(
    "--source", required=True, help="the files to read: a path or a quoted wildcard"
)
TARGET = option("--target", required=True, help="the root of the raw zone")
OUTPUT = option(
    "--output", help="a new folder for the result, as Parquet; by default it is shown"
)
LAYOUT = option(
    "--layout",
    choices=LAYOUTS,
    default="auto",
    help="how the dumps are written; auto takes .jsonl and .ndjson as lines, others as arrays",
)
LAKE = combine_options(
    option("--lake", required=True, help="the folder that holds the zones"),
    option("--raw", help="the root of the raw zone, if it is not LAKE/raw"),
)
RANGE = combine_options(
    option(
        "--start", type=month, help="the first month, YYYY-MM; by default the earliest"
    ),
    option("--end", type=month, help="the last month, YYYY-MM; by default the latest"),
)
SCORER = mutually_exclusive(
    option(
        "--lexicon", help="score with this Parquet table of language, token and weight"
    ),
    option("--model", help="score with this saved sentiment model"),
    option(
        "--scorer",
        metavar="MODULE:FUNCTION",
        help="score with a function of one headline",
    ),
)
OBJECT_STORE = combine_options(
    option("--s3-endpoint", help="the address of the object store behind s3a:// paths"),
    option("--s3-access-key"),
    option("--s3-secret-key"),
)


def build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.raw)


def build_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.lexicon:
        return Lexicon(spark.read.parquet(args.lexicon))
    if args.model:
        return SentimentModel.load(args.model)
    return (
        python_scorer(pkgutil.resolve_name(args.scorer))
        if args.scorer
        else neutral_scorer
    )


def write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    """Write ``df`` as Parquet to ``--output`` if set; otherwise show its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)

"""Row-level transformations from source articles to cleaned articles. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import NumericType, StringType

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.text import headline, is_usable, normalise
from newsmill.functions.times import (
    from_epoch_seconds,
    month_keys,
    parse_time,
    quarter_of,
)
from newsmill.schema import (
    RAW_COLUMNS,
    TIME_FIELDS,
    conform_to_schema,
    quote_identifier,
)


class MissingTimeFieldError(ValueError):
    """Raised when the input has no recognised publication time field."""


def find_time_column(columns: Sequence[str]) -> str:
    """Return the highest-priority time column in ``columns``, preserving its original case."""
    priorities = {name.lower(): priority for priority, name in enumerate(TIME_FIELDS)}
    matches = [
        (priorities[column.lower()], column)
        for column in columns
        if column.lower() in priorities
    ]
    if not matches:
        raise MissingTimeFieldError(
            f"no time column among {list(columns)}; expected one of {TIME_FIELDS}"
        )
    return min(matches)[1]


def with_publication_time(articles: DataFrame, column: str | None = None) -> DataFrame:
    """Add ``published_ts`` and its ``year`` and ``month``, all null where the time is invalid.

    If ``column`` is omitted, it is detected by name. It may contain timestamp strings, epoch
    seconds, dates or timestamps.
    """
    column = column or find_time_column(articles.columns)
    value = col(quote_identifier(column))
    data_type = articles.schema[column].dataType
    if isinstance(data_type, StringType):
        timestamp = parse_time(value)
    elif isinstance(data_type, NumericType):
        timestamp = from_epoch_seconds(value)
    else:
        timestamp = value.try_cast("timestamp")
    return articles.withColumn("published_ts", evaluate_once(timestamp)).withColumns(
        month_keys("published_ts")
    )


def filter_valid_publication_times(
    articles: DataFrame, column: str | None = None
) -> DataFrame:
    """Return the articles with a valid publication time, ready for the raw zone."""
    return with_publication_time(articles, column).filter("published_ts IS NOT NULL")


def collected_between(start: str | None = None, end: str | None = None) -> Column:
    """Return a predicate for articles collected in the date range ``[start, end)``.

    Invalid collection times evaluate to false rather than null, so negating the predicate selects
    all remaining rows.
    """
    collected_ts = parse_time(col("collected_at"))
    in_range = lit(True) if start or end else collected_ts.isNotNull()
    if start:
        in_range &= collected_ts >= lit(start).cast("timestamp")
    if end:
        in_range &= collected_ts < lit(end).cast("timestamp")
    return coalesce(in_range, lit(False))


def to_raw_schema(
    articles: DataFrame, origin: str, also: Sequence[str] = ()
) -> DataFrame:
    """Conform articles with a ``published_ts`` to the raw zone schema shared by all origins.

    Extra columns are dropped unless listed in ``also``.
    """
    conformed_df = conform_to_schema(
        articles.withColumn("origin", lit(origin)), RAW_COLUMNS
    )
    return conformed_df.selectExpr(*RAW_COLUMNS, *also).withColumns(
        month_keys("published_ts")
    )


def clean_headlines(articles: DataFrame, keep_marks: bool = False) -> DataFrame:
    """Add ``clean_headline`` and drop the articles for which it would be empty."""
    text = headline()
    return articles.filter(is_usable(text)).withColumn(
        "clean_headline", normalise(text, keep_marks)
    )


def with_quarter(df: DataFrame) -> DataFrame:
    """Add ``quarter``, derived from the ``month`` partition column to avoid reading timestamps."""
    return df.withColumn("quarter", quarter_of(col("month")))

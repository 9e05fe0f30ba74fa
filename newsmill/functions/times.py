"""Convert publication times in various formats to UTC timestamps and partition keys.

Invalid input returns null and never fails a job. The session time zone must be UTC, as set by
:func:`newsmill.session.configure`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    format_string,
    lit,
    replace,
    timestamp_seconds,
    when,
    year,
)

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_DASHED_SUFFIX = (
    rf"-\d\d?-\d\d?(?:[T ]{_TIME_OF_DAY}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)?)?"
)
_SLASHED_SUFFIX = rf"/\d\d/\d\d {_TIME_OF_DAY}"
_TIMESTAMP_PATTERN = rf"\A *{_YEAR}(?:{_DASHED_SUFFIX}|{_SLASHED_SUFFIX}) *\z"
_EXPORT_TIMESTAMP_PATTERN = rf"\A{_YEAR}-\d\d-\d\dT{_TIME_OF_DAY}Z\z"

# Inclusive bounds of the years 1 to 9999, in Unix epoch seconds.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_time(text: Column) -> Column:
    """Parse a timestamp string, returning null if it is invalid.

    Two formats are accepted, ignoring surrounding spaces: ``YYYY/MM/DD HH:MM:SS``, and ``YYYY-M-D``
    alone or followed by ``T`` or a space, ``HH:MM:SS``, an optional fraction of up to six digits
    and an optional ``Z`` or offset. The time zone defaults to UTC and the time to midnight.

    A regex validates the format and a single cast validates the date. This is much cheaper than
    trying each format in turn, where every failed attempt throws an exception.
    """
    dashed = replace(text, lit("/"), lit("-"))
    return when(text.rlike(_TIMESTAMP_PATTERN), dashed.try_cast("timestamp"))


def parse_export_time(text: Column) -> Column:
    """Parse a timestamp in the exact format ``YYYY-MM-DDTHH:MM:SSZ``, or return null."""
    return when(text.rlike(_EXPORT_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_export_time(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp. Return null outside the years 1 to 9999."""
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))


def month_keys(timestamp: Column | str) -> dict[str, Column]:
    """Return a timestamp's ``year`` and ``month`` columns as a mapping for ``withColumns``."""
    return {"year": year(timestamp), "month": F.month(timestamp)}


def month_index(timestamp: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(timestamp) * 12 + F.month(timestamp)


def quarter_of(month: Column) -> Column:
    """Return the quarter (1 to 4) for a month number."""
    return ((month + 2) / 3).cast("int")


def month_partition_path(timestamp: Column) -> Column:
    """Return the partition path ``year=YYYY/month=MM``, or null if the timestamp is null."""
    partition_path = format_string(
        "year=%04d/month=%02d", year(timestamp), F.month(timestamp)
    )
    return when(timestamp.isNotNull(), partition_path)

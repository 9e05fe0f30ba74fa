"""Gap-based sessionization of events that scales to heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, unix_micros

from newsmill.operators.groups import bounds, with_group_min


def aggregate_bucket_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *measures: Column,
) -> DataFrame:
    """Aggregate events into one span (``span_start`` to ``span_end``) per key and ``slot``.

    A ``slot`` is a time bucket of width ``gap``, so a key's events in it belong to one session.
    Each key produces at most one row per bucket, regardless of its event count.
    """
    return events.groupBy(*keys, _bucket_start(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("span_start"),
        F.max(time_col).alias("span_end"),
        *measures,
    )


def assign_session_ids(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``run``, a per-key session ID that increments after inactivity longer than ``gap``."""
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    max_prior_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "_after_pause", col("span_start") > max_prior_end + lit(gap)
    )
    return flagged_df.withColumn("run", count_if("_after_pause").over(window)).drop(
        "_after_pause"
    )


def with_session_min(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, column: str
) -> DataFrame:
    """Add ``least``: the minimum of ``column`` within each event's key and session.

    ``events`` is read twice, so materialize it first if it is expensive to compute.
    """
    session_window = Window.partitionBy(*keys, "run")
    spans = aggregate_bucket_spans(events, keys, time_col, gap, *bounds(column))
    session_bounds = assign_session_ids(spans, keys, gap).withColumns(
        {
            "least": F.min("least").over(session_window),
            "greatest": F.max("greatest").over(session_window),
        }
    )
    bucketed_events = events.withColumn("slot", _bucket_start(time_col, gap))
    return with_group_min(
        bucketed_events, session_bounds, [*keys, "slot"], column
    ).drop("slot")


def _bucket_start(time_col: str, gap: timedelta) -> Column:
    """Floor a timestamp to the start of its bucket of width ``gap``, in epoch microseconds."""
    micros = unix_micros(time_col)
    return micros - pmod(micros, lit(gap // timedelta(microseconds=1)))

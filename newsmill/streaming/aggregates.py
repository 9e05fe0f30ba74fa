"""Streaming jobs that incrementally update aggregate tables.

Each micro-batch is aggregated separately and then merged into the affected partitions. The merge
is associative, so results do not depend on message order or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    date_trunc,
    expr,
    lit,
    to_date,
    when,
    window,
)

from newsmill.functions.text import headline, is_usable
from newsmill.functions.times import month_keys
from newsmill.operators.aggregates import (
    BY_SOURCE,
    article_count,
    avg_sentiment,
    quarterly_sentiment,
)
from newsmill.operators.cleaning import to_raw_schema
from newsmill.operators.scoring import Scorer, neutral_scorer
from newsmill.operators.spans import assign_session_ids, aggregate_bucket_spans
from newsmill.periods import Month, MonthRange, Quarter
from newsmill.plans.clean import enrich
from newsmill.schema import CURATED_COLUMNS, RAW_COLUMNS
from newsmill.storage.lake import Lake
from newsmill.storage.scratch import cached, materialize_with_metrics
from newsmill.storage.tables import PartitionedTable
from newsmill.streaming.jobs import FeedBatch, FeedJob

# Merging averages requires the number of scores in each one as a weight.
_SENTIMENT_COLUMNS = {
    "article_count": "bigint",
    "avg_sentiment": "double",
    "scored_count": "bigint",
}
_SCORED_COUNT = "count(sentiment_score) AS scored_count"


def merge_totals(
    table: PartitionedTable,
    step_id: str,
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
) -> None:
    """Merge the batch totals in ``df`` into the stored totals by ``keys``, once per ``step_id``."""
    df, metrics = materialize_with_metrics(df, periods=collect_set(array(*table.keys)))
    scope = {table.period(*period) for period in metrics["periods"]}
    combined_df = table.read(scope).unionByName(df)
    table.rewrite_once(
        step_id, combined_df.groupBy(*table.keys, *keys).agg(*agg_exprs), scope
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _merged_sentiment() -> list[Column]:
    # Quarters written by a batch job have no scored_count, so fall back to article_count.
    weight = "if(avg_sentiment IS NULL, 0, coalesce(scored_count, article_count))"
    return [
        *_sum_columns("article_count"),
        expr(
            f"try_divide(sum(avg_sentiment * {weight}), sum({weight})) AS avg_sentiment"
        ),
        expr(f"sum({weight}) AS scored_count"),
    ]


class QuarterlyTotals(FeedJob):
    """Maintains the curated zone's counts and mean sentiment. Late data is always accepted."""

    name = "quarterly-totals"

    def __init__(self, lake: Lake, scorer: Scorer = neutral_scorer) -> None:
        super().__init__(lake)
        self.scorer = scorer
        columns = {**CURATED_COLUMNS, **_SENTIMENT_COLUMNS}
        self.table = PartitionedTable(
            lake.spark, lake.curated.root.path, Quarter, columns
        )

    def update(self, batch: FeedBatch) -> None:
        scored_df = enrich(batch.articles, self.scorer)
        totals_df = quarterly_sentiment(scored_df, measures=[expr(_SCORED_COUNT)])
        merge_totals(self.table, batch.step, totals_df, BY_SOURCE, *_merged_sentiment())


class SlidingSentiment(FeedJob):
    """Maintains counts and mean sentiment per category over sliding publication time windows."""

    name = "sliding-sentiment"

    def __init__(
        self,
        lake: Lake,
        scorer: Scorer = neutral_scorer,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(lake)
        self.scorer = scorer
        self._window = window("published_ts", length, slide)
        self._keys = {
            "window_start": "timestamp",
            "window_end": "timestamp",
            "category": "string",
        }
        self.table = lake.table(
            "sliding_sentiment", Month, {**self._keys, **_SENTIMENT_COLUMNS}
        )

    def update(self, batch: FeedBatch) -> None:
        totals_df = (
            enrich(batch.articles, self.scorer)
            .groupBy(self._window, "category")
            .agg(article_count(), avg_sentiment(), expr(_SCORED_COUNT))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .withColumns(month_keys("window_start"))
            .drop("window")
        )
        merge_totals(
            self.table, batch.step, totals_df, list(self._keys), *_merged_sentiment()
        )


class HourlyCounts(FeedJob):
    """Counts on-time articles per publication hour and language.

    Articles received before their publication time, or more than ``max_delay`` after it, are
    routed to the ``set_aside`` table in the raw schema so that the monthly run can process them.
    """

    name = "hourly-counts"

    def __init__(self, lake: Lake, max_delay: timedelta = timedelta(hours=24)) -> None:
        super().__init__(lake)
        self.patience = max_delay
        columns = {
            "window_start": "timestamp",
            "language": "string",
            "article_count": "bigint",
        }
        self.table = lake.table("hourly_counts", Month, columns)
        self.set_aside = lake.table("untimely_articles", Month, RAW_COLUMNS)

    def update(self, batch: FeedBatch) -> None:
        published_ts = col("published_ts")
        is_on_time = col("received_at").between(
            published_ts, published_ts + lit(self.patience)
        )
        hour = date_trunc("hour", published_ts).alias("window_start")
        with cached(batch.articles) as articles_df:
            by_hour = articles_df.filter(is_on_time).groupBy(
                "year", "month", hour, "language"
            )
            totals_df = by_hour.agg(article_count())
            keys = ("window_start", "language")
            merge_totals(
                self.table, batch.step, totals_df, keys, *_sum_columns("article_count")
            )
            self.set_aside.append_once(
                batch.step,
                to_raw_schema(articles_df.filter(~is_on_time), origin="feed"),
            )


class FeedMonitor(FeedJob):
    """Tracks daily counts of deliveries, redeliveries, accepted messages and rejects by reason."""

    name = "feed-monitor"

    _COUNTS = (
        "delivery_count",
        "redelivery_count",
        "corrupt_count",
        "bad_time_count",
        "empty_headline_count",
        "accepted_count",
    )

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        columns = {"received_date": "date", **dict.fromkeys(self._COUNTS, "bigint")}
        self.table = lake.table("feed_monitor", Month, columns)

    def update(self, batch: FeedBatch) -> None:
        outcome = coalesce(
            "skip_reason",
            when(is_usable(headline()), "accepted").otherwise("empty_headline"),
        )
        # Emit one row per delivery with a null outcome, plus one per new message with its outcome.
        events_df = batch.deliveries.select("received_at").unionByName(
            batch.messages.select("received_at", outcome.alias("outcome")),
            allowMissingColumns=True,
        )
        totals_df = events_df.groupBy(
            to_date("received_at").alias("received_date")
        ).agg(
            expr("count_if(outcome IS NULL) AS delivery_count"),
            expr("count_if(outcome IS NULL) - count(outcome) AS redelivery_count"),
            *(
                expr(f"count_if(outcome = '{name}') AS {name}_count")
                for name in ("corrupt", "bad_time", "empty_headline", "accepted")
            ),
        )
        dated_df = totals_df.withColumns(month_keys("received_date"))
        merge_totals(
            self.table,
            batch.step,
            dated_df,
            ["received_date"],
            *_sum_columns(*self._COUNTS),
        )


class SourceSessions(FeedJob):
    """Sessionizes messages per source, splitting on periods of inactivity longer than ``gap``.

    Sessions are partitioned by end month. A batch can only extend or merge sessions that end no
    earlier than ``gap`` before its first message, so older partitions are not read.
    """

    name = "source-sessions"

    def __init__(self, lake: Lake, gap: timedelta = timedelta(minutes=60)) -> None:
        super().__init__(lake)
        self.gap = gap
        columns = {
            "source_name": "string",
            "session_start": "timestamp",
            "session_end": "timestamp",
            "message_count": "bigint",
        }
        self.table = lake.table("source_sessions", Month, columns)

    def update(self, batch: FeedBatch) -> None:
        if not batch.days_received:
            return
        cutoff = datetime(*batch.days_received[0]) - self.gap
        scope = {Month(day.year, day.month) for day in batch.days_received}
        scope.update(
            self.table.partitions(MonthRange(start=Month(cutoff.year, cutoff.month)))
        )

        keys = ["source_name"]
        articles_df = batch.articles.filter("source_name IS NOT NULL")
        message_count = count("*").alias("message_count")
        new_df = aggregate_bucket_spans(
            articles_df, keys, "received_at", self.gap, message_count
        )
        existing_df = self.table.read(scope).selectExpr(
            *keys,
            "session_start AS span_start",
            "session_end AS span_end",
            "message_count",
        )
        sessions_df = (
            assign_session_ids(
                existing_df.unionByName(new_df.drop("slot")), keys, self.gap
            )
            .groupBy(*keys, "run")
            .agg(
                F.min("span_start").alias("session_start"),
                F.max("span_end").alias("session_end"),
                *_sum_columns("message_count"),
            )
            .drop("run")
        )
        self.table.rewrite_once(
            batch.step, sessions_df.withColumns(month_keys("session_end")), scope
        )

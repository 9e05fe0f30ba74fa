"""Queries that replay a corpus folder's archived feed and dumps through the streaming jobs.

The archive is written to a landing folder in several batches. Each job is restarted between
batches, so it relies only on persisted state. Results are read from the final output tables.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.corpus import Corpus
from newsmill.operators.aggregates import article_count
from newsmill.schema import CURATED_COLUMNS
from newsmill.sources.archive import archived_file_id, split_into_batches, unpack_dumps
from newsmill.sources.dumps import TEXT_FIELDS
from newsmill.sources.feed import watch_dumps, read_message_stream
from newsmill.storage.lake import Lake
from newsmill.streaming.aggregates import (
    FeedMonitor,
    HourlyCounts,
    QuarterlyTotals,
    SlidingSentiment,
    SourceSessions,
)
from newsmill.streaming.ingest import (
    DumpFolderIngest,
    FeedEnrich,
    FeedIngest,
    LatestVersions,
)
from newsmill.streaming.jobs import FeedJob

Job = TypeVar("Job", bound=FeedJob)

_REPLAY_BATCHES = 3


def stream_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest JSON dumps as they arrive in a landing folder and count rows per month and file."""
    lake = Lake.scratch(spark)
    for batch_df in split_into_batches(
        Corpus(spark, folder).table("dump_files"), "delivered_at", _REPLAY_BATCHES
    ):
        source = unpack_dumps(batch_df, lake.path("landing"))
        DumpFolderIngest(lake).catch_up(watch_dumps(spark, source))
    by_file = lake.raw.read().groupBy("year", "month", archived_file_id())
    return by_file.agg(article_count(), F.max("published_ts").alias("last_published"))


def stream_ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the live feed into the raw zone, deduplicating by message ID."""
    raw_df = _replay_feed(spark, folder, FeedIngest).lake.raw.read()
    fields = ("article_id", *TEXT_FIELDS.values())
    return raw_df.select("message_id", *fields, "published_ts", "year", "month")


def stream_clean_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Clean live articles, score them with the lexicon and append them to the cleaned zone."""
    job = _replay_feed(spark, folder, FeedEnrich, Corpus(spark, folder).lexicon())
    passthrough_cols = ("message_id", "article_id", "language", "source_name")
    derived_cols = ("published_ts", "clean_headline", "sentiment_score")
    return job.lake.cleaned.read().select(*passthrough_cols, *derived_cols)


def stream_latest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert corrections as they arrive and return the latest version of each article."""
    job = _replay_feed(spark, folder, LatestVersions)
    return job.table.read().drop("received_at", "year", "month")


def stream_quarterly_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the curated zone's counts and lexicon sentiment from the live feed."""
    job = _replay_feed(spark, folder, QuarterlyTotals, Corpus(spark, folder).lexicon())
    return job.lake.curated.read().select("year", "quarter", *CURATED_COLUMNS)


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count live articles per publication hour and language, excluding early and late arrivals."""
    return _replay_feed(spark, folder, HourlyCounts).table.read().drop("year", "month")


def stream_sliding_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lexicon sentiment per category over 24-hour windows that slide every 6 hours."""
    job = _replay_feed(spark, folder, SlidingSentiment, Corpus(spark, folder).lexicon())
    return job.table.read().drop("scored_count", "year", "month")


def stream_source_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each source's live messages into sessions."""
    return (
        _replay_feed(spark, folder, SourceSessions).table.read().drop("year", "month")
    )


def stream_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily redeliveries, corrupt payloads, invalid timestamps and empty headlines."""
    return _replay_feed(spark, folder, FeedMonitor).table.read().drop("year", "month")


def _replay_feed(
    spark: SparkSession, folder: str, job_factory: Callable[..., Job], *job_args: object
) -> Job:
    lake = Lake.scratch(spark)
    landing_path = lake.path("landing")
    for batch_df in split_into_batches(
        Corpus(spark, folder).table("feed_messages"), "received_at", _REPLAY_BATCHES
    ):
        batch_df.write.parquet(landing_path, mode="append")
        job = job_factory(lake, *job_args)
        job.catch_up(read_message_stream(spark, landing_path))
    return job

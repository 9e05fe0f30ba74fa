"""Streaming jobs that ingest articles into the lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, now, struct

from newsmill.functions.times import month_keys
from newsmill.operators.cleaning import to_raw_schema
from newsmill.operators.scoring import Scorer, neutral_scorer
from newsmill.periods import Month
from newsmill.plans.clean import enrich
from newsmill.plans.upsert import MergeOnRead
from newsmill.sources.dumps import as_articles, read_records
from newsmill.sources.feed import MESSAGE_COLUMNS
from newsmill.storage.lake import Lake
from newsmill.storage.scratch import cached, materialize
from newsmill.streaming.jobs import FeedBatch, FeedJob, StreamJob

log = logging.getLogger(__name__)


class DumpFolderIngest(StreamJob):
    """Appends new dumps to the raw zone and records files with no valid rows in ``fruitless``."""

    name = "dump-folder"

    def __init__(self, lake: Lake, layout: str = "auto") -> None:
        super().__init__(lake)
        self.layout = layout
        columns = {
            "source_file": "string",
            "time_field": "string",
            "record_count": "bigint",
            "corrupt_count": "bigint",
        }
        self.fruitless = lake.table("fruitless_dumps", Month, columns)

    def process(self, df: DataFrame, step_id: str) -> None:
        # A batch contains at most ``files_per_batch`` paths. Deduplicate them, because Spark
        # repeats paths if one contains a glob metacharacter.
        paths = sorted({file.path for file in df.collect()})
        if not paths:
            return
        records_df = as_articles(read_records(self.lake.spark, paths, self.layout))
        flagged_df = records_df.withColumn("is_corrupt", isnull("record"))
        parsed_df = materialize(
            to_raw_schema(flagged_df, origin="json", also=("time_field", "is_corrupt"))
        )
        articles_df = parsed_df.filter("published_ts IS NOT NULL").select(
            *self.lake.raw.columns
        )
        log.info("%s", self.lake.raw.append_once(step_id, articles_df))
        counts_df = parsed_df.groupBy("source_file", "time_field").agg(
            count("*").alias("record_count"),
            count_if("is_corrupt").alias("corrupt_count"),
            count("published_ts").alias("timed_count"),
        )
        files_df = (
            df.select("source_file")
            .distinct()
            .join(counts_df, "source_file", "left")
            .fillna(0)
        )
        skipped_df = files_df.filter("timed_count = 0").withColumns(month_keys(now()))
        report = self.fruitless.append_once(
            step_id, skipped_df.select(*self.fruitless.columns)
        )
        if report.total:
            log.warning("%d files yielded no record; see %s", report.total, report.path)


class FeedIngest(FeedJob):
    """Appends live articles to the raw zone and skipped messages to the ``quarantine`` table."""

    name = "feed-ingest"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        columns = {**MESSAGE_COLUMNS, "skip_reason": "string"}
        self.quarantine = lake.table("feed_quarantine", Month, columns)

    def update(self, batch: FeedBatch) -> None:
        skipped_df = batch.messages.filter("skip_reason IS NOT NULL")
        quarantine_df = skipped_df.withColumns(month_keys("received_at"))
        with cached(batch.messages):
            self.lake.raw.append_once(
                batch.step, to_raw_schema(batch.articles, origin="feed")
            )
            self.quarantine.append_once(
                batch.step, quarantine_df.select(*self.quarantine.columns)
            )


class FeedEnrich(FeedJob):
    """Cleans and scores live articles, and appends them to the cleaned zone."""

    name = "feed-enrich"

    def __init__(self, lake: Lake, scorer: Scorer = neutral_scorer) -> None:
        super().__init__(lake)
        self.scorer = scorer

    def update(self, batch: FeedBatch) -> None:
        cleaned_df = enrich(to_raw_schema(batch.articles, origin="feed"), self.scorer)
        self.lake.cleaned.append_once(batch.step, cleaned_df)


class LatestVersions(FeedJob):
    """Upserts each article's most recently received version and message count into ``table``."""

    name = "latest-versions"

    # Versions are compared as structs, so the first two fields determine which is the latest.
    _VERSION = {
        "received_at": "timestamp",
        "message_id": "bigint",
        "title": "string",
        "category": "string",
        "published_ts": "timestamp",
        "year": "int",
        "month": "int",
    }
    _HISTORY = {"message_count": "bigint", "first_received": "timestamp"}

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        columns = {"article_id": "bigint", **self._VERSION, **self._HISTORY}
        base_table = lake.table("live_articles", Month, columns)
        self.table = MergeOnRead(base_table, "article_id", self._merged)

    def update(self, batch: FeedBatch) -> None:
        history_cols = {"message_count": lit(1), "first_received": col("received_at")}
        versions_df = batch.articles.filter("article_id IS NOT NULL").withColumns(
            history_cols
        )
        self.table.upsert(batch.step, versions_df)

    def tidy(self) -> None:
        super().tidy()
        self.table.compact()

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        latest_df = versions_df.groupBy("article_id").agg(
            F.max(struct(*self._VERSION)).alias("version"),
            F.sum("message_count").alias("message_count"),
            F.min("first_received").alias("first_received"),
        )
        return latest_df.select("article_id", "version.*", *self._HISTORY)

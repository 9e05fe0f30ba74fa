"""Data quality queries over a corpus folder. Zone checks build their own scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from newsmill.corpus import Corpus
from newsmill.functions.text import normalise
from newsmill.functions.times import month_partition_path
from newsmill.operators.aggregates import quarterly_sentiment
from newsmill.operators.cleaning import (
    collected_between,
    with_publication_time,
    with_quarter,
)
from newsmill.periods import Month
from newsmill.plans.clean import clean_months, write_cleaned
from newsmill.plans.ingest import append_to_raw
from newsmill.quality import deliveries, feeds
from newsmill.quality.quarantine import clean_with_quarantine
from newsmill.quality.zones import preview, publish_passing_quarters, reconcile
from newsmill.schema import DELIVERY_COLUMNS
from newsmill.storage.lake import Lake


def parse_publish_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's raw publication time, parsed timestamp and partition path."""
    parsed = with_quarter(
        with_publication_time(Corpus(spark, folder).table("articles"))
    )
    path = month_partition_path(col("published_ts")).alias("partition_path")
    period_columns = ("year", "month", "quarter")
    return parsed.select(
        "article_id", "published_at", "published_ts", *period_columns, path
    )


def clean_headlines_keep_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each original title normalised with and without its combining marks."""
    title = col("title")
    normalised = (
        Corpus(spark, folder)
        .spread("articles")
        .select(
            "article_id",
            "language",
            normalise(title).alias("default_text"),
            normalise(title, keep_marks=True).alias("marks_text"),
        )
    )
    return normalised.withColumn("differs", expr("default_text != marks_text"))


def cleaned_month_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned zone, then show five rows of August 2020 and profile its columns."""
    lake = Lake.scratch(spark)
    write_cleaned(lake, Corpus(spark, folder).timed())
    profile = preview(lake.cleaned, Month(2020, 8))
    # An empty zone falls back to its declared schema, which includes delivery-only columns.
    return profile.filter(~col("column_name").isin(*DELIVERY_COLUMNS))


def quality_gated_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish only quarters whose months all pass the null-rate check on language and source."""
    lake = Lake.scratch(spark)
    write_cleaned(lake, Corpus(spark, folder).timed())
    return publish_passing_quarters(lake)


def quarantine_rejected_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined articles with their rejection stage and reason."""
    articles = Corpus(spark, folder).table("articles")
    rejected = clean_with_quarantine(Lake.scratch(spark), articles).rejected
    return rejected.select(
        "article_id", "title", "en_title", "published_at", "stage", "reason"
    )


def zone_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the zones of a lake whose curated zone was last built at the end of June 2021."""
    lake = Lake.scratch(spark)
    append_to_raw(lake.raw, Corpus(spark, folder).timed())
    clean_months(lake)
    snapshot = lake.cleaned.read().filter(~collected_between("2021-07-01"))
    lake.curated.replace(quarterly_sentiment(snapshot))
    return reconcile(lake)


def dump_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected records in each JSON dump."""
    return deliveries.audit_dumps(Corpus(spark, folder).table("dump_files"))


def dump_schema_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields and types that occur in the JSON dumps."""
    return deliveries.inventory_fields(Corpus(spark, folder).table("dump_files"))


def dump_schema_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Find JSON dumps in which a required field is missing or has the wrong type."""
    return deliveries.find_schema_problems(Corpus(spark, folder).table("dump_files"))


def csv_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the header, field counts and timestamp formats of each CSV export."""
    return deliveries.audit_exports(Corpus(spark, folder).table("csv_files"))


def language_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly article counts, translation counts and coverage gaps per language."""
    return feeds.language_coverage(Corpus(spark, folder).timed())


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of each month's articles collected after its scheduled run."""
    return feeds.late_arrivals(Corpus(spark, folder).timed())


def source_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates, revisions, invalid timestamps and missing translations per outlet."""
    return feeds.source_health(Corpus(spark, folder).spread("articles"))

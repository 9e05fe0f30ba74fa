"""Completeness, timeliness and validity metrics for collected articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, struct, to_json

from newsmill.functions.text import digest, is_usable
from newsmill.functions.times import month_index, parse_time
from newsmill.operators.aggregates import article_count
from newsmill.schema import ARTICLE_COLUMNS


def language_coverage(timed: DataFrame) -> DataFrame:
    """Count articles, translations and preceding gap months for each language and month."""
    monthly_counts = (
        timed.filter("language IS NOT NULL")
        .groupBy("language", "year", "month")
        .agg(
            article_count(),
            count_if(is_usable(col("en_title"))).alias("translated_count"),
        )
    )
    month_idx = expr("year * 12 + month")
    prev_month_idx = lag(month_idx).over(
        Window.partitionBy("language").orderBy("year", "month")
    )
    return monthly_counts.withColumn("gap_months", month_idx - prev_month_idx - 1)


def late_arrivals(timed: DataFrame) -> DataFrame:
    """Count articles by publication month and collection delay in months.

    Articles with ``months_late`` above 0 missed the month's scheduled run. ``months_late`` is null
    where the collection timestamp is invalid.
    """
    delay = month_index(parse_time(col("collected_at"))) - month_index("published_ts")
    counts = (
        timed.withColumn("delay", delay)
        .groupBy("year", "month", expr("if(delay < 0, 0, delay) AS months_late"))
        .agg(article_count())
    )
    month_total = F.sum("article_count").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", col("article_count") / month_total)


def source_health(articles: DataFrame) -> DataFrame:
    """Count duplicates, revised articles, invalid timestamps and untranslated rows per outlet."""
    # Group by hashes instead of the full text to keep the shuffle under 100 bytes per row.
    versions = articles.groupBy(
        "source_name",
        "article_id",
        digest(to_json(struct(*ARTICLE_COLUMNS))).alias("row_digest"),
        expr("if(title IS NULL, NULL, xxhash64(title)) AS title_hash"),
    ).agg(
        count("*").alias("copies"),
        count_if(parse_time(col("published_at")).isNull()).alias("bad_times"),
        expr("count_if(en_title IS NULL AND language != 'en') AS untranslated"),
    )
    article_stats = versions.groupBy("source_name", "article_id").agg(
        count("*").alias("versions"),
        expr("min(title_hash) != max(title_hash) AS revised"),
        *(F.sum(name).alias(name) for name in ("copies", "bad_times", "untranslated")),
    )
    return article_stats.groupBy("source_name").agg(
        expr("sum(copies) AS row_count"),
        expr("count(*) AS distinct_articles"),
        expr("sum(copies - versions) AS repeated_rows"),
        expr("count_if(revised) AS revised_articles"),
        expr("sum(bad_times) AS bad_time_rows"),
        expr("sum(untranslated) AS untranslated_rows"),
    )

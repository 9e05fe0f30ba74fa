"""Reports on article volume over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, try_divide, unix_date

from newsmill.operators.aggregates import article_count


def month_of_year_counts(timed: DataFrame) -> DataFrame:
    """Count articles by month of year across all years, ordered from January to December."""
    return timed.groupBy("month").agg(article_count()).orderBy("month")


def spike_days(
    timed: DataFrame, days_before: int = 28, factor: int = 3, min_articles: int = 3
) -> DataFrame:
    """Find days when a category's volume is at least ``factor`` times its trailing daily mean.

    Days without articles count as 0. ``spike_ratio`` is null if the lookback window is empty.
    """
    daily_counts = (
        timed.filter("category IS NOT NULL")
        .groupBy("category", to_date("published_ts").alias("published_date"))
        .agg(article_count())
    )
    window = Window.partitionBy("category").orderBy(unix_date("published_date"))
    trailing_sum = F.sum("article_count").over(window.rangeBetween(-days_before, -1))
    count = col("article_count")
    prior_count = col("prior_count")
    return (
        daily_counts.withColumn("prior_count", coalesce(trailing_sum, lit(0)))
        .filter((count >= min_articles) & (count * days_before >= prior_count * factor))
        .withColumn("spike_ratio", try_divide(count * days_before, prior_count))
    )

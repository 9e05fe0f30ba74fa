"""Count and mean aggregations used to build the lake zones and the serving table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from newsmill.operators.cleaning import with_quarter

BY_SOURCE = ("language", "source_name")


def article_count() -> Column:
    """Count rows rather than distinct IDs, so duplicates and revisions are included."""
    return expr("count(*) AS article_count")


def avg_sentiment() -> Column:
    """Average the non-null sentiment scores."""
    return expr("avg(sentiment_score) AS avg_sentiment")


def monthly_counts(articles: DataFrame) -> DataFrame:
    """Count articles per ``year`` and ``month``, in chronological order."""
    return (
        articles.groupBy("year", "month").agg(article_count()).orderBy("year", "month")
    )


def quarterly_sentiment(
    cleaned: DataFrame, keys: Sequence[str] = BY_SOURCE, measures: Sequence[Column] = ()
) -> DataFrame:
    """Compute article count, mean sentiment and any extra ``measures`` per quarter and ``keys``."""
    groups = with_quarter(cleaned).groupBy("year", "quarter", *keys)
    return groups.agg(article_count(), avg_sentiment(), *measures)

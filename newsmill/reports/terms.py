"""Reports on frequent and trending headline terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, first

from newsmill.operators.aggregates import article_count
from newsmill.operators.cleaning import with_quarter
from newsmill.operators.groups import top_per_group
from newsmill.operators.terms import explode_terms


def top_terms(cleaned: DataFrame, stop_words: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` terms by article count per quarter and category."""
    keys = ("year", "quarter", "category")
    terms = explode_terms(with_quarter(cleaned), stop_words)
    counts = terms.groupBy(*keys, "term").agg(article_count())
    ranked = top_per_group(
        counts, keys, (desc("article_count"), "term"), count, "term_rank"
    )
    return ranked.select(*keys, "term_rank", "term", "article_count")


def trending(
    cleaned: DataFrame, stop_words: DataFrame, count: int = 10, min_articles: int = 3
) -> DataFrame:
    """Return each month's top ``count`` terms by month-over-month growth.

    Add-one smoothing on both counts keeps ``growth`` finite for new terms.
    """
    terms = explode_terms(cleaned, stop_words)
    counts = terms.groupBy("year", "month", "term").agg(article_count())
    window = (
        Window.partitionBy("term")
        .orderBy(expr("year * 12 + month"))
        .rangeBetween(-1, -1)
    )
    term_growth = (
        counts.withColumn("previous_count", first("article_count").over(window))
        .fillna({"previous_count": 0})
        .filter(
            (col("article_count") >= min_articles)
            & expr("article_count > previous_count")
        )
        .withColumn("growth", expr("(article_count + 1) / (previous_count + 1)"))
    )
    order_by = (desc("growth"), desc("article_count"), "term")
    return top_per_group(
        term_growth, ("year", "month"), order_by, count, "term_rank"
    ).select(
        "year",
        "month",
        "term_rank",
        "term",
        "article_count",
        "previous_count",
        "growth",
    )

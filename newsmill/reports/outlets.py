"""Outlet reports: article volume, category mix, identity resolution and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, to_date

from newsmill.functions.text import digest, language_code
from newsmill.operators.aggregates import article_count, quarterly_sentiment
from newsmill.operators.cleaning import with_quarter
from newsmill.operators.graphs import page_rank, with_component
from newsmill.operators.groups import top_per_group, with_group_aggregates
from newsmill.schema import CATEGORIES
from newsmill.storage.scratch import materialize


def most_active(cleaned: DataFrame, count: int = 10) -> DataFrame:
    """Return the top outlets by article count per quarter and language, with their shares."""
    group_keys = ("year", "quarter", "language")
    counts = (
        with_quarter(cleaned).groupBy(*group_keys, "source_name").agg(article_count())
    )
    # Null sources count towards the total, so rank them last and filter them out afterwards.
    order_by = (isnull("source_name"), desc("article_count"), "source_name")
    with_totals = with_group_aggregates(
        counts, group_keys, total=F.sum("article_count")
    )
    return (
        top_per_group(with_totals, group_keys, order_by, count, "source_rank")
        .filter("source_name IS NOT NULL")
        .withColumn("share", expr("article_count / total"))
        .select(*group_keys, "source_rank", "source_name", "article_count", "share")
    )


def category_mix(cleaned: DataFrame) -> DataFrame:
    """Pivot article counts by category, with one row per quarter and outlet."""
    counts = (
        with_quarter(cleaned)
        .groupBy("year", "quarter", "source_name")
        .agg(
            article_count(),
            *(expr(f"count_if(category = '{c}') AS {c}") for c in CATEGORIES),
        )
    )
    other = f"article_count - ({' + '.join(CATEGORIES)}) AS uncategorised"
    return counts.selectExpr(
        "year", "quarter", "source_name", *CATEGORIES, other, "article_count"
    )


def resolve_identities(articles: DataFrame) -> DataFrame:
    """Map each source name to its outlet's canonical name, which is the most frequently used one.

    Names match if they are equal after trimming and lowercasing, or if they share a ``source_id``.
    Each connected component of matches is one outlet, so rename chains of any length are resolved.
    """
    source_counts = materialize(
        articles.filter("trim(source_name) != ''")
        .groupBy("source_name", "source_id")
        .count()
    )
    match_keys = source_counts.selectExpr(
        "source_name",
        "stack(2, 'name', lower(trim(source_name)), 'id', source_id) AS (kind, trait)",
    ).filter("trait != ''")
    edges = with_group_aggregates(
        match_keys, ["kind", "trait"], least=F.min("source_name")
    )
    name_counts = source_counts.groupBy("source_name").agg(
        F.sum("count").alias("article_count")
    )
    return with_group_aggregates(
        with_component(
            name_counts, "source_name", edges.select("source_name", "least"), "outlet"
        ),
        ["outlet"],
        outlet_name=expr("min(struct(-article_count, source_name)).source_name"),
        outlet_article_count=F.sum("article_count"),
    ).drop("outlet")


def quarterly_by_outlet(scored: DataFrame, identities: DataFrame) -> DataFrame:
    """Compute the curated quarterly statistics by canonical outlet and normalised language.

    Sources are merged using the ``identities`` from :func:`resolve_identities`, and language tags
    by their base code. ``name_count`` is the number of distinct source names merged into a row.
    """
    aggs = (
        expr("count(sentiment_score) AS scores"),
        expr("sum(sentiment_score) AS total"),
    )
    source_stats = quarterly_sentiment(scored, measures=aggs)
    return (
        source_stats.join(
            identities.select("source_name", "outlet_name"), "source_name", "left"
        )
        .withColumn("language", language_code(col("language")))
        .groupBy("year", "quarter", "language", "outlet_name")
        .agg(
            expr("count(DISTINCT source_name) AS name_count"),
            expr("sum(article_count) AS article_count"),
            expr("try_divide(sum(total), sum(scores)) AS avg_sentiment"),
        )
    )


def influence(
    cleaned: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute outlet PageRank, linking each publisher of a headline to the first one that day."""
    publications = (
        cleaned.filter("source_name IS NOT NULL")
        .groupBy(
            digest("clean_headline").alias("headline"),
            to_date("published_ts").alias("day"),
            "source_name",
        )
        .agg(F.min("published_ts").alias("since"))
    )
    first_publisher = expr("min(struct(since, source_name)).source_name")
    pair_counts = materialize(
        with_group_aggregates(publications, ["headline", "day"], leader=first_publisher)
        .groupBy("source_name", "leader")
        .count()
    )
    edges = pair_counts.filter("source_name != leader")
    ranks = page_rank(
        pair_counts.select("source_name").distinct(), edges, iterations, damping
    )
    weighted_in_degrees = (
        edges.groupBy("leader").agg(F.sum("count")).toDF("node", "votes")
    )
    return ranks.join(weighted_in_degrees, "node", "left").selectExpr(
        "node AS source_name",
        "coalesce(votes, 0) AS votes_received",
        "rank AS influence",
    )

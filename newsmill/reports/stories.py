"""Reports on headline revisions, syndication and story threads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from newsmill.functions.text import digest
from newsmill.functions.times import parse_time
from newsmill.operators.graphs import with_component
from newsmill.operators.groups import bounds, join_per_key, with_group_min
from newsmill.operators.spans import with_session_min
from newsmill.storage.scratch import materialize


def revisions(scored: DataFrame) -> DataFrame:
    """Return the first and last headline and the sentiment change for each revised article.

    Versions are ordered by collection time, publication time, then headline. Invalid collection
    times sort first.
    """
    collected_ts = parse_time(col("collected_at")).alias("collected_ts")
    version = struct(collected_ts, "published_ts", "clean_headline", "sentiment_score")
    headline_versions = (
        scored.withColumn("version", version)
        .groupBy("article_id", digest("clean_headline"))
        .agg(F.min("version").alias("first"), F.max("version").alias("last"))
    )
    return (
        headline_versions.groupBy("article_id")
        .agg(
            count("*").alias("headline_count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter("article_id IS NOT NULL AND headline_count > 1")
        .selectExpr(
            "article_id",
            "headline_count",
            "first.clean_headline AS first_headline",
            "last.clean_headline AS last_headline",
            "last.sentiment_score - first.sentiment_score AS sentiment_shift",
        )
    )


def syndicated(cleaned: DataFrame) -> DataFrame:
    """Find headlines published by at least two outlets, with their first source and reach.

    Headlines are grouped by hash. Those with only one source and language are filtered out before
    the distinct counts, and the headline text is joined back at the end.
    """
    hashed = cleaned.filter("source_name IS NOT NULL").withColumn(
        "key", digest("clean_headline")
    )
    source_stats = materialize(
        hashed.groupBy("key", "source_name", "language").agg(
            count("*").alias("copies"),
            F.min("published_ts").alias("since"),
            F.max("published_ts").alias("until"),
        )
    )
    candidate_keys = source_stats.groupBy("key").count().filter("count > 1")
    stats = materialize(
        join_per_key(source_stats, candidate_keys, ["key"], "left_semi")
        .groupBy("key")
        .agg(
            F.sum("copies").alias("article_count"),
            count_distinct("source_name").alias("source_count"),
            count_distinct("language").alias("language_count"),
            expr("min(struct(since, source_name)).source_name AS first_source"),
            F.min("since").alias("first_published"),
            F.max("until").alias("last_published"),
        )
        .filter("source_count > 1")
    )
    headlines = (
        hashed.select("key", "clean_headline")
        .join(stats, "key", "left_semi")
        .distinct()
    )
    return headlines.join(stats, "key").drop("key")


def threads(cleaned: DataFrame, gap: timedelta = timedelta(hours=48)) -> DataFrame:
    """Return each article's thread ID (the thread's minimum ``article_id``) and thread size.

    Articles are linked if they share a URL, or share a headline at most ``gap`` apart. Each links
    only to the minimum article ID of its URL group or headline session. This yields the same
    connected components as linking all pairs, with at most two edges per row.
    """
    hashed = materialize(
        cleaned.select(
            "article_id",
            "published_ts",
            digest("clean_headline").alias("headline"),
            digest(expr("nullif(url, '')")).alias("page"),
        )
    )
    url_bounds = (
        hashed.filter("page IS NOT NULL").groupBy("page").agg(*bounds("article_id"))
    )
    url_edges = with_group_min(hashed, url_bounds, ["page"], "article_id")
    headline_edges = with_session_min(
        hashed, ["headline"], "published_ts", gap, "article_id"
    )
    edges = url_edges.union(headline_edges).select("article_id", "least")
    article_ids = hashed.select("article_id").distinct()
    return with_component(
        article_ids, "article_id", edges, "thread_id", size="thread_size"
    )

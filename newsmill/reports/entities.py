"""Coverage of known people, organizations and places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    inline,
    posexplode,
    size,
)

from newsmill.functions.text import words
from newsmill.operators.aggregates import quarterly_sentiment
from newsmill.operators.gazetteer import Gazetteer
from newsmill.operators.groups import join_per_key
from newsmill.storage.scratch import materialize_with_metrics

# Rows with more co-mentioned entities than this are repartitioned before exploding to limit skew.
_MAX_INLINE_PARTNERS = 32


def mentions(cleaned: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return one row per article, mention and entity matching the mentioned name."""
    return (
        gazetteer.with_mentions(cleaned, words("clean_headline"))
        .select("article_id", inline("mentions"))
        .select("article_id", "word_position", "phrase", inline("entities"))
    )


def quarterly_coverage(scored: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return the article count, outlet count and mean sentiment per quarter and entity."""
    exploded = gazetteer.with_entity_ids(scored).withColumn(
        "entity_id", explode("entity_ids")
    )
    source_count = count_distinct("source_name").alias("source_count")
    return quarterly_sentiment(exploded, ["entity_id"], [source_count]).select(
        "year", "quarter", "entity_id", "article_count", "source_count", "avg_sentiment"
    )


def comentions(
    cleaned: DataFrame, gazetteer: Gazetteer, min_articles: int = 2
) -> DataFrame:
    """Return entity pairs that co-occur in headlines, with their ``lift`` over chance.

    Pairs are generated within each headline, without a self-join. Headlines are first grouped by
    entity set, so the pairs of a widely syndicated story are generated only once.
    """
    entity_sets, metrics = materialize_with_metrics(
        gazetteer.with_entity_ids(cleaned).groupBy("entity_ids").count(),
        articles=F.sum("count"),
    )
    exploded = entity_sets.select(
        "*", posexplode("entity_ids").alias("position", "entity_a")
    )
    partners_expr = "slice(entity_ids, position + 2, size(entity_ids)) AS partners"
    partner_lists = exploded.selectExpr("entity_a", "count", partners_expr)
    is_large = size("partners") > _MAX_INLINE_PARTNERS
    pairs = (
        partner_lists.filter(~is_large)
        .union(partner_lists.filter(is_large).repartition("entity_a", "partners"))
        .withColumn("entity_b", explode("partners"))
        .groupBy("entity_a", "entity_b")
        .agg(F.sum("count").alias("article_count"))
        .filter(col("article_count") >= min_articles)
    )
    entity_counts = exploded.groupBy("entity_a").agg(F.sum("count"))
    for side in ("a", "b"):
        join_key = f"entity_{side}"
        pairs = join_per_key(
            pairs, entity_counts.toDF(join_key, f"count_{side}"), [join_key]
        )
    lift = expr("article_count / count_a / count_b") * (metrics["articles"] or 0)
    return pairs.select("entity_a", "entity_b", "article_count", lift.alias("lift"))

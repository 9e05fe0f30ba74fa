"""Evaluate the sentiment lexicon and suggest new entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, avg, col, explode, expr, lit

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.text import is_usable, normalise, words
from newsmill.operators.aggregates import article_count
from newsmill.operators.groups import join_per_key
from newsmill.operators.scoring import Lexicon, mean_weight, filter_valid_ratings


def translation_gap(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compare original and translated title sentiment for each non-English lexicon language."""
    title = col("title")
    translation = col("en_title")
    languages = lexicon.entries.select("language").filter("language != 'en'").distinct()
    pairs = articles.filter(is_usable(title) & is_usable(translation))
    pairs = lexicon.match(pairs, normalise(title), col("language"), "original")
    pairs = lexicon.match(pairs, normalise(translation), lit("en"), "translated")
    return (
        pairs.withColumns(
            {name: mean_weight(name) for name in ("original", "translated")}
        )
        .groupBy("language")
        .agg(
            article_count(),
            expr("avg(original) AS original_sentiment"),
            expr("avg(translated) AS translated_sentiment"),
            expr("avg(abs(original - translated)) AS mean_abs_gap"),
            expr("count_if(sign(original) * sign(translated) < 0) AS opposite_count"),
        )
        .join(languages, "language")
    )


def accuracy_by_rating(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate sentiment scores against human labels, grouped by rating."""
    scores = scored.groupBy("article_id").agg(avg("sentiment_score").alias("score"))
    ratings = filter_valid_ratings(labels).select("article_id", "rating")
    return (
        join_per_key(ratings, scores.filter("score IS NOT NULL"), ["article_id"])
        .groupBy("rating")
        .agg(
            expr("count(*) AS label_count"),
            expr("avg(score) AS avg_score"),
            expr("avg(abs(score - rating)) AS mean_abs_error"),
            expr("count_if(sign(score) = sign(rating)) AS same_sign_count"),
        )
    )


def candidate_words(
    articles: DataFrame, lexicon: Lexicon, min_articles: int = 5
) -> DataFrame:
    """Suggest title words missing from a language's lexicon, weighted by translation sentiment."""
    title = col("title")
    translated = articles.filter("language != 'en' AND en_title IS NOT NULL").filter(
        is_usable(title)
    )
    return (
        lexicon.match(translated, normalise(col("en_title")), lit("en"), "english")
        .withColumn("english", evaluate_once(col("english")))
        .filter("size(english) > 0")
        .withColumn("score", mean_weight("english"))
        .withColumn("token", explode(array_distinct(words(normalise(title)))))
        .groupBy("language", "token")
        .agg(article_count(), avg("score").alias("suggested_weight"))
        .filter(col("article_count") >= min_articles)
        .join(lexicon.entries, ["language", "token"], "left_anti")
    )

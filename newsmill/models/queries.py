"""Queries that train, save and apply models on a corpus folder, using separate scratch lakes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower

from newsmill.corpus import Corpus
from newsmill.functions.text import is_in_english
from newsmill.models.categories import CategoryModel, accuracy_per_category, is_labelled
from newsmill.models.events import cluster_events
from newsmill.models.glossary import learn_glossary
from newsmill.models.names import NamedEntityModel
from newsmill.models.sentiment import SentimentModel, held_out_errors, rated_headlines
from newsmill.models.topics import TopicModel
from newsmill.operators.aggregates import quarterly_sentiment
from newsmill.operators.cleaning import clean_headlines
from newsmill.operators.groups import join_per_key
from newsmill.periods import Month, Quarter
from newsmill.plans.clean import write_cleaned
from newsmill.plans.curate import curate_quarters
from newsmill.serving.stats_table import QuarterlyStats
from newsmill.storage.lake import Lake
from newsmill.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Split by article ID so an article's versions and ratings cannot leak between train and test sets.
_HELD_OUT = "article_id % 5 = 0"


def sentiment_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment model on 80% of the rated articles and predict the held-out ratings."""
    lake = Lake.scratch(spark)
    corpus = Corpus(spark, folder)
    labels = corpus.table("sentiment_labels")
    rated, metrics = materialize_with_metrics(
        rated_headlines(clean_headlines(corpus.spread("articles")), labels),
        usable=F.count("*"),
        training_mean=expr(f"coalesce(avg(if({_HELD_OUT}, NULL, rating)), 0)"),
    )
    log.info("%d labels were unusable", labels.count() - metrics["usable"])
    model = SentimentModel.train(rated.filter(f"NOT {_HELD_OUT}"))
    model.save(lake.path("models/sentiment"))
    scored = model(rated.filter(_HELD_OUT))
    log.info("held-out error: %s", held_out_errors(scored, metrics["training_mean"]))
    return scored.selectExpr(
        "label_id", "article_id", "rating", "sentiment_score AS predicted"
    )


def model_sentiment_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all ratings, then score the cleaned and curated zones with the saved model."""
    lake = Lake.scratch(spark)
    corpus = Corpus(spark, folder)
    path = lake.path("models/sentiment")
    rated = rated_headlines(corpus.cleaned(), corpus.table("sentiment_labels"))
    SentimentModel.train(rated).save(path)
    write_cleaned(lake, corpus.timed(), SentimentModel.load(path))
    curate_quarters(lake)
    scored = lake.cleaned.read()
    return scored.select(
        "article_id", "published_ts", "clean_headline", "sentiment_score"
    )


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict categories for unlabelled articles and a 20% holdout of the labelled ones."""
    lake = Lake.scratch(spark)
    cleaned = Corpus(spark, folder).cleaned()
    is_training = is_labelled() & ~expr(_HELD_OUT)
    model = CategoryModel.train(cleaned.filter(is_training))
    model.save(lake.path("models/categories"))
    to_predict = cleaned.filter(~is_training).select(
        "article_id", "clean_headline", "category"
    )
    predicted = lake.store_report("predicted_categories", model.predict(to_predict))
    for category, count, accuracy in sorted(accuracy_per_category(predicted).collect()):
        log.info(
            "%s: %.1f%% of %d held-out articles right", category, 100 * accuracy, count
        )
    return predicted


def serving_table_all_categorised(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``quarterly_stats`` from all articles, using predicted categories for unlabelled ones."""
    stats = QuarterlyStats(Lake.scratch(spark))
    corpus = Corpus(spark, folder)
    stats.load(CategoryModel.train(corpus.cleaned()).complete(corpus.scored()))
    return stats.table.read().drop("created_at")


def topic_model_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Train an eight-topic model on English headlines and return the top ten terms per topic."""
    corpus = Corpus(spark, folder)
    model = TopicModel.train(corpus.cleaned(), corpus.stop_words())
    model.save(Lake.scratch(spark).path("models/topics"))
    return model.leading_terms()


def topic_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign topics to English headlines with a saved model and write them partitioned by month."""
    lake = Lake.scratch(spark)
    corpus = Corpus(spark, folder)
    english = corpus.cleaned().filter(is_in_english())
    stop_words = corpus.stop_words()
    TopicModel.train(english, stop_words).save(lake.path("models/topics"))
    assigned = TopicModel.load(spark, lake.path("models/topics")).assign(
        english, stop_words
    )
    columns = {
        "article_id": "bigint",
        "category": "string",
        "clean_headline": "string",
        "topic": "int",
        "topic_share": "double",
    }
    table = lake.table("article_topics", Month, columns)
    table.replace(assigned.select(*table.columns))
    return table.read().select(*columns)


def quarterly_topic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute article count and mean lexicon sentiment per quarter, language and learned topic."""
    lake = Lake.scratch(spark)
    corpus = Corpus(spark, folder)
    cleaned = corpus.cleaned()
    stop_words = corpus.stop_words()
    english_model = TopicModel.train(cleaned, stop_words)
    lake.store_report("topic_terms", english_model.leading_terms())
    model = english_model.with_other_languages(cleaned, stop_words)
    # Score sentiment first so the text columns can be pruned before the topic join.
    scored = model.assign(corpus.lexicon()(cleaned), stop_words, always=True)
    columns = {
        "language": "string",
        "topic": "int",
        "article_count": "bigint",
        "avg_sentiment": "double",
    }
    table = lake.table("topic_stats", Quarter, columns)
    table.replace(quarterly_sentiment(scored, ["language", "topic"]))
    return table.read().select("year", "quarter", *columns)


def named_entity_recognition(spark: SparkSession, folder: str) -> DataFrame:
    """Extract named entities from original titles and flag those in the known entity list."""
    corpus = Corpus(spark, folder)
    articles = corpus.spread("articles")
    entities = corpus.table("entity_names")
    titles = articles.select("article_id", "language", "title", "source_name")
    model, names = NamedEntityModel.train_and_recognise(titles, entities)
    model.save(Lake.scratch(spark).path("models/names"))
    known_phrases = entities.selectExpr("phrase", "true AS listed").distinct()
    flagged = join_per_key(
        names.withColumn("phrase", lower("name")), known_phrases, ["phrase"], "left"
    )
    return flagged.fillna(False).drop("title", "source_name", "phrase")


def translation_glossary(spark: SparkSession, folder: str) -> DataFrame:
    """Build a glossary mapping each language's title words to their English translations."""
    return learn_glossary(Corpus(spark, folder).spread("articles"))


def news_event_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cleaned articles into news events across headline variants and languages."""
    corpus = Corpus(spark, folder)
    glossary = learn_glossary(corpus.spread("articles"))
    return cluster_events(corpus.cleaned(), corpus.stop_words(), glossary)

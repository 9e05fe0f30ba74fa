"""Registries that map CLI names to audits, reports, models, streaming jobs and queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from newsmill.corpus import Corpus
from newsmill.models.categories import CategoryModel
from newsmill.models.events import cluster_events
from newsmill.models.glossary import learn_glossary
from newsmill.models.names import NamedEntityModel
from newsmill.models.sentiment import SentimentModel, rated_headlines
from newsmill.models.topics import TopicModel
from newsmill.operators.aggregates import monthly_counts
from newsmill.quality import deliveries, feeds
from newsmill.reports import (
    entities,
    estimates,
    lexicon,
    outlets,
    sentiment,
    stories,
    terms,
    volume,
)
from newsmill.streaming import aggregates, ingest


def _quarterly_by_resolved_outlet(cleaned: DataFrame) -> DataFrame:
    return outlets.quarterly_by_outlet(cleaned, outlets.resolve_identities(cleaned))


AUDITS = {
    "dumps": deliveries.audit_dumps,
    "dump-fields": deliveries.inventory_fields,
    "dump-schemas": deliveries.find_schema_problems,
    "exports": deliveries.audit_exports,
}

# Report name -> (input zone, report function).
REPORTS = {
    "monthly-counts": ("raw", monthly_counts),
    "month-of-year": ("raw", volume.month_of_year_counts),
    "spike-days": ("raw", volume.spike_days),
    "language-coverage": ("raw", feeds.language_coverage),
    "late-arrivals": ("raw", feeds.late_arrivals),
    "collection-lag": ("raw", estimates.collection_lag),
    "source-health": ("raw", feeds.source_health),
    "source-identities": ("raw", outlets.resolve_identities),
    "glossary": ("raw", learn_glossary),
    "sentiment-rollup": ("cleaned", sentiment.rollup),
    "quarter-change": ("cleaned", sentiment.change_from_previous_quarter),
    "daily-trend": ("cleaned", sentiment.daily_trend),
    "extreme-headlines": ("cleaned", sentiment.extremes),
    "tone-against-peers": ("cleaned", sentiment.tone_against_peers),
    "top-sources": ("cleaned", outlets.most_active),
    "category-mix": ("cleaned", outlets.category_mix),
    "source-influence": ("cleaned", outlets.influence),
    "outlet-quarters": ("cleaned", _quarterly_by_resolved_outlet),
    "revisions": ("cleaned", stories.revisions),
    "syndication": ("cleaned", stories.syndicated),
    "story-threads": ("cleaned", stories.threads),
}

TEXT_REPORTS: dict[str, Callable[[DataFrame, Corpus], DataFrame]] = {
    "top-terms": lambda df, lists: terms.top_terms(df, lists.table("stop_words")),
    "trending-terms": lambda df, lists: terms.trending(df, lists.table("stop_words")),
    "frequent-terms": lambda df, lists: estimates.frequent_terms(
        df, lists.table("stop_words")
    ),
    "entity-mentions": lambda df, lists: entities.mentions(df, lists.gazetteer()),
    "entity-coverage": lambda df, lists: entities.quarterly_coverage(
        df, lists.gazetteer()
    ),
    "entity-comentions": lambda df, lists: entities.comentions(df, lists.gazetteer()),
    "translation-gap": lambda df, lists: lexicon.translation_gap(df, lists.lexicon()),
    "lexicon-candidates": lambda df, lists: lexicon.candidate_words(
        df, lists.lexicon()
    ),
    "score-accuracy": lambda df, lists: lexicon.accuracy_by_rating(
        df, lists.table("sentiment_labels")
    ),
    "news-events": lambda df, lists: cluster_events(
        df, lists.stop_words(), learn_glossary(df)
    ),
}


class ModelSpec(NamedTuple):
    """Functions to train a model and to run inference with a saved one, both on cleaned data."""

    train: Callable[[DataFrame, Corpus], Any]
    apply: Callable[[str, DataFrame, Corpus], DataFrame]


def _train_sentiment(cleaned: DataFrame, lists: Corpus) -> SentimentModel:
    return SentimentModel.train(
        rated_headlines(cleaned, lists.table("sentiment_labels"))
    )


def _assign_topics(path: str, cleaned: DataFrame, lists: Corpus) -> DataFrame:
    return TopicModel.load(lists.spark, path).assign(cleaned, lists.stop_words())


def _train_topics(cleaned: DataFrame, lists: Corpus) -> TopicModel:
    stop_words = lists.stop_words()
    return TopicModel.train(cleaned, stop_words).with_other_languages(
        cleaned, stop_words
    )


MODELS = {
    "sentiment": ModelSpec(
        _train_sentiment,
        lambda path, df, lists: SentimentModel.load(path)(df),
    ),
    "categories": ModelSpec(
        lambda df, lists: CategoryModel.train(df),
        lambda path, df, lists: CategoryModel.load(lists.spark, path).predict(df),
    ),
    "topics": ModelSpec(_train_topics, _assign_topics),
    "names": ModelSpec(
        lambda df, lists: NamedEntityModel.train(df, lists.table("entity_names")),
        lambda path, df, lists: NamedEntityModel.load(lists.spark, path).recognise(df),
    ),
}

# Job factories, each taking a lake and a scorer.
FEED_JOBS = {
    "ingest": lambda lake, scorer: ingest.FeedIngest(lake),
    "enrich": ingest.FeedEnrich,
    "latest-versions": lambda lake, scorer: ingest.LatestVersions(lake),
    "quarterly-totals": aggregates.QuarterlyTotals,
    "sliding-sentiment": aggregates.SlidingSentiment,
    "hourly-counts": lambda lake, scorer: aggregates.HourlyCounts(lake),
    "source-sessions": lambda lake, scorer: aggregates.SourceSessions(lake),
    "monitor": lambda lake, scorer: aggregates.FeedMonitor(lake),
}

QUERIES = {
    name: function
    for package in ("plans", "serving", "quality", "reports", "streaming", "models")
    for name, function in vars(import_module(f"newsmill.{package}.queries")).items()
    if inspect.isfunction(function) and function.__module__.endswith(".queries")
    if not name.startswith("_")
}

"""Report queries over a corpus folder. Timestamp parsing, cleaning and scoring share one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsmill.corpus import Corpus
from newsmill.operators.aggregates import monthly_counts
from newsmill.operators.cleaning import clean_headlines, filter_valid_publication_times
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
from newsmill.sources.archive import unpack_exports
from newsmill.sources.exports import read_exports
from newsmill.storage.lake import Lake


def monthly_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the articles that an ingest would write for each publication month."""
    return monthly_counts(Corpus(spark, folder).timed())


def month_of_year_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the articles in the CSV exports by month of year."""
    archive_df = Corpus(spark, folder).table("csv_files")
    files = unpack_exports(archive_df, Lake.scratch(spark).path("exports"))
    return volume.month_of_year_counts(
        filter_valid_publication_times(read_exports(spark, files))
    )


def volume_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a category's article count spikes above its prior four-week average."""
    return volume.spike_days(Corpus(spark, folder).timed())


def sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up article counts and mean sentiment by year, quarter, language and source."""
    return sentiment.rollup(Corpus(spark, folder).scored())


def source_quarter_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare volume and sentiment quarter over quarter for each language and source."""
    return sentiment.change_from_previous_quarter(Corpus(spark, folder).scored())


def daily_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volume and sentiment per language, with a seven-day moving average."""
    return sentiment.daily_trend(Corpus(spark, folder).scored())


def extreme_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most positive and five most negative headlines per quarter and category."""
    return sentiment.extremes(Corpus(spark, folder).scored())


def source_tone_against_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each outlet's sentiment with other outlets in the same categories and months."""
    return sentiment.tone_against_peers(Corpus(spark, folder).scored())


def translation_sentiment_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sentiment difference between original and translated titles per language."""
    corpus = Corpus(spark, folder)
    return lexicon.translation_gap(corpus.spread("articles"), corpus.lexicon())


def lexicon_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate lexicon sentiment against human labels, grouped by rating."""
    corpus = Corpus(spark, folder)
    return lexicon.accuracy_by_rating(corpus.scored(), corpus.table("sentiment_labels"))


def lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest new lexicon words per language, with weights derived from English translations."""
    corpus = Corpus(spark, folder)
    return lexicon.candidate_words(corpus.spread("articles"), corpus.lexicon())


def top_sources_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten outlets by article count per quarter and language."""
    return outlets.most_active(Corpus(spark, folder).cleaned())


def source_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot article counts by category, with one row per quarter and outlet."""
    return outlets.category_mix(Corpus(spark, folder).cleaned())


def resolve_source_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Map source names to canonical outlets across renames, ID changes and spelling variants."""
    return outlets.resolve_identities(Corpus(spark, folder).table("articles"))


def outlet_quarterly_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate article counts and lexicon sentiment by quarter, language and canonical outlet."""
    corpus = Corpus(spark, folder)
    identities = outlets.resolve_identities(corpus.table("articles"))
    return outlets.quarterly_by_outlet(corpus.scored(), identities)


def source_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank outlets with PageRank, treating a republished headline as a link to its first outlet."""
    return outlets.influence(Corpus(spark, folder).cleaned())


def top_terms_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty most frequent headline terms per quarter and category."""
    corpus = Corpus(spark, folder)
    return terms.top_terms(corpus.cleaned(), corpus.table("stop_words"))


def trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten headline terms by month-over-month growth."""
    corpus = Corpus(spark, folder)
    return terms.trending(corpus.cleaned(), corpus.table("stop_words"))


def entity_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Find mentions of known people, organizations and places in headlines."""
    corpus = Corpus(spark, folder)
    return entities.mentions(corpus.cleaned(), corpus.gazetteer())


def entity_quarterly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute article count, source count and mean sentiment per known entity and quarter."""
    corpus = Corpus(spark, folder)
    return entities.quarterly_coverage(corpus.scored(), corpus.gazetteer())


def entity_comentions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headline co-occurrence counts and lift for pairs of known entities."""
    corpus = Corpus(spark, folder)
    return entities.comentions(corpus.cleaned(), corpus.gazetteer())


def headline_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles with revised headlines and the resulting change in lexicon sentiment."""
    return stories.revisions(Corpus(spark, folder).scored())


def syndicated_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Find headlines published by multiple outlets, with their first source and reach."""
    return stories.syndicated(Corpus(spark, folder).cleaned())


def story_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Group articles into threads across revisions, recrawls and syndication."""
    return stories.threads(Corpus(spark, folder).cleaned())


def approx_distinct_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct articles and headlines by month, quarter and year from monthly sketches."""
    summaries = estimates.month_summaries_table(Lake.scratch(spark))
    summaries.replace(estimates.summarise_months(Corpus(spark, folder).cleaned()))
    return estimates.distinct_by_period(summaries.read())


def approx_collection_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of the lag from publication to collection."""
    return estimates.collection_lag(Corpus(spark, folder).timed())


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each year's most frequent headline terms without keeping a count for every term."""
    corpus = Corpus(spark, folder)
    return estimates.frequent_terms(corpus.cleaned(), corpus.table("stop_words"))


def sampled_quarter_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quarterly volume and sentiment from a deterministic 10% sample."""
    corpus = Corpus(spark, folder)
    downsample_factor = 10
    sample = estimates.deterministic_sample(corpus.table("articles"), downsample_factor)
    scored = corpus.lexicon()(clean_headlines(filter_valid_publication_times(sample)))
    return estimates.estimate_quarterly_stats(scored, downsample_factor)

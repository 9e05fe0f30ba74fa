"""End-to-end serving jobs over a corpus folder, each using its own scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from newsmill.corpus import Corpus
from newsmill.operators.aggregates import quarterly_sentiment
from newsmill.operators.cleaning import collected_between
from newsmill.periods import Quarter
from newsmill.plans.clean import enrich
from newsmill.serving.csv_export import as_export_records, write_csv
from newsmill.serving.lookup import list_datasets, lookup_quarter
from newsmill.serving.stats_table import QuarterlyStats
from newsmill.sources.exports import read_exports
from newsmill.storage.lake import Lake


def serving_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``quarterly_stats`` with counts and lexicon sentiment per quarter and category."""
    stats = QuarterlyStats(Lake.scratch(spark))
    stats.load(Corpus(spark, folder).scored())
    return stats.table.read()


def serving_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh ``quarterly_stats`` with articles collected since July 2021; flag reloaded rows."""
    stats = QuarterlyStats(Lake.scratch(spark))
    corpus = Corpus(spark, folder)
    articles = corpus.timed()
    lexicon = corpus.lexicon()
    is_recent = collected_between("2021-07-01")
    stats.add_delivery("until-2021-06", articles.filter(~is_recent), lexicon)
    reloaded = stats.add_delivery("from-2021-07", articles.filter(is_recent), lexicon)
    is_refreshed = format_string("%04d-Q%d", "year", "quarter").isin(
        [str(q) for q in reloaded]
    )
    return stats.table.read().drop("created_at").withColumn("refreshed", is_refreshed)


def serving_table_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up Q3 2020 counts and lexicon sentiment per category in the serving table."""
    stats = QuarterlyStats(Lake.scratch(spark))
    stats.load(Corpus(spark, folder).scored())
    return lookup_quarter(stats.table, Quarter(2020, 3), missing_ok=True).drop(
        "created_at"
    )


def curated_quarter_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the curated rows served to consumers for Q3 2020."""
    return lookup_quarter(
        _build_curated_lake(spark, folder).curated, Quarter(2020, 3), missing_ok=True
    )


def curated_dataset_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the quarterly datasets available in the curated zone."""
    return list_datasets(_build_curated_lake(spark, folder).curated)


def export_articles_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all articles as CSV files and read them back."""
    records = as_export_records(Corpus(spark, folder).spread("articles"))
    csv_glob = write_csv(records, Lake.scratch(spark).path("exports"))
    return read_exports(spark, csv_glob).drop("source_file")


def _build_curated_lake(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.curated.replace(quarterly_sentiment(enrich(Corpus(spark, folder).timed())))
    return lake

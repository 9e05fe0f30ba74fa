"""Read a news corpus and its word lists from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from newsmill.operators.cleaning import clean_headlines, filter_valid_publication_times
from newsmill.operators.gazetteer import Gazetteer
from newsmill.operators.scoring import Lexicon
from newsmill.operators.terms import StopWords
from newsmill.schema import ARTICLE_COLUMNS, to_ddl
from newsmill.session import configure
from newsmill.sources.feed import MESSAGE_COLUMNS
from newsmill.storage.locations import Location

# Tables under 1 MiB are not worth a shuffle. Parquet writers keep row groups under 128 MiB.
_SMALL_TABLE_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20

_FILE_COLUMNS = {"file_id": "bigint", "delivered_at": "timestamp", "body": "string"}

TABLES = {
    "articles": ARTICLE_COLUMNS,
    "dump_files": {**_FILE_COLUMNS, "layout": "string"},
    "csv_files": _FILE_COLUMNS,
    "feed_messages": MESSAGE_COLUMNS,
    "sentiment_labels": {
        "label_id": "bigint",
        "article_id": "bigint",
        "rating": "double",
    },
    "sentiment_lexicon": {"language": "string", "token": "string", "weight": "double"},
    "stop_words": {"language": "string", "token": "string"},
    "entity_names": {
        "entity_id": "bigint",
        "entity_type": "string",
        "phrase": "string",
    },
}


class Corpus:
    """Reader for the tables in :data:`TABLES`, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self._spread: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLES[name])).parquet(self._path_of(name))

    def stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, ignoring any declared schema."""
        return self.spark.read.parquet(self._path_of(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it if scan parallelism is low.

        Each row group is read by a single task. Tables with enough row groups are not shuffled.
        """
        if name not in self._spread:
            df = self.table(name)
            parallelism = self.spark.sparkContext.defaultParallelism
            size_bytes = Location(self.spark, self._path_of(name)).size()
            if _SMALL_TABLE_BYTES < size_bytes < parallelism * _ROW_GROUP_BYTES:
                nonempty_partitions = len(
                    df.select(spark_partition_id()).distinct().take(parallelism)
                )
                df = (
                    df.repartition(parallelism)
                    if 2 * nonempty_partitions <= parallelism
                    else df
                )
            self._spread[name] = df
        return self._spread[name]

    def timed(self) -> DataFrame:
        """Return articles with a valid publication time, as the raw zone would contain."""
        return filter_valid_publication_times(self.table("articles"))

    def cleaned(self) -> DataFrame:
        """Return cleaned, unscored articles that have a valid publication time and a headline."""
        return clean_headlines(filter_valid_publication_times(self.spread("articles")))

    def lexicon(self) -> Lexicon:
        return Lexicon(self.table("sentiment_lexicon"))

    def stop_words(self) -> StopWords:
        return StopWords(self.table("stop_words"))

    def gazetteer(self) -> Gazetteer:
        return Gazetteer(self.table("entity_names"))

    def scored(self) -> DataFrame:
        """Return cleaned articles with their lexicon-based sentiment scores."""
        return self.lexicon()(self.cleaned())

    def _path_of(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

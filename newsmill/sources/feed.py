"""Stream new dumps and feed messages (one JSON record each, timestamped by ``publishedAt``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamReader

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.json_values import parse_object
from newsmill.functions.times import month_keys
from newsmill.schema import to_ddl
from newsmill.sources.dumps import VERBATIM_FIELDS, with_article_fields
from newsmill.sources.files import split_wildcard

MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_message_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream messages from the Parquet files that a broker connector writes to ``input_dir``."""
    return (
        _folder_reader(spark, files_per_batch)
        .schema(to_ddl(MESSAGE_COLUMNS))
        .parquet(input_dir)
    )


def watch_dumps(
    spark: SparkSession, source: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the paths of new files matching a glob, without opening the files.

    ``path`` is a file's plain path, and ``source_file`` is the URI that its records reference.
    """
    path, options = split_wildcard(source)
    reader = _folder_reader(spark, files_per_batch)
    listing = reader.load(path, "binaryFile", _FILE_SCHEMA, **options)
    return listing.selectExpr("path", "_metadata.file_path AS source_file")


def kafka_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. The key holds the message ID as a numeric string."""
    return records.selectExpr(
        "CAST(CAST(key AS string) AS bigint) AS message_id",
        "timestamp AS received_at",
        "CAST(value AS string) AS payload",
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the article columns and ``skip_reason``: ``corrupt``, ``bad_time`` or null."""
    parsed = messages.withColumn(
        "record", evaluate_once(parse_object(col("payload"), VERBATIM_FIELDS))
    )
    articles = with_article_fields(parsed, lit("publishedAt"))
    skip_reason = expr(
        "CASE WHEN record IS NULL THEN 'corrupt' WHEN published_ts IS NULL THEN 'bad_time' END"
    )
    validated = articles.withColumn("skip_reason", skip_reason).drop("record")
    return validated.withColumns(month_keys("published_ts"))


def _folder_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default Spark ignores files last modified more than a week before the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )

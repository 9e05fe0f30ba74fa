"""Export articles as CSV files compatible with the CSV ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, isnotnull, when

from newsmill.functions.text import headline
from newsmill.functions.times import format_export_time, parse_time
from newsmill.schema import EXPORT_COLUMNS

# Multiline CSV files cannot be split across read tasks, so limit each file to tens of MB.
RECORDS_PER_FILE = 100_000


def as_export_records(articles: DataFrame) -> DataFrame:
    """Map articles to the export schema. Timestamps are formatted in UTC, or null if invalid."""
    timestamp_columns = ("published_at", "collected_at")
    return articles.withColumns(
        {
            "id": when(
                isnotnull("article_id"), format_string("article_%08d", "article_id")
            ),
            "headline": headline(),
            "source": col("source_name"),
            **{
                name: format_export_time(parse_time(col(name)))
                for name in timestamp_columns
            },
        }
    ).select(*EXPORT_COLUMNS)


def write_csv(
    df: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> str:
    """Write UTF-8 CSV files with headers to a new directory and return their glob pattern.

    Text is preserved, including surrounding whitespace. Null and "" both become an empty field.
    """
    df.write.option("maxRecordsPerFile", records_per_file).csv(
        output_dir,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return f"{output_dir}/*.csv"

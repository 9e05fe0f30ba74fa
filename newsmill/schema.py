"""Article schemas for each lake zone, and the column aliases used in source data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

ARTICLE_COLUMNS = {
    "article_id": "bigint",
    "title": "string",
    "en_title": "string",
    "language": "string",
    "source_name": "string",
    "source_id": "string",
    "category": "string",
    "url": "string",
    "published_at": "string",
    "collected_at": "string",
}

# Lineage metadata for an ingested article, plus any fields without a dedicated column.
DELIVERY_COLUMNS = {
    "origin": "string",
    "source_file": "string",
    "message_id": "bigint",
    "extra": "map<string,string>",
}

# Output schema of every file or message ingest. Columns missing from the input are null.
RAW_COLUMNS = {**ARTICLE_COLUMNS, "published_ts": "timestamp", **DELIVERY_COLUMNS}

CLEANED_COLUMNS = {
    **RAW_COLUMNS,
    "clean_headline": "string",
    "sentiment_score": "float",
}

CURATED_COLUMNS = {
    "language": "string",
    "source_name": "string",
    "article_count": "bigint",
    "avg_sentiment": "double",
}

# These values rarely repeat, so Parquet would attempt dictionary encoding only to fall back.
_HIGH_CARDINALITY_COLUMNS = (
    "article_id",
    "message_id",
    "title",
    "en_title",
    "clean_headline",
    "url",
    "published_at",
    "collected_at",
    "published_ts",
    "collected_ts",
)
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in _HIGH_CARDINALITY_COLUMNS
}

# Article column aliases found in source data and in monthly partitions written by other tools.
ALIASES = {
    "en-title": "en_title",
    "source-name": "source_name",
    "source-id": "source_id",
    "source": "source_name",
}

# Candidate fields for an article's timestamp, in priority order. Matching is case-insensitive.
TIME_FIELDS = (
    "publishedAt",
    "published_at",
    "published",
    "pubDate",
    "publishedDate",
    "date",
    "timestamp",
    "collectedAt",
    "collected_at",
    "collected",
)

# CSV export columns, in output order.
EXPORT_COLUMNS = (
    "id",
    "title",
    "headline",
    "source",
    "language",
    "published_at",
    "collected_at",
    "url",
    "category",
)

# The editorial categories.
CATEGORIES = (
    "politics",
    "business",
    "technology",
    "sports",
    "entertainment",
    "health",
    "science",
    "world",
)


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Conform ``df`` to the declared columns, keeping any extra columns at the end.

    Columns are matched by name or alias, ignoring case and order. Missing columns and failed casts
    become typed nulls. If several input columns match, such as after reading monthly partitions
    with different schemas, they are coalesced to the first non-null value.
    """
    matches: dict[str, list[str]] = {name: [] for name in columns}
    extra_columns: list[str] = []
    for input_name in df.columns:
        name = ALIASES.get(input_name.lower(), input_name.lower())
        matches.get(name, extra_columns).append(quote_identifier(input_name))

    def build_column_expr(name: str) -> str:
        casts = [
            f"try_cast({value} AS {columns[name]})"
            for value in matches[name] or ["NULL"]
        ]
        return f"coalesce({', '.join(casts)}) AS {quote_identifier(name)}"

    return df.selectExpr(*map(build_column_expr, columns), *extra_columns)

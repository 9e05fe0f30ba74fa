"""Audits that run on delivered files without ingesting them.

Each takes one row per file, with a ``file_id`` of any type and the file's ``body``; dumps also
have ``layout`` and ``delivered_at``. Bodies are parsed once and only counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from newsmill.functions.json_values import json_type
from newsmill.functions.text import headline, is_usable
from newsmill.functions.times import parse_export_time, parse_time
from newsmill.schema import EXPORT_COLUMNS, TIME_FIELDS
from newsmill.sources.dumps import as_articles, split_records
from newsmill.sources.exports import get_field, split_exports

# The fields that cleaning and aggregation depend on. Each must be a JSON string or null.
REQUIRED_FIELDS = ("title", "en-title", "language", "source-name")


def audit_dumps(dumps: DataFrame) -> DataFrame:
    """Report each dump's timestamp field, accepted record count and rejection counts by reason."""
    articles = as_articles(split_records(dumps)).withColumn(
        "is_usable", is_usable(headline())
    )
    counts = articles.groupBy("file_id", "time_field").agg(
        expr("count(*) AS record_count"),
        expr("count_if(record IS NULL) AS corrupt_count"),
        expr("count(record) - count(published_ts) AS bad_time_count"),
        expr(
            "count_if(published_ts IS NOT NULL AND NOT is_usable) AS empty_headline_count"
        ),
        expr("count_if(published_ts IS NOT NULL AND is_usable) AS accepted_count"),
    )
    return dumps.select("file_id").join(counts, "file_id", "left").fillna(0)


def inventory_fields(dumps: DataFrame) -> DataFrame:
    """Report record count, file count and delivery time range per field name and JSON type."""
    fields = split_records(dumps, verbatim=()).select(
        "file_id", "delivered_at", explode("record").alias("field_name", "value")
    )
    counts_by_file = fields.groupBy(
        "field_name",
        json_type(col("value")).alias("json_type"),
        "file_id",
        "delivered_at",
    ).count()
    return counts_by_file.groupBy("field_name", "json_type").agg(
        F.sum("count").alias("record_count"),
        count("*").alias("file_count"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )


def find_schema_problems(dumps: DataFrame) -> DataFrame:
    """Find required fields that are absent from a whole dump or have the wrong type in any record.

    A dump without any timestamp field is reported as missing the highest-priority one.
    """
    record = col("record")
    fields = [
        struct(
            lit(name).alias("field_name"), json_type(record[name]).alias("json_type")
        )
        for name in REQUIRED_FIELDS
    ]
    ts_type = when(isnotnull("time_field"), "string")
    fields.append(
        struct(lit(TIME_FIELDS[0]).alias("field_name"), ts_type.alias("json_type"))
    )
    return (
        split_records(dumps, verbatim=())
        .filter("record IS NOT NULL")
        .select("file_id", inline(array(*fields)))
        .groupBy("file_id", "field_name")
        .agg(
            expr("count(*) AS records"),
            expr("count(json_type) AS named"),
            expr("count_if(json_type NOT IN ('string', 'null')) AS mistyped"),
        )
        .filter("named = 0 OR mistyped > 0")
        .selectExpr(
            "file_id",
            "field_name",
            "if(named = 0, 'missing', 'wrong_type') AS problem",
            "if(named = 0, records, mistyped) AS record_count",
        )
    )


def audit_exports(exports: DataFrame) -> DataFrame:
    """Report missing columns, ragged records and timestamp formats for each CSV export.

    ``other_form_count`` counts valid timestamps that CSV ingestion rejects because they do not
    match its strict format.
    """
    published_at = col("published_at")
    missing_columns = array_except(lit(sorted(EXPORT_COLUMNS)), "header")
    return (
        split_exports(exports)
        .withColumn("published_at", get_field("published_at"))
        .groupBy("file_id", "header")
        .agg(
            count("fields").alias("record_count"),
            expr("count_if(array_size(fields) != size(header)) AS ragged_count"),
            count(parse_export_time(published_at)).alias("accepted_count"),
            count(parse_time(published_at)).alias("valid_count"),
        )
        .withColumn("missing_columns", array_join(missing_columns, ","))
        .selectExpr(
            "file_id",
            "missing_columns",
            "record_count",
            "ragged_count",
            "accepted_count",
            "valid_count - accepted_count AS other_form_count",
            "record_count - valid_count AS bad_time_count",
        )
    )

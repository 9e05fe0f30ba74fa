"""Read JSON dumps, each with its own schema and time field.

A dump is one JSON array of objects (layout ``array``) or one object per line (layout ``lines``).
With the ``documents`` layout, each file is either such an array or a single, possibly multiline,
object. A line that is not an object counts as one corrupt record, as does an entire malformed array
or document. A dump's *time field* is the highest-priority entry of
:data:`newsmill.schema.TIME_FIELDS` present in any of its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    split,
    transform,
    transform_values,
    when,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.json_values import (
    as_id,
    as_text,
    as_time,
    find_first_name_match,
    parse_array,
    parse_object,
    resolve_field_name,
)
from newsmill.schema import TIME_FIELDS
from newsmill.sources.arrays import read_array_parts
from newsmill.sources.files import WHOLE_FILE_BYTES, SourceFiles, is_larger_than
from newsmill.storage.scratch import materialize_with_metrics

LAYOUTS = ("auto", "array", "lines", "documents")

# Maps a record's text fields to article columns.
TEXT_FIELDS = {
    "title": "title",
    "en-title": "en_title",
    "language": "language",
    "source-name": "source_name",
    "source-id": "source_id",
    "category": "category",
    "url": "url",
}
VERBATIM_FIELDS = tuple(TEXT_FIELDS)

# Enough for about a million file paths.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

_COLLECTION_FIELDS = tuple(name for name in TIME_FIELDS if name.startswith("collected"))
_LINES_SUFFIX = r"(?i)\.(jsonl|ndjson)(\.\w+|/part-[^/]*)?\z"
_NOT_BLANK = r"\S"


def resolve_layout(path: Column, layout: str = "auto") -> Column:
    """Return a file's layout. ``auto`` treats ``.jsonl`` and ``.ndjson`` files as JSON Lines."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; choose from {LAYOUTS}")
    if layout != "auto":
        return lit(layout)
    return when(path.rlike(_LINES_SUFFIX), "lines").otherwise("array")


def read_records(
    spark: SparkSession,
    source: str | Sequence[str],
    layout: str = "auto",
    time_field: str | None = None,
    whole_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read each ``record`` (null if corrupt) with its ``source_file`` and the file's ``time_field``.

    A file of up to ``whole_bytes`` is parsed once, by one task. A larger one is split across tasks
    and never held in memory, so detecting its time field takes an extra pass. If all files share a
    known ``time_field``, passing it skips that pass for JSON Lines files.
    """
    files = SourceFiles(spark, source)
    is_large = is_larger_than(whole_bytes)
    dumps = files.whole(~is_large).withColumn(
        "layout", resolve_layout(col("source_file"), layout)
    )
    records = split_records(dumps).drop("delivered_at")
    if files.has(is_large):
        chunked_records = read_records_chunked(
            files, is_large, layout, find_time_field=time_field is None
        )
        records = records.unionByName(chunked_records, allowMissingColumns=True)
    return (
        records
        if time_field is None
        else records.withColumn("time_field", lit(time_field))
    )


def read_records_chunked(
    files: SourceFiles, file_filter: Column, layout: str, find_time_field: bool = True
) -> DataFrame:
    """Read records like :func:`read_records`, splitting each file across tasks."""
    is_json_lines = resolve_layout(col("source_file"), layout) == "lines"
    records = _read_lines(files, file_filter & is_json_lines)
    if find_time_field:
        records = _with_file_aggregates(
            records, time_field=_detect_time_field(col("record"))
        )
    if files.has(array_filter := file_filter & ~is_json_lines):
        arrays = _read_arrays(files, array_filter, layout == "documents")
        records = records.unionByName(arrays, allowMissingColumns=True)
    return records


def split_records(
    dumps: DataFrame,
    verbatim: Sequence[str] = VERBATIM_FIELDS,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode dumps into rows of ``record`` and ``time_field``, dropping ``layout`` and ``body``.

    With ``keep_empty``, a dump without records yields one row in which both new columns are null.
    """
    body, layout = col("body"), col("layout")
    lines = F.filter(split(body, "\n"), lambda line: line.rlike(_NOT_BLANK))
    objects = when(layout == "lines", lines).when(
        (layout == "documents") & body.rlike(r"\A\s*\{"), array(body)
    )
    records = coalesce(
        transform(objects, lambda text: parse_object(text, verbatim)),
        when(
            body.rlike(_NOT_BLANK),
            coalesce(parse_array(body, verbatim), _corrupt_record_array()),
        ),
    )
    field_names = array_distinct(flatten(transform(array_compact("records"), map_keys)))
    return (
        dumps.withColumn("records", evaluate_once(records))
        .withColumn(
            "time_field", evaluate_once(find_first_name_match(field_names, TIME_FIELDS))
        )
        .withColumn("record", (explode_outer if keep_empty else explode)("records"))
        .drop("layout", "body", "records")
    )


def with_article_fields(records: DataFrame, time_field: Column) -> DataFrame:
    """Extract the article columns from each ``record``, keeping other fields as text in ``extra``.

    ``published_ts`` is null unless the record has a valid timestamp at the exact key ``time_field``.
    """
    record = col("record")
    time_value = record[time_field]
    extras = map_filter(
        record,
        lambda name, _: ~name.isin("id", *TEXT_FIELDS) & ~name.eqNullSafe(time_field),
    )
    return records.withColumns(
        {
            "article_id": as_id(record["id"]),
            **{column: as_text(record[field]) for field, column in TEXT_FIELDS.items()},
            "published_at": as_text(time_value),
            "collected_at": coalesce(
                *(as_text(record[field]) for field in _COLLECTION_FIELDS)
            ),
            "published_ts": evaluate_once(as_time(time_value)),
            "extra": transform_values(extras, lambda _, value: as_text(value)),
        }
    )


def as_articles(records: DataFrame) -> DataFrame:
    """Add the article columns to dump records, taking timestamps from each file's ``time_field``.

    The field is matched case-insensitively, with no fallback to other time fields.
    """
    resolved = records.withColumn(
        "spelling", resolve_field_name(col("record"), col("time_field"))
    )
    return with_article_fields(resolved, col("spelling")).drop("spelling")


def _read_lines(files: SourceFiles, file_filter: Column) -> DataFrame:
    line = col("piece")
    lines = files.pieces(file_filter, "\n").filter(line.rlike(_NOT_BLANK))
    return lines.select(
        "source_file",
        evaluate_once(parse_object(line, VERBATIM_FIELDS)).alias("record"),
    )


def _read_arrays(
    files: SourceFiles, file_filter: Column, allow_objects: bool
) -> DataFrame:
    records = coalesce("in_array", "in_object")
    is_array, is_object = (
        bool_and(isnotnull(column)) for column in ("in_array", "in_object")
    )
    parts = _with_file_aggregates(
        read_array_parts(files, file_filter, VERBATIM_FIELDS),
        is_sound=is_array | (is_object & lit(allow_objects)),
        named_field=_detect_time_field(get(records, 0)),
    )
    validated = when(col("is_sound"), records).when(
        col("is_first"), _corrupt_record_array()
    )
    time_field = F.expr("if(is_sound, named_field, NULL) AS time_field")
    return parts.select("source_file", time_field, explode(validated).alias("record"))


def _corrupt_record_array() -> Column:
    return array(lit(None))


def _detect_time_field(record: Column) -> Column:
    """Return an aggregate that finds the highest-priority time field in a file's records."""
    return find_first_name_match(
        collect_set(find_first_name_match(map_keys(record), TIME_FIELDS)), TIME_FIELDS
    )


def _with_file_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Join per-file aggregates to each row. If small enough, broadcast them to avoid a shuffle."""
    file_stats, metrics = materialize_with_metrics(
        df.groupBy("source_file").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ),
        path_bytes=F.expr("coalesce(sum(octet_length(source_file)), 0)"),
    )
    can_broadcast = metrics["path_bytes"] <= MAX_BROADCAST_BYTES
    return df.join(
        broadcast(file_stats) if can_broadcast else file_stats, "source_file"
    )

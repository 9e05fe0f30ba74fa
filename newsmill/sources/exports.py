"""Read CSV exports, resolving columns from each file's own header.

Spark's CSV reader binds all files to one header by position, which silently swaps the values of a
file with a different column order. This module parses each file into records and fields separately.
Fields quoted with ``"`` may contain commas, line breaks and quotes escaped by doubling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    explode_outer,
    format_string,
    get,
    lag,
    last,
    lit,
    max_by,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.times import parse_export_time
from newsmill.operators.cleaning import to_raw_schema
from newsmill.schema import EXPORT_COLUMNS, quote_identifier
from newsmill.sources.files import WHOLE_FILE_BYTES, SourceFiles, is_larger_than
from newsmill.sources.pieces import (
    SPLIT_KEYS,
    file_window,
    split_window,
    reassemble_chunks,
)
from newsmill.storage.scratch import materialize

# Possessive quantifiers match a field of any length without backtracking or recursion.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)"
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'


def read_exports(
    spark: SparkSession,
    source: str | SourceFiles,
    uniform: bool = False,
    whole_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the matching files into ``source_file`` and the nine export columns, as strings.

    A file of up to ``whole_bytes`` is read by one task. A larger one is split across tasks and
    parsed with the same grammar, which needs a shuffle to tell line breaks inside fields from
    record boundaries. If all files share one header and have no multiline fields, ``uniform``
    avoids that shuffle; a file with a different header then fails the job.
    """
    files = SourceFiles(spark, source) if isinstance(source, str) else source
    if uniform:
        return _read_uniform(files)
    is_large = is_larger_than(whole_bytes)
    exports = files.whole(~is_large).select("source_file", "body")
    if files.has(is_large):
        exports = exports.union(_split_large_exports(files, is_large))
    records = split_exports(exports).filter("fields IS NOT NULL")
    return records.select(
        "source_file", *(get_field(name).alias(name) for name in EXPORT_COLUMNS)
    )


def split_exports(exports: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per record, with its ``fields`` and the file's ``header``.

    A file without records yields one row in which ``fields`` is null.
    """
    lines = col("lines")
    with_lines = exports.withColumn(
        "lines", regexp_extract_all("body", lit(_RECORD), 1)
    )
    with_header = with_lines.withColumn(
        "header", _fields(coalesce(get(lines, 0), lit("")))
    )
    records = with_header.withColumn(
        "record", explode_outer(F.slice(lines, 2, size(lines)))
    )
    fields = evaluate_once(_fields(col("record")))
    return records.withColumn("fields", fields).drop("body", "lines", "record")


def get_field(name: str) -> Column:
    """Look up a field by header name in :func:`split_exports` output; null if empty or missing."""
    return nullif(
        get("fields", (array_position("header", name) - 1).cast("int")), lit("")
    )


def exports_as_raw(records: DataFrame) -> DataFrame:
    """Convert records to raw zone rows, keeping only exact ``YYYY-MM-DDTHH:MM:SSZ`` timestamps.

    ``article_id`` is the numeric part of ``id``. The original ``id`` and the short ``headline`` are
    kept in ``extra``.
    """
    parsed = records.withColumn(
        "published_ts", evaluate_once(parse_export_time(col("published_at")))
    )
    articles = parsed.filter("published_ts IS NOT NULL").withColumns(
        {
            "article_id": regexp_extract("id", r"\Aarticle_(\d+)\z", 1),
            "extra": F.expr("map('id', id, 'headline', headline)"),
        }
    )
    return to_raw_schema(articles, origin="csv")


def _read_uniform(files: SourceFiles) -> DataFrame:
    scan = files.read("csv", header=True, escape='"', enforceSchema=False)
    column_exprs = {
        name: quote_identifier(name) if name in scan.columns else "''"
        for name in EXPORT_COLUMNS
    }
    return scan.selectExpr(
        "_metadata.file_path AS source_file",
        *(f"nullif({expr}, '') AS {name}" for name, expr in column_exprs.items()),
    )


def _split_large_exports(files: SourceFiles, file_filter: Column) -> DataFrame:
    """Split large files into rows of ``source_file`` and a ``body`` of the header plus one record.

    For each line, compute whether it ends inside quotes for both possible starting states (outside
    and inside quotes). Composing these state transitions identifies the lines that start a record.
    """
    line, text = col("piece"), col("text")
    transitions = {
        "from_outside": line.rlike(_ENDS_IN_QUOTES),
        "from_inside": concat(lit('"'), line).rlike(_ENDS_IN_QUOTES),
    }
    line_states = _propagate_quote_state(
        files.pieces(file_filter, "\n").withColumns(transitions), split_window()
    )
    splits = line_states.groupBy(*SPLIT_KEYS).agg(
        *(max_by(name, "number").alias(name) for name in transitions)
    )
    initial_states = _propagate_quote_state(splits, file_window()).select(
        *SPLIT_KEYS,
        lag("from_outside", default=False).over(file_window()).alias("starts_inside"),
    )
    ends_in_quotes = F.expr("if(starts_inside, from_inside, from_outside)")
    starts_record = ~coalesce(lag(ends_in_quotes).over(split_window()), "starts_inside")
    parts = reassemble_chunks(
        line_states.join(initial_states, SPLIT_KEYS), starts_record, "\n"
    )
    is_record = ~text.isin("", "\r")
    header = F.min(when(is_record, struct("place", "text"))).alias("header")
    headers = files.summarise(parts, octet_length(text), header)
    line_end = F.expr(r"if(is_last AND NOT ends_in_separator, '', '\n')")
    body = format_string("%s\n%s%s", "header.text", text, line_end).alias("body")
    with_header = parts.filter(is_record).join(materialize(headers), "source_file")
    return with_header.filter("place != header.place").select("source_file", body)


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Make the per-row ``from_outside`` and ``from_inside`` transitions cumulative over ``window``.

    Each transition preserves, toggles or sets the quote state. The current state is therefore the
    last value set (or the initial state), inverted once for each toggle since then.
    """
    toggle_count = count_if(F.expr("from_outside AND NOT from_inside")).over(window)
    reset_state = F.expr(
        "if(from_outside = from_inside, from_outside != flipped, NULL)"
    )
    return (
        transitions.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("last_set", last(reset_state, ignorenulls=True).over(window))
        .withColumn("from_outside", F.expr("coalesce(last_set, false) != flipped"))
        .withColumn("from_inside", F.expr("coalesce(last_set, true) != flipped"))
    )


def _fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    has_quotes = record.contains('"')
    return when(has_quotes, transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(raw: Column) -> Column:
    """Unquote and unescape a CSV field, keeping any text after the closing quote unchanged."""
    quoted_pattern = rf'\A"({_INSIDE_QUOTES})"?'
    unescaped = replace(regexp_extract(raw, quoted_pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_replace(raw, quoted_pattern, ""))
    return when(raw.startswith('"'), unquoted).otherwise(raw)

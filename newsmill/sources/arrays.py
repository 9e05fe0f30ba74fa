"""Read a JSON array that is too large for one task, regardless of its formatting.

Spark's text reader splits the file using the opening brace as the line separator. Quote parity
identifies braces inside strings, and nesting depth identifies which of the rest start a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    when,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.json_values import parse_array
from newsmill.sources.files import SourceFiles
from newsmill.sources.pieces import (
    SPLIT_KEYS,
    file_window,
    split_window,
    reassemble_chunks,
    exclusive_prefix_sum,
)
from newsmill.storage.scratch import materialize


def read_array_parts(
    files: SourceFiles, file_filter: Column, verbatim: Sequence[str]
) -> DataFrame:
    """Return ``source_file``, ``is_first`` and the records of each file part, parsed in two ways.

    ``in_array`` is null if the part cannot belong to an array of objects, and ``in_object`` if it
    cannot belong to a single object. A file is valid in either form only if all its parts are.
    """
    text, is_first, is_last = map(col, ("text", "is_first", "is_last"))
    prefixed = when(is_first, text).otherwise(concat(lit("[{"), text))
    is_blank = is_first & ~text.rlike(r"\S")
    # Every part but the last ends in a bracket or comma, so append an empty object to get valid JSON.
    array_json = when(is_last, prefixed).otherwise(concat(prefixed, lit("{}]")))
    bracketed = concat(prefixed, lit("]"))
    object_json = when(is_blank & ~is_last, "[]").when(is_last & ~is_first, bracketed)
    array_records = F.slice("parsed", 1, size("parsed") - (~is_last).cast("int"))
    parts = _split_at_record_boundaries(files.pieces(file_filter, "{"))
    # A trailing opening brace starts one more part, which is invalid in both forms.
    unclosed_files = files.summarise(parts, octet_length(text)).filter(
        "ends_in_separator"
    )
    return (
        parts.withColumn("parsed", evaluate_once(parse_array(array_json, verbatim)))
        .filter(~(is_blank & is_last))
        .select(
            "source_file",
            "is_first",
            array_records.alias("in_array"),
            evaluate_once(parse_array(object_json, verbatim)).alias("in_object"),
        )
        .unionByName(
            materialize(unclosed_files.select("source_file")), allowMissingColumns=True
        )
    )


def _split_at_record_boundaries(chunks: DataFrame) -> DataFrame:
    delimiters = regexp_replace("piece", r'(?s)\\.|[^"}\\]++', "")
    total_closes = regexp_count("marks", lit("}"))
    unquoted_closes = regexp_count(
        regexp_replace("marks", r'"[^"]*+(?:"|\z)', ""), lit("}")
    )

    def compute_depth_delta(quotes_before: Column) -> Column:
        """Return the change in nesting depth from a chunk and the opening brace that follows it."""
        opens = 1 - (quotes_before + col("quotes")) % 2
        return opens - when(quotes_before % 2 == 0, unquoted_closes).otherwise(
            total_closes - unquoted_closes
        )

    with_quote_counts = (
        chunks.withColumn("marks", delimiters)
        .withColumn("quotes", regexp_count("marks", lit('"')))
        .withColumn("quotes_before", exclusive_prefix_sum("quotes", split_window()))
    )
    prior_quotes = col("quotes_before")
    initial_states = (
        with_quote_counts.groupBy(*SPLIT_KEYS)
        .agg(
            F.sum("quotes").alias("quotes"),
            array(
                *(
                    F.sum(compute_depth_delta(prior_quotes + parity))
                    for parity in (0, 1)
                )
            ).alias("changes"),
        )
        .withColumn("odd", exclusive_prefix_sum("quotes", file_window()) % 2)
        .withColumn("change", expr("changes[odd]"))
        .select(
            *SPLIT_KEYS,
            "odd",
            exclusive_prefix_sum("change", file_window()).alias("depth"),
        )
    )
    with_state = with_quote_counts.join(initial_states, SPLIT_KEYS).withColumn(
        "change", compute_depth_delta(prior_quotes + col("odd"))
    )
    depth = col("depth") + exclusive_prefix_sum("change", split_window())
    return reassemble_chunks(
        with_state, ((prior_quotes + col("odd")) % 2 == 0) & (depth == 1), "{"
    )

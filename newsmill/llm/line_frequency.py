"""Remove boilerplate lines repeated across a host's documents, using only built-in Spark functions.

Menus, footers and notices are detected by frequency alone. Aggregations and joins use only line
hashes; the full text is joined to the line numbers to remove once, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.llm.columns import PassthroughColumns, let, text_or_empty
from newsmill.llm.text_rules import TextRules, compute_text_metrics
from newsmill.operators.groups import join_per_key
from newsmill.storage.scratch import materialize, materialize_lookup

_ASCII_NON_LETTERS = r"[^a-zA-Z\x80-\x{10FFFF}]"


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for removing frequent lines and flagging documents with too little text left."""

    max_documents: int = 5
    """Remove lines found in more than this many of a host's documents, regardless of host size."""
    max_share: float = 0.01
    """A line found in more than this fraction of a host's documents is ``widespread``."""
    min_letters_left: int = 50
    min_share_left: float = 0.25
    """A document is ``depleted`` if line removal leaves it below either of these minimums."""
    max_short_letters: int = 12
    """Lines this short recur by chance on large hosts, so they are removed only if widespread."""


def remove_frequent_lines(
    documents: DataFrame, limits: LineLimits = LineLimits(), host_col: str = "source"
) -> DataFrame:
    """Remove each host's frequent lines from the ``text`` of its documents.

    Lines are normalized to their *letters*: lowercased, with all ASCII non-letters stripped. Lines
    with no letters are always kept. Exact duplicates, including repeated rows, count as one
    document so that duplicated text is not mistaken for boilerplate.

    A longer line may be real content shared by near duplicates, so it is kept in the longest
    document containing it. Widespread lines are removed even from that document, unless the
    removals would leave it depleted.

    Returns every row, adding or overwriting ``removed_lines``, ``removed_letters`` and
    ``depleted``. Null hosts form one group, null text stays null, and a null ``doc_id`` does not
    affect the result.
    """
    return _apply_line_removals(
        documents, _find_line_removals(documents, limits, host_col), limits, host_col
    )


def evaluate_quality(
    documents: DataFrame,
    rules: TextRules = TextRules(),
    limits: LineLimits = LineLimits(),
    host_col: str = "source",
) -> DataFrame:
    """Apply :func:`compute_text_metrics`, then :func:`remove_frequent_lines`.

    Documents that pass both checks are flagged as ``kept``.
    """
    removals = _find_line_removals(documents, limits, host_col)
    cleaned = _apply_line_removals(
        compute_text_metrics(documents, rules), removals, limits, host_col
    )
    return cleaned.withColumn("kept", expr("NOT (base_failed OR depleted)"))


def _document_keys(host_col: str) -> dict[str, Column]:
    return {
        "doc_id": col("doc_id"),
        "content": xxhash64(host_col, isnull(host_col), "text"),
    }


def _find_line_removals(
    documents: DataFrame, limits: LineLimits, host_col: str
) -> DataFrame:
    """Return line ``numbers`` to remove and removed/total letter counts per affected document."""
    doc_keys = _document_keys(host_col)
    hashed_docs = materialize(
        documents.select(
            *(value.alias(name) for name, value in doc_keys.items()),
            col(host_col).alias("host"),
            transform(split(text_or_empty(), "\n"), _describe_line).alias("lines"),
        )
    )
    all_letters = aggregate(
        "lines.letters", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    lines = (
        hashed_docs.withColumn("all_letters", evaluate_once(all_letters))
        .select(*doc_keys, "host", "all_letters", inline("lines"))
        .filter("line IS NOT NULL")
    )
    frequent_lines = materialize_lookup(_frequent_lines(hashed_docs, lines, limits))
    longest_doc = F.max(struct("all_letters", "content"))["content"].alias("longest")
    matches = join_per_key(lines, frequent_lines, ["host", "line"])
    frequent_lines = materialize_lookup(
        matches.groupBy(*frequent_lines.columns).agg(longest_doc)
    )

    def agg_removals(condition: Column) -> Column:
        return struct(
            collect_list(when(condition, col("number"))).alias("numbers"),
            F.sum(when(condition, col("letters"))).alias("removed_letters"),
        )

    strict = agg_removals(expr("widespread OR NOT keeper"))
    lenient = agg_removals(~col("keeper"))
    removal = when(_is_depleted(strict["removed_letters"], limits), lenient).otherwise(
        strict
    )
    return materialize_lookup(
        join_per_key(lines, frequent_lines, ["host", "line"])
        .withColumn("keeper", expr("NOT short AND content = longest"))
        .select(*doc_keys, "all_letters", "number", "letters", "widespread", "keeper")
        .distinct()
        .groupBy(*doc_keys, "all_letters")
        .agg(removal.alias("loss"))
        .select(*doc_keys, "all_letters", "loss.*")
        .filter("removed_letters IS NOT NULL")
    )


def _apply_line_removals(
    documents: DataFrame, removals: DataFrame, limits: LineLimits, host_col: str
) -> DataFrame:
    passthrough = PassthroughColumns(documents)
    doc_keys = _document_keys(host_col)
    keyed_docs = passthrough.beside(**doc_keys, text=col("text"))
    cleaned_text = when(
        isnotnull("numbers"), let(split("text", "\n"), _drop_lines_by_number)
    )
    cleaned = join_per_key(keyed_docs, removals, list(doc_keys), "left").withColumns(
        {
            "text": coalesce(cleaned_text, "text"),
            "removed_lines": coalesce(array_size("numbers"), lit(0)).cast("bigint"),
            "removed_letters": coalesce("removed_letters", lit(0)),
            "depleted": _is_depleted(col("removed_letters"), limits),
        }
    )
    return passthrough.restore(
        cleaned, "text", "removed_lines", "removed_letters", "depleted"
    )


def _is_depleted(removed_letters: Column, limits: LineLimits) -> Column:
    remaining = col("all_letters") - removed_letters
    minimum = greatest(
        lit(limits.min_letters_left), limits.min_share_left * col("all_letters")
    )
    return coalesce(remaining < minimum, lit(False))


def _describe_line(line: Column, number: Column) -> Column:
    def build_struct(letters: Column) -> Column:
        line_hash = when(letters != "", xxhash64(lower(letters))).alias("line")
        return struct(
            number.alias("number"), line_hash, length(letters).alias("letters")
        )

    # Most regex matches would be spaces, which a literal replace removes much faster.
    without_spaces = replace(line, lit(" "))
    return let(regexp_replace(without_spaces, _ASCII_NON_LETTERS, ""), build_struct)


def _frequent_lines(
    hashed_docs: DataFrame, lines: DataFrame, limits: LineLimits
) -> DataFrame:
    doc_count = count_distinct("content")
    host_counts = hashed_docs.groupBy("host").agg(doc_count.alias("of_host"))
    is_short = (F.max("letters") <= limits.max_short_letters).alias("short")
    line_counts = lines.groupBy("host", "line").agg(
        doc_count.alias("holders"), is_short
    )
    repeated = join_per_key(
        line_counts.filter(col("holders") > limits.max_documents), host_counts, ["host"]
    )
    is_widespread = (col("holders") > limits.max_share * col("of_host")).alias(
        "widespread"
    )
    return repeated.select("host", "line", "short", is_widespread).filter(
        "widespread OR NOT short"
    )


def _drop_lines_by_number(lines: Column) -> Column:
    retained_numbers = array_except(sequence(lit(0), size(lines) - 1), "numbers")
    return array_join(
        transform(retained_numbers, lambda number: get(lines, number)), "\n"
    )

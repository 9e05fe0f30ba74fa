"""Per-document metrics for detecting low-quality text, using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from newsmill.llm.columns import WORD_PATTERN, PassthroughColumns, let, text_or_empty

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters typical of markup, menus and spam.
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class TextRules:
    """Thresholds for rejecting texts that are too short or have too many repeated n-gram words."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def compute_text_metrics(
    documents: DataFrame, rules: TextRules = TextRules()
) -> DataFrame:
    """Add or overwrite the :data:`TEXT_METRICS` and ``base_failed`` columns based on ``text``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by repeated n-grams.
    Null text is treated as empty and fails. Rows are evaluated independently, without a shuffle.
    """
    passthrough = PassthroughColumns(documents)
    text = text_or_empty()

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        metrics = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            _count_repeated_words(words, rules.window_words),
        )
        return struct(
            *(m.cast("bigint").alias(name) for m, name in zip(metrics, TEXT_METRICS))
        )

    # Emit the metrics from a generator so they are computed once, however often they are used.
    metrics = array(let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics))
    with_metrics = passthrough.beside(text=col("text")).select("*", inline(metrics))
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    failed = (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )
    return passthrough.restore(
        with_metrics.withColumn("base_failed", failed), *TEXT_METRICS, "base_failed"
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count words covered by repeated n-grams. A hash precheck skips the sort for most texts."""
    num_ngrams = size(words) - ngram_size + 1

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(ngrams, index + offset)["wording"] for offset in (-1, 1)
            )
            return (ngram["wording"] == prev_text) | (ngram["wording"] == next_text)

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def build_ngram(start: Column) -> Column:
        # Index each word, since a slice would take time linear in the length of the whole text.
        ngram_text = concat_ws(" ", *(get(words, start + i) for i in range(ngram_size)))
        return struct(ngram_text.alias("wording"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(lit(ngram_size), start - get(starts, i - 1))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = sort_array(transform(sequence(lit(0), num_ngrams - 1), build_ngram))
    num_distinct = size(
        array_distinct(F.slice(_window_hashes(words, ngram_size), 1, num_ngrams))
    )
    exact_count = let(let(ngrams, find_repeat_starts), count_covered_words)
    return (
        when(num_ngrams < 2, 0)
        .when(num_distinct == num_ngrams, 0)
        .otherwise(exact_count)
    )


def _window_hashes(words: Column, ngram_size: int) -> Column:
    """Hash the n-gram starting at each word by recursively combining the hashes of its halves."""
    if ngram_size == 1:
        return transform(words, lambda word: xxhash64(word))

    def combine_hashes(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, ngram_size // 2 + 1, size(half_hashes))
        return zip_with(half_hashes, shifted, lambda left, right: xxhash64(left, right))

    return let(_window_hashes(words, ngram_size - ngram_size // 2), combine_hashes)

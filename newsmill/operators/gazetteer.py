"""Dictionary-based entity matching for people, organizations and places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    flatten,
    forall,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.text import words
from newsmill.operators.lookup import MAX_INLINE_BYTES, KeyValueLookup


class Gazetteer:
    """Entity matcher built from ``entity_id``, ``entity_type`` and a lower-case ``phrase``.

    A *mention* is a token span that matches a phrase and is not nested in a longer match.
    Partially overlapping matches are both kept. Matching is linear in the text length, and a token
    that does not start any phrase costs a single lookup.
    """

    def __init__(
        self, names: DataFrame, max_inline_bytes: int = MAX_INLINE_BYTES
    ) -> None:
        first_token = words("phrase")[0]
        length = size(words("phrase"))
        lengths_desc = sort_array(collect_set(length), asc=False)
        entities = sort_array(collect_list(struct("entity_id", "entity_type")))
        self._longest = names.agg(F.max(length)).first()[0] or 1
        self._lengths = KeyValueLookup(
            names.groupBy(first_token).agg(lengths_desc), max_inline_bytes
        )
        self._entities = KeyValueLookup(
            names.groupBy("phrase").agg(entities), max_inline_bytes
        )

    def with_mentions(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add ``mentions``: ``word_position`` (1-based), ``length``, ``phrase`` and ``entities``."""
        tokenised_df = df.withColumn("_words", tokens)
        lengths_df = self._lengths.values_of(tokenised_df, col("_words"), "_lengths")
        candidates_df = lengths_df.withColumn(
            "_runs", _candidate_runs(col("_words"), col("_lengths"))
        )
        entities_df = self._entities.values_of(
            candidates_df, col("_runs.phrase"), "_entities"
        )
        matches = zip_with(
            "_runs",
            "_entities",
            lambda span, entities: when(
                entities.isNotNull(), span.withField("entities", entities)
            ),
        )
        return (
            entities_df.withColumn("_listed", array_compact(matches))
            .withColumn("mentions", evaluate_once(self._outermost(col("_listed"))))
            .drop("_words", "_lengths", "_runs", "_entities", "_listed")
        )

    def with_entity_ids(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``entity_ids``: the distinct entities mentioned in a headline, sorted ascending."""
        entity_ids = expr(
            "sort_array(array_distinct(flatten(mentions.entities).entity_id))"
        )
        mentions_df = self.with_mentions(cleaned_df, words("clean_headline"))
        return mentions_df.withColumn("entity_ids", entity_ids).drop("mentions")

    def _outermost(self, spans: Column) -> Column:
        """Drop nested spans. Only a bounded number of preceding spans can contain a given span."""

        def end_position(span: Column) -> Column:
            return span.word_position + span.length

        def is_outermost(span: Column, index: Column) -> Column:
            lookback = sequence(greatest(index - self._longest**2, lit(0)), index)
            return forall(
                lookback,
                lambda i: (i == index) | (end_position(spans[i]) < end_position(span)),
            )

        return F.filter(spans, is_outermost)


def _candidate_runs(tokens: Column, lengths: Column) -> Column:
    """Return spans matching a phrase's first token and length, by position, then longest first."""

    def build_span(start: Column, length: Column) -> Column:
        # Index each token, because slicing takes time proportional to the whole array.
        span_tokens = transform(
            sequence(start, start + length - 1), lambda index: get(tokens, index)
        )
        position = (start + 1).alias("word_position")
        phrase = concat_ws(" ", span_tokens).alias("phrase")
        return struct(position, length.alias("length"), phrase)

    spans_per_token = transform(
        lengths, lambda sizes, start: transform(sizes, lambda n: build_span(start, n))
    )
    spans = flatten(array_compact(spans_per_token))
    return F.filter(
        spans, lambda span: span.word_position + span.length - 1 <= size(tokens)
    )

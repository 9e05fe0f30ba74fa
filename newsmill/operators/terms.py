"""Term extraction: tokenise headlines and remove stop words, regardless of language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
    when,
    zip_with,
)

from newsmill.functions.text import words
from newsmill.operators.lookup import KeyValueLookup


def explode_terms(
    cleaned_df: DataFrame, stop_words: DataFrame, repeats: bool = False
) -> DataFrame:
    """Return one row per article and distinct ``term``, or per occurrence if ``repeats`` is set."""
    tokens = (
        words("clean_headline") if repeats else array_distinct(words("clean_headline"))
    )
    stop_terms = stop_words.selectExpr("token AS term")
    return cleaned_df.withColumn("term", explode(tokens)).join(
        stop_terms, "term", "left_anti"
    )


class StopWords:
    """A stop word filter that operates on token arrays, keeping one row per headline."""

    def __init__(self, stop_words: DataFrame) -> None:
        self.tokens = stop_words.select("token").distinct()
        self._listed = KeyValueLookup(self.tokens.withColumn("listed", lit(True)))

    def with_terms(self, df: DataFrame, text_col: str = "clean_headline") -> DataFrame:
        """Add the array ``terms`` from a normalised text, preserving token order and duplicates."""
        tokenised_df = df.withColumn("_words", words(text_col))
        flagged_df = self._listed.values_of(tokenised_df, col("_words"), "_listed")
        terms = zip_with(
            "_words",
            "_listed",
            lambda token, stop_flag: when(stop_flag.isNull(), token),
        )
        return flagged_df.withColumn("terms", array_compact(terms)).drop(
            "_words", "_listed"
        )

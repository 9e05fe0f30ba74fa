"""Sentiment scorers and score range validation."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_set,
    greatest,
    lit,
    map_from_entries,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
)

from newsmill.functions.text import headline_language, words
from newsmill.operators.lookup import MAX_INLINE_BYTES, KeyValueLookup

Scorer = Callable[[DataFrame], DataFrame]
"""Adds a numeric ``sentiment_score`` to articles that have a ``clean_headline``."""

SCORE_RANGE = (-1.0, 1.0)


def neutral_scorer(articles: DataFrame) -> DataFrame:
    """Assign a score of 0 to every headline. This is the default scorer."""
    return articles.withColumn("sentiment_score", lit(0.0))


def column_scorer(score_fn: Callable[[Column], Column]) -> Scorer:
    """Build a scorer from a function of the headline column, e.g. an expression or a pandas UDF."""

    @wraps(score_fn, updated=())
    def scorer(articles: DataFrame) -> DataFrame:
        return articles.withColumn("sentiment_score", score_fn(col("clean_headline")))

    return scorer


def python_scorer(score_fn: Callable[[str], float | None]) -> Scorer:
    """Build a scorer from a per-headline Python function, applied over Arrow batches."""
    score_udf = pandas_udf(lambda headlines: headlines.map(score_fn), "double")
    return wraps(score_fn, updated=())(column_scorer(score_udf))


def get_scorer_name(scorer: Scorer) -> str:
    """Return the name that identifies a scorer across runs.

    This is its function or class name, followed by its ``version`` attribute if it has one.
    """
    name = getattr(scorer, "__qualname__", type(scorer).__qualname__)
    return f"{name} {scorer.version}" if hasattr(scorer, "version") else name


def score_articles(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Score articles for the cleaned zone. Scores are floats, or null if NaN or outside [-1, 1]."""
    score = col("sentiment_score")
    validated_score = when(score.between(*SCORE_RANGE), score.cast("float"))
    return scorer(articles).withColumn("sentiment_score", validated_score)


def filter_valid_ratings(labels: DataFrame) -> DataFrame:
    """Return the human labels whose ``rating`` is within ``SCORE_RANGE``."""
    return labels.where(col("rating").between(*SCORE_RANGE))


class Lexicon:
    """A callable scorer backed by sentiment weights keyed on ``language`` and ``token``."""

    def __init__(
        self, entries: DataFrame, max_inline_bytes: int = MAX_INLINE_BYTES
    ) -> None:
        self.entries = entries
        weights = collect_set(struct("language", "weight"))
        weights_by_language = map_from_entries(sort_array(weights))
        self._tokens = KeyValueLookup(
            entries.groupBy("token").agg(weights_by_language), max_inline_bytes
        )
        self.version = self._tokens.fingerprint

    def __call__(self, articles: DataFrame) -> DataFrame:
        """Add ``matched_words`` and ``sentiment_score`` (their mean weight, or 0 if none match).

        Translated headlines are looked up in English, and all others in the article's language.
        """
        matched_df = self.match(
            articles, col("clean_headline"), headline_language(), "_weights"
        )
        return matched_df.withColumns(
            {
                "matched_words": size("_weights"),
                "sentiment_score": mean_weight("_weights"),
            }
        ).drop("_weights")

    def match(
        self, df: DataFrame, text: Column, language: Column, output_col: str
    ) -> DataFrame:
        """Add the array ``output_col`` with the weight of each lexicon match in a normalised text.

        Repeated tokens are included. Weights are sorted so that floating-point rounding of their
        sum does not depend on word order.
        """
        weights_df = self._tokens.values_of(
            df, words(text), output_col, lambda weights: weights[language]
        )
        return weights_df.withColumn(output_col, sort_array(array_compact(output_col)))


def total_weight(weights_col: str) -> Column:
    """Return the sum of a weights array produced by :meth:`Lexicon.match`."""
    return aggregate(weights_col, lit(0.0), lambda acc, weight: acc + weight)


def mean_weight(weights_col: str) -> Column:
    """Return the mean of a weights array produced by :meth:`Lexicon.match`, or 0 if it is empty."""
    return total_weight(weights_col) / greatest(size(weights_col), lit(1))

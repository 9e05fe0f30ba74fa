"""Unsupervised topic modelling on headline terms.

The model is a mixture of unigrams (Nigam et al., 2000): each headline has one topic, and each topic
is a distribution over terms. On short texts this separates topics better than LDA, which must
estimate a per-document topic mixture from only a few words. A term counts once per headline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    when,
)

from newsmill.functions.text import is_in_english, is_usable, normalise
from newsmill.models.bayes import NaiveBayes
from newsmill.models.blocks import count_term_occurrences, text_blocks
from newsmill.operators.groups import top_per_group
from newsmill.operators.terms import StopWords, explode_terms
from newsmill.storage.scratch import materialize_with_metrics


@dataclass(frozen=True)
class TopicModel:
    mixture: NaiveBayes

    @classmethod
    def train(
        cls,
        cleaned: DataFrame,
        stop_words: StopWords,
        topic_count: int = 8,
        iterations: int = 15,
        seed: int = 0,
    ) -> TopicModel:
        """Train on all English headlines, deduplicated and weighted by frequency.

        Topics are initialised by hash. Each expectation maximisation iteration is then one job that
        soft-assigns headlines to topics and computes expected term counts. Only the model is
        transferred in each iteration; the headlines are not reshuffled.
        """
        headlines = cleaned.filter(is_in_english()).groupBy("clean_headline").count()
        texts, metrics = materialize_with_metrics(
            stop_words.with_terms(headlines).selectExpr(
                "array_distinct(terms) AS terms", "count"
            ),
            uses=count_term_occurrences(),
        )
        initial_topic = expr(f"pmod(xxhash64(terms, {seed}), {topic_count})")
        counts_sql = ", ".join(
            f"if(topic = {topic}, count, 0)" for topic in range(topic_count)
        )
        term_counts = texts.withColumn("topic", initial_topic).selectExpr(
            "explode(terms) AS term", f"array({counts_sql}) AS counts"
        )
        mixture = NaiveBayes.of_shares(term_counts, topic_count)
        with text_blocks(texts, metrics["uses"]) as blocks:
            for _ in range(iterations):
                term_counts = blocks.shares(mixture.probability_table(), mixture.priors)
                mixture = NaiveBayes.of_shares(term_counts, topic_count)
        return cls(mixture)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        return cls(NaiveBayes.load(spark, path))

    def save(self, path: str) -> None:
        """Save the model, including its full vocabulary."""
        self.mixture.save(path)

    def with_other_languages(
        self, cleaned: DataFrame, stop_words: StopWords
    ) -> TopicModel:
        """Return a model with the same topics, extended with source-language terms.

        Each original title is counted under the topic of its translation. Training on all
        languages at once would instead produce topics that each represent one language.
        """
        title = col("title")
        topic_count = len(self.mixture.totals)
        translated = cleaned.filter(isnotnull("en_title") & is_usable(title))
        assigned = self.assign(translated, stop_words, always=True)
        originals = assigned.withColumn("clean_headline", normalise(title))
        source_terms = explode_terms(originals, stop_words.tokens)
        term_counts = source_terms.selectExpr(
            "term", _one_hot_topic_sql("topic", topic_count)
        )
        return TopicModel(
            NaiveBayes.of_shares(self.mixture.table.union(term_counts), topic_count)
        )

    def leading_terms(self, top_n: int = 10) -> DataFrame:
        """Return each topic's ``top_n`` terms, with their within-topic probability as ``weight``."""
        by_topic = posexplode(self.mixture.term_probabilities()).alias(
            "topic", "weight"
        )
        weights = self.mixture.table.select("term", by_topic)
        top_terms = top_per_group(
            weights, ["topic"], [desc("weight"), "term"], top_n, "term_rank"
        )
        return top_terms.select("topic", "term_rank", "term", "weight")

    def assign(
        self, cleaned: DataFrame, stop_words: StopWords, always: bool = False
    ) -> DataFrame:
        """Add each headline's most likely ``topic`` and its probability, ``topic_share``.

        Both are null for headlines containing only stop words, unless ``always`` is true.
        """
        texts = stop_words.with_terms(cleaned)
        has_topic = lit(always) | (size("terms") > 0)
        return self.mixture.with_chances(texts, array_distinct("terms")).select(
            *cleaned.columns,
            when(has_topic, col("likeliest")).alias("topic"),
            when(has_topic, col("best_chance")).alias("topic_share"),
        )


def _one_hot_topic_sql(topic_col: str, topic_count: int) -> str:
    """Return a SQL expression that one-hot encodes ``topic_col`` as an array."""
    return (
        f"array({', '.join(f'double({topic_col} = {n})' for n in range(topic_count))})"
    )

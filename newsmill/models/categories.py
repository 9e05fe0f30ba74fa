"""Predict an article's category from its headline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from newsmill.functions.text import words
from newsmill.models.bayes import NaiveBayes
from newsmill.schema import CATEGORIES


def is_labelled() -> Column:
    """Return whether ``category`` exactly matches an editorial category. Never null."""
    return coalesce(col("category").isin(*CATEGORIES), lit(False))


@dataclass(frozen=True)
class CategoryModel:
    """A language-agnostic Naive Bayes classifier over headline words."""

    classifier: NaiveBayes

    @classmethod
    def train(cls, articles: DataFrame) -> CategoryModel:
        """Train on the labelled articles. Every row counts, including duplicate headlines."""
        label = array_position(lit(list(CATEGORIES)), col("category")) - 1
        examples = (
            articles.filter(is_labelled())
            .select(_terms(), label)
            .toDF("terms", "label")
        )
        return cls(NaiveBayes.fit(examples, len(CATEGORIES)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        return cls(NaiveBayes.load(spark, path))

    def save(self, path: str) -> None:
        self.classifier.save(path)

    def predict(self, articles: DataFrame) -> DataFrame:
        """Add ``predicted_category``, which is always one of the editorial categories."""
        category_name = lit(list(CATEGORIES))[col("likeliest")]
        predictions = self.classifier.with_chances(articles, _terms())
        return predictions.select(
            *articles.columns, category_name.alias("predicted_category")
        )

    def complete(self, articles: DataFrame) -> DataFrame:
        """Replace each null or non-editorial ``category`` with the predicted category."""
        category = when(is_labelled(), col("category")).otherwise(
            col("predicted_category")
        )
        return (
            self.predict(articles)
            .withColumn("category", category)
            .drop("predicted_category")
        )


def accuracy_per_category(predictions: DataFrame) -> DataFrame:
    """Return the labelled article count and prediction accuracy for each category."""
    return (
        predictions.filter(is_labelled())
        .groupBy("category")
        .agg(
            count("*").alias("article_count"),
            expr("count_if(predicted_category = category) / count(*) AS accuracy"),
        )
    )


def _terms() -> Column:
    return array_distinct(words("clean_headline"))

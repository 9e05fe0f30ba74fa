"""A sentiment scorer trained on human ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    transform,
    xxhash64,
)

from newsmill.functions.text import words
from newsmill.operators.groups import join_per_key
from newsmill.operators.scoring import SCORE_RANGE, filter_valid_ratings
from newsmill.storage.scratch import materialize_with_metrics

# The elastic-net penalty on the summed squared error, and its L1 ratio. Most words carry no
# sentiment, and the L1 term zeroes their weights. Chosen by cross-validation on training labels.
_PENALTY, _L1_SHARE = 0.3, 0.7

# Number of buckets for feature hashing. Only buckets seen in training get a weight.
_NUM_FEATURES = 1 << 18


def rated_headlines(cleaned: DataFrame, labels: DataFrame) -> DataFrame:
    """Join valid labels to headlines, using the lexicographic minimum across article versions."""
    rated = cleaned.join(labels, "article_id", "left_semi")
    headlines = rated.groupBy("article_id").agg(
        F.min("clean_headline").alias("clean_headline")
    )
    return join_per_key(filter_valid_ratings(labels), headlines, ["article_id"])


@dataclass(frozen=True)
class SentimentModel:
    """A bag-of-words linear model of headline sentiment, callable as an article scorer."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, rated: DataFrame) -> SentimentModel:
        """Train a model to predict ``rating`` from ``clean_headline``.

        Ratings are aggregated to one weighted example per headline, which preserves the best fit.
        """
        headlines = rated.groupBy("clean_headline").agg(
            avg("rating").alias("label"), count("*").alias("ratings")
        )
        labelled = headlines.select(
            _feature_indices().alias("slots"), "label", "ratings"
        )
        # One neutral example acts as a prior and ensures the training set is never empty.
        neutral = rated.sparkSession.range(1, numPartitions=1).selectExpr(
            "array('0')", "0D", "1L"
        )
        examples, metrics = materialize_with_metrics(
            labelled.union(neutral), ratings=F.sum("ratings")
        )
        vectorizer = CountVectorizer(
            inputCol="slots", outputCol="present", vocabSize=_NUM_FEATURES, binary=True
        )
        # L2-normalise so that a pasted article body has no more influence than a headline.
        normalizer = Normalizer(inputCol="present", outputCol="direction")
        regression = LinearRegression(
            featuresCol="direction",
            weightCol="ratings",
            regParam=_PENALTY / metrics["ratings"],
            elasticNetParam=_L1_SHARE,
            standardization=False,
            solver="l-bfgs",
            maxIter=50,
            tol=1e-4,
        )
        return cls(Pipeline(stages=[vectorizer, normalizer, regression]).fit(examples))

    @classmethod
    def load(cls, path: str) -> SentimentModel:
        return cls(PipelineModel.load(path))

    @property
    def version(self) -> str:
        """An identifier that is unique per training run and stable across save and load."""
        return self.pipeline.uid

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    def __call__(self, articles: DataFrame) -> DataFrame:
        """Add ``sentiment_score``, clamped to [-1, 1]. Most unseen words have zero weight."""
        min_score, max_score = map(lit, SCORE_RANGE)
        predicted = self.pipeline.transform(
            articles.withColumn("slots", _feature_indices())
        )
        score = greatest(min_score, least(max_score, "prediction"))
        return predicted.withColumn("sentiment_score", score).drop(
            "slots", "present", "direction", "prediction"
        )


def held_out_errors(scored: DataFrame, training_mean: float) -> dict[str, float | None]:
    """Return the RMSE of the model and of a baseline that always predicts the training mean."""

    def rmse(prediction):
        return sqrt(avg((col("rating") - prediction) ** 2))

    errors = scored.agg(
        rmse(col("sentiment_score")).alias("model"),
        rmse(training_mean).alias("baseline"),
    )
    return errors.first().asDict()


def _feature_indices() -> Column:
    def hash_word(word: Column) -> Column:
        return pmod(xxhash64(word), lit(_NUM_FEATURES)).cast("string")

    return transform(words("clean_headline"), hash_word)

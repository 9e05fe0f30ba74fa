"""Multinomial Naive Bayes with no limit on vocabulary size.

The model is a materialized table with one row per term, and texts are scored by joining on their
terms. Small inputs are joined token by token and large inputs are scored in blocks. Both strategies
give the same class probabilities. The vocabulary is never pruned.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, count, explode_outer, expr, to_json

from newsmill.functions.text import digest
from newsmill.models.blocks import (
    count_term_occurrences,
    fits_in_one_block,
    predict_in_blocks,
)
from newsmill.operators.groups import join_per_key
from newsmill.storage.locations import Location
from newsmill.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class NaiveBayes:
    table: DataFrame
    """One row per ``term`` with its per-class ``counts``."""
    totals: list[float]
    """The sum of the smoothed term counts for each class."""
    priors: list[float]
    smoothing: float

    @classmethod
    def of_shares(
        cls, term_counts: DataFrame, num_classes: int, smoothing: float = 1.0
    ) -> NaiveBayes:
        """Build a model with uniform priors by summing per-class ``counts`` for each ``term``."""
        sums_sql = ", ".join(f"sum(double(counts[{n}]))" for n in range(num_classes))
        table, metrics = materialize_with_metrics(
            term_counts.groupBy("term").agg(expr(f"array({sums_sql}) AS counts")),
            terms=count("*"),
            sums=expr(f"array({sums_sql})"),
        )
        smoothing_total = smoothing * max(metrics["terms"], 1)
        totals = [(total or 0) + smoothing_total for total in metrics["sums"]]
        return cls(table, totals, [1.0] * num_classes, smoothing)

    @classmethod
    def fit(
        cls, examples: DataFrame, num_classes: int, smoothing: float = 1.0
    ) -> NaiveBayes:
        """Train on ``terms`` and a zero-based ``label``. Every row counts, including duplicates."""
        example_counts = materialize(examples.groupBy("terms", "label").count())
        counts_sql = ", ".join(f"if(label = {n}, count, 0)" for n in range(num_classes))
        term_counts = example_counts.selectExpr(
            "explode(terms) AS term", f"array({counts_sql}) AS counts"
        )
        class_counts = dict(example_counts.groupBy("label").sum("count").collect())
        priors = [class_counts.get(n, 0) + 1.0 for n in range(num_classes)]
        return replace(
            cls.of_shares(term_counts, num_classes, smoothing), priors=priors
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        params = json.loads(Location(spark, f"{path}/classes.json").read_text())
        return cls(spark.read.parquet(f"{path}/terms"), **params)

    def save(self, path: str) -> None:
        self.table.write.parquet(f"{path}/terms")
        params = {
            "totals": self.totals,
            "priors": self.priors,
            "smoothing": self.smoothing,
        }
        Location(self.table.sparkSession, f"{path}/classes.json").create_text(
            json.dumps(params)
        )

    def term_probabilities(self) -> Column:
        """Return an array column of P(term | class) for each row of the model table."""
        return expr(f"array({', '.join(self._probabilities())})")

    def probability_table(self) -> DataFrame:
        """Return each ``term`` with its per-class ``probabilities``."""
        return self.table.select(
            "term", self.term_probabilities().alias("probabilities")
        )

    def weigh(self, texts: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``chances``, the posterior probability of each class.

        The other columns must uniquely identify a text. Out-of-vocabulary terms are ignored. Every
        term occurrence may be shuffled, so use this only for small inputs.
        """
        keys = texts.drop("terms").columns
        classes = range(len(self.totals))
        log_scores = (
            expr(
                f"coalesce(sum(ln({probability})), 0) + {math.log(prior)}D AS evidence_{n}"
            )
            for n, probability, prior in zip(
                classes, self._probabilities(), self.priors
            )
        )
        score_cols = [f"evidence_{n}" for n in classes]
        odds = [f"exp({name} - most)" for name in score_cols]
        return (
            texts.select(*keys, explode_outer("terms").alias("term"))
            .join(self.table, "term", "left")
            .groupBy(*keys)
            .agg(*log_scores)
            .withColumn("most", array_max(array(*score_cols)))
            .withColumn("all_odds", expr(" + ".join(odds)))
            .withColumn(
                "chances", expr(f"array({', '.join(f'{o} / all_odds' for o in odds)})")
            )
            .drop(*score_cols, "most", "all_odds")
        )

    def with_chances(self, df: DataFrame, terms: Column) -> DataFrame:
        """Classify each row by its terms, scoring duplicate texts only once.

        Adds the class probabilities (``chances``), the predicted class (``likeliest``) and its
        probability (``best_chance``).
        """
        distinct_texts = df.select(terms.alias("terms")).distinct()
        materialized, metrics = materialize_with_metrics(
            distinct_texts, uses=count_term_occurrences()
        )
        texts = materialized.withColumn("_text", digest(to_json("terms")))
        if fits_in_one_block(metrics["uses"]):
            scored = self.weigh(texts)
        else:
            scored = predict_in_blocks(
                texts, metrics["uses"], self.probability_table(), self.priors
            )
        # Take the argmax before the join so most callers avoid shuffling the probability arrays.
        predictions = scored.selectExpr(
            "*",
            "int(array_position(chances, array_max(chances))) - 1 AS likeliest",
            "array_max(chances) AS best_chance",
        )
        keyed = df.withColumn("_text", digest(to_json(terms)))
        return join_per_key(keyed, predictions, ["_text"]).drop("_text")

    def _probabilities(self) -> list[str]:
        return [
            f"(counts[{n}] + {self.smoothing}D) / {t}D"
            for n, t in enumerate(self.totals)
        ]

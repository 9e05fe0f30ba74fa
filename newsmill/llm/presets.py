"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from newsmill.llm.mixing import Schedule, plan_mix
from newsmill.llm.tokenizer import Tokenizer
from newsmill.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.5

# Mean weights are 5, 2 and 1. Training favors high-weight sources early and ends more balanced.
_SCHEDULES = (
    Schedule.ramp(7, 3),
    Schedule.ramp(2, 2),
    Schedule((0, 0.5, 1), (0.5, 0.5, 2.5)),
)


def plan_curriculum(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, assigning schedules to sources round-robin."""
    return plan_mix(
        documents,
        lambda sources: dict(zip(sources, cycle(_SCHEDULES))),
        budget=1.5,
        max_epochs=2,
    )


def load_word_tokenizer(
    spark: SparkSession, folder: str | None = None, end_id: int = 0
) -> Tokenizer:
    """Load the lowercase 49,408-token BPE from ``folder`` (default: local ``$TOKENIZER_DIR``)."""
    folder = folder or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return Tokenizer(spark, f"{folder}/word_bpe_49k.json", end_id)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given deterministic fold. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_toxicity_holdout() -> Column:
    return in_fold(0, 5)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out 20% of the labels for evaluation."""
    return ToxicityModel.from_documents(
        documents, labels.filter(~is_toxicity_holdout())
    )

"""Helpers for building synthetic test documents."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsmill.llm.columns import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "É é İ ΟΔΟΣ \U0001f600 é\x1c\x85 end",
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def folded_words(text: str | None) -> list[str]:
    return tokenize((text or "").encode().lower().decode())


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples; source defaults to "web"."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, source string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names are likely to collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("decoy") for name in (*column_names, "carried_0", "a.b")}
    )

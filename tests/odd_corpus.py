"""A small synthetic corpus with many nulls, ties, duplicates and boundary values."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import table

_WORDS = [
    "Good",
    "BAD",
    "fine",
    "the",
    "New",
    "York",
    "Times",
    "ΟΔΟΣ",
    "İz",
    "ｚ",
    "𝐚",
    "7",
    "_",
]
_SOURCES = ["Wire", "wire ", "WIRE", "Post", "ΟΔΟΣ", "οδος", "ｚ", "𝐚", " ", "", None]
_TIMES = [
    "2020-12-31T23:59:59.999999Z",
    "2020-12-31T23:30:00-05:00",
    "2020/12/30 00:00:00",
    "2021-1-1",
    " 2021-01-03 ",
    "2021-01-05T00:00:00.000001Z",
    "2021-01-29",
    "2021-07-01T00:00:00+00:00",
    "1969-12-31T23:59:59.5Z",
    "2021-02-30",
    "",
    None,
]


def write_edge_case_corpus(spark: SparkSession, folder: Path) -> str:
    rng = random.Random(6)

    def generate_title() -> str | None:
        phrase = rng.choice([" ", "-", ",\n"]).join(
            rng.choices(_WORDS, k=rng.randint(1, 4))
        )
        return rng.choice([phrase] * 6 + ["New York Times: good", "", "?!", None])

    def generate_row() -> tuple:
        return (
            rng.choice([0, 0, 2**63 - 300]) + rng.randrange(-5, 300),
            generate_title(),
            rng.choice([generate_title(), None]),
            rng.choice(["en", "en", "de", "de", "EN", "", None]),
            rng.choice(_SOURCES),
            rng.choice([None, "", f"id-{rng.randrange(20_000)}"]),
            rng.choice(["sports", "world", "Sports", "", None]),
            rng.choice([None, "", f"https://news.example/{rng.randrange(400)}"]),
            rng.choice(_TIMES),
            rng.choice(_TIMES),
        )

    duplicate_row = (
        1,
        "The York good",
        None,
        "en",
        "Post",
        "p",
        "world",
        "u",
        "2021-1-1",
        None,
    )
    renamed_row = (2, "Fine", None, "en", "𝐚", "p", None, None, None, None)
    ratings = [-1.0, -0.25, 0.0, 1.0, 5.0, float("nan"), None]
    tables = {
        "articles": [
            *(generate_row() for _ in range(400)),
            *[duplicate_row] * 200,
            renamed_row,
        ],
        "sentiment_labels": [
            (n, rng.randrange(400), rng.choice(ratings)) for n in range(200)
        ],
        "sentiment_lexicon": [
            ("en", "good", 0.75),
            ("en", "bad", -0.75),
            ("en", "fine", 0.0),
            ("de", "bad", 0.375),
        ],
        "stop_words": [("en", "the"), ("de", "the")],
        "entity_names": [
            (1, "place", "new york"),
            (2, "place", "york"),
            (3, "person", "york"),
            (4, "organization", "new york times"),
            (4, "organization", "times"),
            (5, "place", "οδος"),
        ],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)

"""Generate any number of synthetic articles to test a deployment without real data."""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    map_from_arrays,
    pmod,
    size,
    timestamp_seconds,
    xxhash64,
)

from newsmill.functions.times import format_export_time
from newsmill.schema import CATEGORIES, EXPORT_COLUMNS

# The languages of the synthetic articles.
LANGUAGES = ("en", "es", "fr", "de", "pt", "it", "nl", "pl", "ru", "ar")

OUTLETS = tuple(
    f"{place} {kind}"
    for place in ("Harbour", "Highland", "Lakeside", "Meadow", "Valley")
    for kind in ("Courier", "Wire")
)

# Languages not listed here fall back to the English headlines.
HEADLINES = {
    "en": (
        "Council approves the new harbour bridge",
        "Drought threatens this year's harvest",
        "Night trains return after ten years",
        "Museum recovers a stolen painting",
    ),
    "es": (
        "El ayuntamiento aprueba el nuevo puente",
        "La sequía amenaza la cosecha",
        "Vuelven los trenes nocturnos",
    ),
    "fr": (
        "Le conseil approuve le nouveau pont",
        "La sécheresse menace la récolte",
        "Les trains de nuit sont de retour",
    ),
    "de": (
        "Stadtrat billigt die neue Hafenbrücke",
        "Dürre bedroht die Ernte",
        "Nachtzüge kehren zurück",
    ),
}


def synthetic_articles(
    spark: SparkSession, count: int = 50_000, year: int = 2021, seed: int = 0
) -> DataFrame:
    """Generate ``count`` articles in the CSV export schema, uniformly distributed over ``year``.

    Each is collected 1 to 24 hours after publication. Values are derived from a hash of the seed
    and the row number, so the output is deterministic across clusters and retries.
    """
    row_number = col("number")

    def random_int(salt: str, upper_bound: Column | int) -> Column:
        return pmod(xxhash64(row_number, lit(seed), lit(salt)), lit(upper_bound)).cast(
            "int"
        )

    def random_choice(salt: str, choices: Column) -> Column:
        return choices[random_int(salt, size(choices))]

    by_language = map_from_arrays(
        _array_literal(list(HEADLINES)), array(*map(_array_literal, HEADLINES.values()))
    )
    headlines = coalesce(by_language[col("language")], by_language["en"])
    seconds_in_year = (365 + calendar.isleap(year)) * 86_400
    year_start = lit(calendar.timegm((year, 1, 1, 0, 0, 0))).cast("bigint")
    published = year_start + random_int("published", seconds_in_year)
    collected = published + (random_int("collected", 24) + 1) * 3600
    return (
        spark.range(count)
        .toDF("number")
        .withColumn("language", random_choice("language", _array_literal(LANGUAGES)))
        .withColumns(
            {
                "id": format_string("article_%08d", row_number),
                "title": format_string(
                    "%s - Story %d", random_choice("title", headlines), row_number
                ),
                "headline": random_choice("headline", headlines),
                "source": random_choice("source", _array_literal(OUTLETS)),
                "published_at": format_export_time(timestamp_seconds(published)),
                "collected_at": format_export_time(timestamp_seconds(collected)),
                "url": format_string("https://news.example/articles/%d", row_number),
                "category": random_choice("category", _array_literal(CATEGORIES)),
            }
        )
        .select(*EXPORT_COLUMNS)
    )


def _array_literal(values: Sequence[str]) -> Column:
    return lit(list(values))

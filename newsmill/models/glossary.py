"""A word-for-word glossary into English, learned from titles and their translations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    zip_with,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.text import (
    is_in_english,
    is_usable,
    language_code,
    normalise,
    words,
)
from newsmill.operators.groups import join_per_key
from newsmill.operators.lookup import KeyValueLookup
from newsmill.storage.scratch import materialize, materialize_lookup

# Alignment weight of a translated word, by its offset from the source word's relative position.
_OFFSET_WEIGHTS = {-1: 1, 0: 2, 1: 1}


def learn_glossary(articles: DataFrame, min_strength: float = 0.1) -> DataFrame:
    """Return the most likely ``english`` translation for each ``language`` and ``token``.

    Each word is aligned only with words near the same relative position in the translation, so the
    cost is linear in text length. ``strength`` is the geometric mean of the pair's share of each
    word's total alignment weight, scaled so that words that always align score 1.
    Language codes are normalised, so ``ES`` and ``es-MX`` both count towards ``es``.
    """
    pairs = materialize(_word_pairs(articles))
    totals = pairs.groupBy("language", "english").agg(
        F.sum("weight").alias("of_english")
    )
    pairs = join_per_key(pairs, materialize_lookup(totals), ["language", "english"])
    tokens = pairs.groupBy("language", "token").agg(
        F.sum("weight").alias("of_token"),
        expr("min(struct(-weight / sqrt(of_english) AS doubt, english)) AS best"),
    )
    scale = sum(_OFFSET_WEIGHTS.values()) / _OFFSET_WEIGHTS[0]
    strength = least(expr("-best.doubt / sqrt(of_token)") * scale, lit(1.0))
    scored = tokens.select(
        "language", "token", "best.english", strength.alias("strength")
    )
    return scored.filter(col("strength") >= min_strength)


def with_english_gloss(cleaned: DataFrame, glossary: DataFrame) -> DataFrame:
    """Add ``gloss``: the clean headline if it is in English, otherwise a word-by-word translation.

    Words missing from the glossary, such as names, are left unchanged.
    """
    keyed = glossary.filter("token != english").selectExpr(
        "token || ' ' || language", "english"
    )
    # The glossary is large and few headlines need it, so a join is cheaper than inlining per task.
    lookup = KeyValueLookup(
        materialize_lookup(keyed.toDF("key", "english")), max_inline_bytes=0
    )
    title_words = _title_words(col("title"))
    keys = transform(title_words, lambda word: concat_ws(" ", word, _language()))
    gloss = zip_with(
        "_english", title_words, lambda english, word: coalesce(english, word)
    )
    glossed = (
        lookup.values_of(cleaned.filter(~is_in_english()), keys, "_english")
        .withColumn("gloss", array_join(gloss, " "))
        .drop("_english")
    )
    english = cleaned.filter(is_in_english()).withColumn("gloss", col("clean_headline"))
    return english.unionByName(glossed)


def _word_pairs(articles: DataFrame) -> DataFrame:
    """Return the total alignment ``weight`` per language, title word and translated word."""
    title = col("title")
    translation = col("en_title")
    offset_weights = map_from_arrays(
        lit(list(_OFFSET_WEIGHTS)), lit(list(_OFFSET_WEIGHTS.values()))
    )
    aligned_position = expr(
        "CAST((position + 0.5D) * size(translated) / size(original) AS int)"
    )
    return (
        articles.filter(
            _language().isNotNull() & is_usable(title) & is_usable(translation)
        )
        .select(_language().alias("language"), title, translation)
        # Pairs repeat often in a single-language partition, so partial aggregation cuts the shuffle.
        .repartitionByRange("language", "title", "en_title")
        .distinct()
        .withColumn("original", evaluate_once(_title_words(title)))
        .withColumn("translated", evaluate_once(words(normalise(translation))))
        .select("*", posexplode("original").alias("position", "token"))
        .select("*", explode(offset_weights).alias("offset", "weight"))
        .withColumn("english", get("translated", aligned_position + col("offset")))
        .filter("english IS NOT NULL")
        .groupBy("language", "token", "english")
        .agg(F.sum("weight").alias("weight"))
    )


def _language() -> Column:
    return language_code(col("language"))


def _title_words(title: Column) -> Column:
    return words(normalise(title, keep_marks=True))

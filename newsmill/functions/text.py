"""Headline selection, normalisation and tokenisation for text in any script."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    substring,
    trim,
    unhex,
)

# Letters, numbers and underscore. The common a-z range comes first because range checks are fast.
_WORD_CHARACTERS = r"a-z\p{L}\p{N}_"


def headline() -> Column:
    """Return an article's English title, falling back to its original title.

    Only a null translation triggers the fallback. An empty translation is returned as is, and the
    article is dropped downstream.
    """
    return coalesce("en_title", "title")


def headline_language() -> Column:
    """Return the language of :func:`headline`: English if translated, else the source language."""
    return expr("CASE WHEN en_title IS NOT NULL THEN 'en' ELSE language END")


def language_code(language: Column) -> Column:
    """Return the lowercase primary language subtag (``pt`` for ``pt-BR``), or null if absent."""
    return nullif(lower(regexp_extract(language, r"\A *([A-Za-z]*)", 1)), lit(""))


def is_in_english() -> Column:
    return headline_language().eqNullSafe("en")


def normalise(text: Column, keep_marks: bool = False) -> Column:
    """Normalise text to lowercase words separated by single spaces. Null becomes an empty string.

    Any sequence of characters other than Unicode letters, numbers and underscore is a separator.
    This includes combining marks, which splits words in Devanagari, Thai or vocalised Arabic.
    Set ``keep_marks`` to preserve them.
    """
    word_chars = _WORD_CHARACTERS + (r"\p{M}" if keep_marks else "")
    # Skip single spaces: those no-op replacements would otherwise dominate the cost.
    separator = f"[^{word_chars}](?:[^{word_chars}]++|(?<! ))"
    return lower(trim(regexp_replace(coalesce(text, lit("")), separator, " ")))


def is_usable(text: Column) -> Column:
    """Check whether :func:`normalise` would return a non-empty string.

    Never returns null, and short-circuits at the first word character.
    """
    return coalesce(text.rlike(f"[{_WORD_CHARACTERS}]"), lit(False))


def words(normalised: Column | str) -> Column:
    """Split normalised text into words, keeping duplicates."""
    return split(normalised, " ")


def digest(text: Column | str) -> Column:
    """Return a 16-byte truncated SHA-256 hash of the text for use in equality comparisons.

    The probability of any collision among a trillion distinct texts is about one in 10^15.
    """
    return unhex(substring(sha2(text, 256), 1, 32))

"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, regexp_count, transform

from newsmill.schema import quote_identifier

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a sequence of characters other than ASCII whitespace."""


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


class PassthroughColumns:
    """Passes input columns through an operator under temporary aliases to avoid name collisions."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._names = {
            f"carried_{index}": name for index, name in enumerate(rows.columns)
        }

    def beside(self, **working_columns: Column) -> DataFrame:
        """Select the aliased columns plus working columns, which may reference original names."""
        aliased = (
            col(quote_identifier(name)).alias(alias)
            for alias, name in self._names.items()
        )
        return self._rows.select(
            *aliased, *(value.alias(name) for name, value in working_columns.items())
        )

    def exposing(self, *names: str) -> DataFrame:
        """Select the aliased columns plus the given columns under their original names."""
        return self.beside(**{name: col(name) for name in names})

    def update(self, rows: DataFrame, **overrides: Column) -> DataFrame:
        """Select only the original columns, replacing those named in ``overrides``."""
        pairs = self._names.items()
        return rows.select(
            *(overrides.get(name, col(alias)).alias(name) for alias, name in pairs)
        )

    def restore(self, rows: DataFrame, *new_columns: str) -> DataFrame:
        """Select the original columns, then ``new_columns``, which replace any of the same name."""
        retained = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in new_columns
        }
        return rows.select(
            *(col(alias).alias(name) for alias, name in retained.items()), *new_columns
        )

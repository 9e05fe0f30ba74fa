"""Per-group operations that remain distributed under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from newsmill.storage.scratch import materialize


def join_per_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key only if both sides of the join come directly from
    a shuffle, which is not the case for an aggregate joined on its grouping keys. Null-safe join
    keys are partitioned differently from grouping keys, which forces the required shuffle.
    """
    key_aliases = {key: f"_{key}_of_group" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not move a group to one task."""
    aggregated_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_per_key(df, aggregated_df, keys)


def bounds(column: str) -> tuple[Column, Column]:
    """Return a column's min and max aggregates, aliased as ``least`` and ``greatest``."""
    return F.min(column).alias("least"), F.max(column).alias("greatest")


def with_group_min(
    df: DataFrame, bounds_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add ``least``, the group minimum of ``column``, using the per-group :func:`bounds`.

    Most groups have a single distinct value and need no lookup. The rest are materialized so that
    Spark knows their size and shuffles ``df`` only if they are too large to broadcast.
    """
    multi_value_groups = materialize(
        bounds_df.filter("least != greatest").select(*keys, "least")
    )
    return join_per_key(df, multi_value_groups, keys, "left").withColumn(
        "least", coalesce("least", column)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a task contributes at most
    ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

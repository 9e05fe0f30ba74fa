"""Reassemble the records of a large file from chunks read by multiple tasks.

Whether a chunk starts a record depends on the preceding parser state, such as an open quote. Each
format therefore computes a state transition per input split, propagates the state across the file's
few splits, and then within each split. A task only sees its own split and the records that cross
its boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    lead,
    sort_array,
    struct,
)

from newsmill.storage.scratch import materialize

SPLIT_KEYS = ["source_file", "split_start"]


def split_window() -> WindowSpec:
    return Window.partitionBy(*SPLIT_KEYS).orderBy("number")


def file_window() -> WindowSpec:
    return Window.partitionBy("source_file").orderBy("split_start")


def exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window) - col(column)


def reassemble_chunks(
    chunks: DataFrame, starts_part: Column, separator: str
) -> DataFrame:
    """Concatenate chunks into parts, starting a new part wherever ``starts_part`` is true.

    Each part has ``source_file``, the sort key ``place``, ``text``, ``is_first`` and ``is_last``.
    """

    def concat_in_order(order_col: str, text_col: str) -> Column:
        ordered = sort_array(collect_list(struct(order_col, text_col)))
        return array_join(ordered[text_col], separator).alias("text")

    # Only the first and last fragments of a split can continue in another split.
    is_boundary = expr(
        f"part = 0 OR part = max(part) OVER (PARTITION BY {', '.join(SPLIT_KEYS)})"
    )
    fragments = materialize(
        chunks.withColumn("begins", starts_part)
        .withColumn("part", count_if("begins").over(split_window()))
        .groupBy(*SPLIT_KEYS, "part")
        .agg(concat_in_order("number", "piece"))
        .withColumns({"place": struct("split_start", "part"), "is_loose": is_boundary})
    )
    fragment_window = Window.partitionBy("source_file").orderBy("place")
    boundary_parts = (
        fragments.filter("is_loose")
        .withColumn("run", count_if(col("part") > 0).over(fragment_window))
        .groupBy("source_file", "run")
        .agg(F.min("place").alias("place"), concat_in_order("place", "text"))
        .select(
            "source_file", "place", "text", lead("run").over(fragment_window).isNull()
        )
    )
    interior_parts = fragments.filter("NOT is_loose").selectExpr(
        *boundary_parts.columns[:3], "false AS is_last"
    )
    return interior_parts.union(boundary_parts).withColumn(
        "is_first", expr("place.split_start + place.part = 0")
    )

"""Distributed prefix sums over arbitrarily large groups."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, lit

from newsmill.operators.groups import join_per_key
from newsmill.storage.scratch import materialize, materialize_with_metrics

_MAX_SLICE_ROWS = 100_000


def assign_offsets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``offset``, the exclusive prefix sum of ``size`` per ``group``, ordered by ``rank``.

    ``rank`` must be a 64-bit hash. Returns the rows with offsets and the total ``size`` per
    ``group``. To avoid skew, each group is sliced into rank ranges that are summed separately. The
    offsets do not depend on the slice boundaries.
    """
    counts, metrics = materialize_with_metrics(
        df.groupBy("group").count(), rows=F.sum("count")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = min(
        _MAX_SLICE_ROWS, math.ceil((metrics["rows"] or 1) / (2 * num_partitions))
    )
    normalized_rank = col("rank") / 2.0**64 + 0.5
    sliced = join_per_key(df, counts, ["group"]).withColumn(
        "slice", floor(normalized_rank * ceil(col("count") / rows_per_slice))
    )

    def sum_preceding(keys: list[str], *order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    keys = ["group", "slice"]
    total_size = F.sum("size").alias("size")
    slices = materialize(
        sliced.groupBy(*keys)
        .agg(total_size)
        .withColumn("start", sum_preceding(["group"], "slice"))
    )
    offset = col("start") + sum_preceding(keys, "rank", "size")
    with_offsets = join_per_key(sliced, slices.drop("size"), keys).withColumn(
        "offset", offset
    )
    return with_offsets.select(*df.columns, "offset"), slices.groupBy("group").agg(
        total_size
    )


def with_stored_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus each row's global ``position`` across the source Parquet files.

    A sorted table's order is preserved only by its file names and the row order within each file.
    The position is null if the DataFrame is not read directly from Parquet files.
    """
    try:
        with_metadata = df.select(
            *columns, "_metadata.file_path", "_metadata.row_index"
        )
    except AnalysisException:
        return df.select(*columns, lit(None).cast("bigint").alias("position"))
    offset = F.sum("count").over(Window.orderBy("file_path")) - col("count")
    file_offsets = (
        with_metadata.groupBy("file_path")
        .count()
        .select("file_path", offset.alias("before"))
    )
    position = expr("before + row_index").alias("position")
    return with_metadata.join(materialize(file_offsets), "file_path").select(
        *columns, position
    )

"""Compaction of the small files created by repeated appends."""

from __future__ import annotations

import logging
import math
from collections.abc import Container, Mapping
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from newsmill.storage.scratch import materialize
from newsmill.storage.tables import PartitionedTable, Period

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024


def file_statistics(
    table: PartitionedTable, partitions: Container[Period] | None = None
) -> DataFrame:
    """Return ``files`` and ``bytes`` totals per partition, using only the file listing."""
    return (
        table.files(partitions)
        .groupBy(*table.keys)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(
    table: PartitionedTable,
    partitions: Container[Period] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite partitions that have more files than their size requires, leaving rows unchanged.

    An interrupted compaction does not lose or duplicate rows: the next write to the table
    completes it. Returns ``files_before`` and ``files_after`` for each selected partition.
    """
    table.finish_pending_steps()
    stats_before = materialize(file_statistics(table, partitions))
    target_file_counts = {}
    for *partition, file_count, size_bytes in stats_before.collect():
        target_count = max(math.ceil(size_bytes / target_bytes), 1)
        if target_count < file_count:
            target_file_counts[table.period(*partition)] = target_count
    table.rewrite_once(
        f"compact-{uuid4().hex}",
        table.read_stored(target_file_counts),
        target_file_counts,
        lambda df: _repartition_for_compaction(df, table.keys, target_file_counts),
    )
    log.info("compacted %d partitions of %s", len(target_file_counts), table.root)
    stats_after = file_statistics(table, partitions).withColumnRenamed(
        "files", "files_after"
    )
    return stats_before.join(stats_after, list(table.keys)).selectExpr(
        *table.keys, "files AS files_before", "files_after"
    )


def _repartition_for_compaction(
    df: DataFrame, keys: tuple[str, ...], target_file_counts: Mapping[Period, int]
) -> DataFrame:
    """Distribute each table partition's rows over a dedicated range of tasks.

    Rows are hashed by source file name and row index rather than by value, so duplicate rows
    spread evenly and the assignment is deterministic across task retries.
    """
    *offsets, task_count = accumulate(target_file_counts.values(), initial=0)
    task_ranges_sql = ", ".join(
        f"'{' '.join(map(str, partition))}', named_struct('first', {offset}, 'count', {count})"
        for (partition, count), offset in zip(target_file_counts.items(), offsets)
    )
    task_range = expr(f"map({task_ranges_sql})[concat_ws(' ', {', '.join(keys)})]")
    position_hash = expr("xxhash64(_metadata.file_name, _metadata.row_index)")
    task_id = (task_range["first"] + pmod(position_hash, task_range["count"])).cast(
        "int"
    )
    return (
        df.withColumn("_task", task_id)
        .repartitionById(task_count, "_task")
        .drop("_task")
    )

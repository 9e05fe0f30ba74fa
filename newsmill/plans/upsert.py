"""Upserts into partitioned tables with one row per key."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, greatest, struct, when

from newsmill.functions.times import parse_time
from newsmill.periods import Month
from newsmill.plans.compact import compact
from newsmill.storage.lake import Lake
from newsmill.storage.scratch import materialize, materialize_with_metrics
from newsmill.storage.tables import PartitionedTable, Period

log = logging.getLogger(__name__)

# Order matters: the columns after the key are compared in this order to pick the latest version.
LATEST_ARTICLE_COLUMNS = {
    "article_id": "bigint",
    "collected_ts": "timestamp",
    "published_ts": "timestamp",
    "title": "string",
    "category": "string",
    "source_name": "string",
}


def upsert(
    table: PartitionedTable,
    step: str,
    updates: DataFrame,
    key: str,
    resolve_conflict: Callable[[Column, Column], Column],
) -> list[Period]:
    """Upsert ``updates``, which must be unique by ``key``, and return the changed partitions.

    New keys are inserted. For an existing key, ``resolve_conflict`` takes the stored and new rows
    and returns the row to keep, all as structs. A row may move to another partition. Unchanged
    partitions are not rewritten, and the operation is idempotent for a given ``step`` name.
    """
    if (committed_partitions := table.finished_step(step)) is not None:
        return committed_partitions
    row_struct = f"struct({', '.join(table.columns)})"
    stored, new = col("stored"), col("new")
    updates = materialize(updates)
    matched = _filter_by_keys(table, updates.select(key))
    joined = updates.selectExpr(key, f"{row_struct} AS new").join(
        matched.selectExpr(key, f"{row_struct} AS stored"), key, "left"
    )
    merged_row = when(stored.isNull(), new).otherwise(resolve_conflict(stored, new))
    changed, metrics = materialize_with_metrics(
        joined.select(key, "stored", merged_row.alias("kept")).filter(
            "NOT (kept <=> stored)"
        ),
        **{
            side: collect_set(array(*(f"{side}.{name}" for name in table.keys)))
            for side in ("stored", "kept")
        },
    )
    periods = sorted(
        {table.period(*p) for side in metrics.values() for p in side if None not in p}
    )
    unchanged = table.read(periods).join(changed.select(key), key, "left_anti")
    table.rewrite_once(step, unchanged.unionByName(changed.select("kept.*")), periods)
    log.info("rewrote %d partitions of %s", len(periods), table.root)
    return periods


def _filter_by_keys(table: PartitionedTable, keys: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that match the materialized ``keys``.

    Only the key column is read from partitions without a match. If ``keys`` is small enough for
    Spark to broadcast, the table is scanned without a shuffle.
    """
    partitions = table.partitions_of(table.read().join(keys, keys.columns, "left_semi"))
    return table.read(partitions).join(keys, keys.columns, "left_semi")


@dataclass(frozen=True)
class MergeOnRead:
    """A merge-on-read table for frequent small upserts, whose cost depends only on batch size.

    ``stored`` may have several rows per ``key``. ``merge`` deduplicates them to one per key, and
    must give the same result regardless of row order and batching.
    """

    stored: PartitionedTable
    key: str
    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, step: str, updates: DataFrame) -> None:
        """Append ``updates`` once per ``step``, without reading or rewriting existing rows."""
        self.stored.append_once(step, self.merge(updates))

    def read(self) -> DataFrame:
        return self.merge(self.stored.read())

    def compact(self) -> None:
        """Deduplicate partitions with duplicate keys, then compact small files across the table."""
        self.stored.finish_pending_steps()
        dupes = self.stored.read().groupBy(self.key).count().filter("count > 1")
        parts = self.stored.partitions_of(
            self.stored.read().join(dupes, self.key, "left_semi")
        )
        self.stored.rewrite_once(
            f"merge-{uuid4().hex}", self.merge(self.stored.read(parts)), parts
        )
        compact(self.stored)


def latest_articles_table(lake: Lake) -> PartitionedTable:
    return lake.table("latest_articles", Month, LATEST_ARTICLE_COLUMNS)


def merge_latest_versions(table: PartitionedTable, articles: DataFrame) -> list[Period]:
    """Upsert the latest version of each timestamped article and return the changed months.

    The most recently collected version is kept. Ties are broken by the remaining columns, with
    nulls sorting lowest, so the merge is idempotent and independent of delivery order. Records
    with a null ``article_id`` are dropped.
    """
    valid_articles = articles.filter("article_id IS NOT NULL")
    versions = valid_articles.withColumn(
        "collected_ts", parse_time(col("collected_at"))
    )
    latest = versions.groupBy("article_id").agg(
        F.max(struct(*table.columns)).alias("version")
    )
    latest = latest.select("version.*")
    table.finish_pending_steps()
    if not table.partitions():
        return list(table.append(latest).rows)
    return upsert(table, f"merge-{uuid4().hex}", latest, "article_id", greatest)

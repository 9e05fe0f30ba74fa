"""Delete a withdrawn outlet's articles from every zone and the serving table."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from newsmill.periods import Month
from newsmill.plans.curate import curate_quarters, read_cleaned_quarters
from newsmill.schema import conform_to_schema
from newsmill.serving.stats_table import QuarterlyStats
from newsmill.storage.lake import Lake
from newsmill.storage.scratch import materialize, scratch_scope
from newsmill.storage.tables import PartitionedTable

log = logging.getLogger(__name__)


def purge_outlet(lake: Lake, source_name: str) -> dict[Month, int]:
    """Delete every article that has a raw row with this ``source_name``.

    All versions of a matching article are deleted, whatever their source name, as are the outlet's
    rows without an ID. Only affected months and affected published quarters are rewritten. The raw
    zone is purged last, so rerunning an interrupted purge finds the same articles.

    Return the number of raw rows deleted per month.
    """
    is_from_outlet = col("source_name").eqNullSafe(source_name)
    for zone in (lake.raw, lake.cleaned):
        zone.finish_pending_steps()

    with scratch_scope():
        outlet_rows = lake.raw.read().filter(is_from_outlet)
        ids_to_purge = materialize(
            outlet_rows.selectExpr("article_id", "true AS _purged").distinct()
        )

        def add_purge_flag(df: DataFrame) -> DataFrame:
            joined = df.join(ids_to_purge, "article_id", "left")
            return joined.withColumn("_purged", is_from_outlet | isnotnull("_purged"))

        def count_affected_rows(zone: PartitionedTable) -> dict[Month, int]:
            counts = (
                add_purge_flag(zone.read())
                .filter("_purged")
                .groupBy("year", "month")
                .count()
            )
            return {
                Month(year, month): count
                for year, month, count in sorted(counts.collect())
            }

        def rewrite_partitions(
            zone: PartitionedTable, months: dict[Month, int]
        ) -> None:
            retained_rows = add_purge_flag(
                conform_to_schema(zone.read_stored(months), zone.columns)
            ).filter("NOT _purged")
            zone.rewrite_once(
                f"purge-{uuid4().hex}", retained_rows.drop("_purged"), months
            )

        raw_months = count_affected_rows(lake.raw)
        cleaned_months = count_affected_rows(lake.cleaned)
        rewrite_partitions(lake.cleaned, cleaned_months)
        quarters = {m.quarter for m in raw_months | cleaned_months}
        stats = QuarterlyStats(lake)
        if published_quarters := lake.curated.partitions(quarters):
            curate_quarters(lake, published_quarters)
        if serving_quarters := stats.table.partitions(quarters):
            stats.load(
                read_cleaned_quarters(lake, serving_quarters), scope=serving_quarters
            )
        rewrite_partitions(lake.raw, raw_months)
    log.info(
        "purged %d raw rows in %d months", sum(raw_months.values()), len(raw_months)
    )
    return raw_months

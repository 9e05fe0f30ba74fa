"""Zone-level checks: partition previews, reconciliation and the pre-publish quality gate."""

from __future__ import annotations

import logging
from collections.abc import Container

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, col, expr, lit

from newsmill.operators.aggregates import article_count
from newsmill.operators.cleaning import with_quarter
from newsmill.periods import ALL_MONTHS, Quarter
from newsmill.plans.curate import curate_quarters, read_cleaned_quarters
from newsmill.quality.suite import profile_columns
from newsmill.storage.lake import Lake
from newsmill.storage.scratch import materialize
from newsmill.storage.tables import PartitionedTable, Period

log = logging.getLogger(__name__)


def preview(table: PartitionedTable, partition: Period, num_rows: int = 5) -> DataFrame:
    """Print ``num_rows`` untruncated rows of a partition and return its stored columns' profile.

    If the partition does not exist, use the schema of the latest one and report zero counts.
    """
    existing = table.partitions()
    df = table.read_stored(
        [partition] if partition in existing else existing[-1:]
    ).drop(*table.keys)
    if partition not in existing:
        df = df.limit(0)
    df.show(num_rows, truncate=False)
    return profile_columns(df)


def reconcile(lake: Lake) -> DataFrame:
    """Compare quarterly article counts across zones. ``stale`` quarters need to be re-curated."""
    zones = {
        "raw_count": with_quarter(lake.raw.read()).withColumn("article_count", lit(1)),
        "cleaned_count": with_quarter(lake.cleaned.read()).withColumn(
            "article_count", lit(1)
        ),
        "curated_count": lake.curated.read(),
    }
    raw, cleaned, curated = (
        df.select("year", "quarter", "article_count", lit(zone).alias("zone"))
        for zone, df in zones.items()
    )
    return (
        raw.union(cleaned)
        .union(curated)
        .groupBy("year", "quarter")
        .agg(
            *(
                expr(f"sum(if(zone = '{zone}', article_count, 0)) AS {zone}")
                for zone in zones
            )
        )
        .selectExpr(
            "*",
            "raw_count - cleaned_count AS dropped_count",
            "curated_count != cleaned_count AS stale",
        )
    )


def publish_passing_quarters(
    lake: Lake,
    quarters: Container[Quarter] = ALL_MONTHS,
    max_invalid_percent: float = 5,
) -> DataFrame:
    """Curate quarters whose months all pass the quality gate; store and return monthly results.

    A row is invalid if its language or source is null. A month passes if its invalid rows do not
    exceed ``max_invalid_percent``. A failing quarter keeps its previously published data.
    """
    monthly_checks = (
        read_cleaned_quarters(lake, quarters)
        .groupBy("year", "month")
        .agg(
            article_count(),
            expr("count_if(language IS NULL OR source_name IS NULL) AS faulty_count"),
        )
        .withColumn(
            "month_passed",
            col("faulty_count") * 100 <= col("article_count") * max_invalid_percent,
        )
    )
    all_passed = bool_and("month_passed").over(Window.partitionBy("year", "quarter"))
    results = materialize(
        with_quarter(monthly_checks).withColumn("quarter_published", all_passed)
    )
    passing_quarters = lake.curated.partitions_of(results.filter("quarter_published"))
    curate_quarters(lake, passing_quarters)
    log.info("published %s", ", ".join(map(str, passing_quarters)) or "nothing")
    return lake.store_report("publish_gate", results.drop("quarter"))

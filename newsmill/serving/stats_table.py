"""The serving table ``quarterly_stats``: article count and mean sentiment by quarter and category."""

from __future__ import annotations

import logging
from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, date_trunc

from newsmill.operators.aggregates import quarterly_sentiment
from newsmill.operators.scoring import Scorer, neutral_scorer
from newsmill.periods import Quarter
from newsmill.plans.clean import enrich
from newsmill.plans.curate import read_cleaned_quarters
from newsmill.schema import conform_to_schema, to_ddl
from newsmill.storage.lake import Lake
from newsmill.storage.tables import PartitionedTable, WriteReport

log = logging.getLogger(__name__)

STATS_COLUMNS = {
    "year": "int",
    "quarter": "int",
    "category": "string",
    "article_count": "bigint",
    "avg_sentiment": "float",
    "created_at": "timestamp",
}


class QuarterlyStats:
    """Serving table partitioned by year and quarter, sorted by category within each partition."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.table = PartitionedTable(
            lake.spark,
            lake.path("quarterly_stats"),
            Quarter,
            STATS_COLUMNS,
            order_by=["category"],
        )

    def create_if_absent(self) -> None:
        """Write the table's schema file, or validate it if it already exists."""
        schema_file = self.table.root / "_schema"
        expected_ddl = to_ddl(STATS_COLUMNS)
        if not schema_file.exists():
            schema_file.create_text(expected_ddl)
        elif schema_file.read_text() != expected_ddl:
            raise ValueError(
                f"{self.table.root} was declared as {schema_file.read_text()}"
            )

    def load(self, cleaned: DataFrame, scope: Container[Quarter] = ()) -> WriteReport:
        """Overwrite the quarters present in ``cleaned`` and clear any others in ``scope``."""
        self.create_if_absent()
        stats = quarterly_sentiment(cleaned, ["category"]).withColumn(
            "created_at", date_trunc("second", current_timestamp())
        )
        report = self.table.replace(conform_to_schema(stats, STATS_COLUMNS), scope)
        log.info("%s", report)
        return report

    def add_delivery(
        self, name: str, articles: DataFrame, scorer: Scorer = neutral_scorer
    ) -> list[Quarter]:
        """Append timestamped articles to the cleaned zone; reload and return the affected quarters.

        The append is idempotent per delivery ``name``, so replaying a delivery changes no counts.
        """
        step = f"delivery-{name}"
        cleaned = self.lake.cleaned
        cleaned.append_once(
            step, enrich(cleaned.gather(articles), scorer), gathered=True
        )
        quarters = {month.quarter for month in cleaned.finished_step(step)}
        self.load(read_cleaned_quarters(self.lake, quarters))
        return sorted(quarters)

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the Spark catalog for SQL consumers."""
        location = self.table.root.path.replace("\\", "\\\\").replace("'", "\\'")
        self.lake.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(STATS_COLUMNS)})
                USING parquet PARTITIONED BY (year, quarter) LOCATION '{location}'""",
            args={"name": name},
        )
        self.lake.spark.catalog.recoverPartitions(name)

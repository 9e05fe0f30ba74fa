"""Data lake zones for raw, cleaned and curated article data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsmill.periods import Month, Quarter
from newsmill.schema import CLEANED_COLUMNS, CURATED_COLUMNS, RAW_COLUMNS, Columns
from newsmill.session import configure
from newsmill.storage.locations import Location
from newsmill.storage.scratch import scratch_folder
from newsmill.storage.tables import PartitionedTable, Period


def raw_zone(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the raw zone table located at ``root``."""
    return PartitionedTable(spark, root, Month, RAW_COLUMNS)


def write_snapshot(folder: Location, df: DataFrame) -> DataFrame:
    """Write ``df`` to the next ``edition=N`` subfolder of ``folder`` and read it back."""
    versions = [
        int(snapshot.name.partition("=")[2]) for snapshot in folder.glob("edition=*")
    ]
    path = f"{folder}/edition={max(versions, default=0) + 1}"
    df.write.parquet(path)
    return folder.spark.read.schema(df.schema).parquet(path)


class Lake:
    """A data lake with three zones and their auxiliary tables under one base path.

    ``raw`` holds articles as ingested, and ``cleaned`` holds usable articles with a cleaned
    headline and sentiment score. Both are partitioned by publication month. ``curated`` holds
    counts and mean sentiment by quarter. The raw zone can be located outside the base path.
    """

    def __init__(self, spark: SparkSession, base: str, raw: str | None = None) -> None:
        self.spark = configure(spark)
        self.base = Location(spark, base)
        self.raw = raw_zone(spark, raw or self.path("raw"))
        self.cleaned = self.table("cleaned", Month, CLEANED_COLUMNS)
        self.curated = self.table("curated", Quarter, CURATED_COLUMNS)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch storage that lasts until the application ends."""
        return cls(spark, scratch_folder(spark, "lake").path)

    def path(self, name: str) -> str:
        return (self.base / name).path

    def table(
        self, name: str, period: type[Period], columns: Columns
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), period, columns)

    def store_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next versioned snapshot of a report and read it back."""
        return write_snapshot(self.base / "reports" / name, df)

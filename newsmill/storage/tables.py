"""Parquet tables partitioned by calendar period, with support for idempotent writes.

Assumes a single writer at a time. Each write is one Spark job across all its partitions, and
collects row counts during the write to avoid a second scan.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Container, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import expr, substring_index

from newsmill.periods import Day, Month, Quarter
from newsmill.schema import ALIASES, PARQUET_OPTIONS, Columns, conform_to_schema, to_ddl
from newsmill.storage.locations import Location, ManagedFolder

log = logging.getLogger(__name__)

Period = Day | Month | Quarter
WriteLayout = Callable[[DataFrame], DataFrame]

_PARTITION_DIGITS = {"year": 4, "quarter": 1, "month": 2, "day": 2}

# Exceeds the number of months with a four-digit year. Below this many distinct items,
# ``approx_top_k`` evicts nothing, so its per-partition counts are exact.
_MAX_PARTITIONS = 130_000


@dataclass(frozen=True)
class WriteReport:
    """Summary of a write: row counts per partition in calendar order, and emptied partitions."""

    path: str
    rows: dict[Period, int]
    emptied: tuple[Period, ...] = ()
    measures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return sum(self.rows.values())

    def __str__(self) -> str:
        lines = [f"{self.total} rows written to {self.path}"]
        lines += [f"  {partition}: {count}" for partition, count in self.rows.items()]
        lines += [f"  {partition}: emptied" for partition in self.emptied]
        return "\n".join(lines)


class PartitionedTable:
    """A Parquet table with Hive-style partitions such as ``year=YYYY/month=MM``.

    ``period`` defines the partition columns, which are integers in DataFrames and are not stored
    in the data files. ``columns`` is the schema returned by :meth:`read`; individual files may
    have extra or missing columns. Rows are sorted by ``order_by`` within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: type[Period],
        columns: Columns,
        order_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.period = period
        self.keys = period._fields
        self.columns = {**columns, **dict.fromkeys(self.keys, "int")}
        self.order_by = tuple(order_by)
        self._steps = self.root / "_steps"

    def partitions(self, periods: Container[Period] | None = None) -> list[Period]:
        """List existing partitions in calendar order, optionally limited to ``periods``."""
        return sorted(p for p in self._folders() if periods is None or p in periods)

    def partitions_of(self, df: DataFrame) -> list[Period]:
        """List the distinct partition values in ``df``, in calendar order."""
        return sorted(
            self.period(*row) for row in df.select(*self.keys).distinct().collect()
        )

    def folder_of(self, partition: Period) -> Location:
        parts = (
            f"{key}={n:0{_PARTITION_DIGITS[key]}d}"
            for key, n in zip(self.keys, partition)
        )
        return self.root / "/".join(parts)

    def read(
        self, periods: Container[Period] | None = None, also: Columns | None = None
    ) -> DataFrame:
        """Read the declared columns plus those in ``also``, optionally limited to ``periods``.

        Columns are resolved by name or alias in each file, so partitions may differ in schema.
        A missing partition yields no rows; an unreadable one fails the job that reads it.
        """
        columns = {**self.columns, **(also or {})}
        aliases = {old: columns[new] for old, new in ALIASES.items() if new in columns}
        reader = self.spark.read.format("parquet").schema(
            to_ddl({**columns, **aliases})
        )
        return conform_to_schema(self._scan(reader, periods), columns)

    def read_stored(self, periods: Container[Period] | None = None) -> DataFrame:
        """Read the selected partitions with schema merging, keeping stored names and types."""
        return self._scan(
            self.spark.read.format("parquet").option("mergeSchema", True), periods
        )

    def files(self, periods: Container[Period] | None = None) -> DataFrame:
        """Return each data file's partition, name, size and write time without opening it."""
        listing_df = self._scan(self.spark.read.format("binaryFile"), periods)
        columns = {"path": "string", "length": "bigint", "written_at": "timestamp"}
        metadata_df = conform_to_schema(
            listing_df.withColumnRenamed("modificationTime", "written_at"), columns
        )
        file_name = substring_index("path", "/", -1).alias("file_name")
        return metadata_df.select(*self.keys, file_name, "length", "written_at")

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition columns to avoid writing many small files.

        Unlike a repartition by key, a rebalance splits a large partition across tasks. Writes do
        this by default. Pass ``gathered=True`` to skip it for data that is already clustered by
        partition, such as data read from a table with the same partitioning.
        """
        return df.hint("rebalance", *self.keys)

    def append(self, df: DataFrame, *, gathered: bool = False) -> WriteReport:
        """Append ``df`` to the table."""
        self.finish_pending_steps()
        return self._write(df if gathered else self.gather(df), self.root, "append")

    def replace(
        self,
        df: DataFrame,
        scope: Container[Period] = (),
        *,
        gathered: bool = False,
        **measures: Column,
    ) -> WriteReport:
        """Overwrite the partitions present in ``df`` and truncate any others in ``scope``.

        ``measures`` are aggregate metrics collected during the write and included in the report.
        """
        self.finish_pending_steps()
        return self._overwrite(df if gathered else self.gather(df), scope, measures)

    def finished_step(self, step_id: str) -> list[Period] | None:
        """Return the partitions changed by a step, or None if it has not been committed."""
        self.finish_pending_steps()
        manifest = self._note("applied", step_id)
        return (
            self._partitions_in(json.loads(manifest.read_text()))
            if manifest.exists()
            else None
        )

    def append_once(
        self, step_id: str, df: DataFrame, *, gathered: bool = False
    ) -> WriteReport:
        """Append ``df`` exactly once per ``step_id``, even if an earlier attempt was interrupted.

        Files are staged, marked complete by a manifest, and then moved into the table. After a
        failure, the next operation to find the pending manifest moves the remaining files.
        """
        if self.finished_step(step_id) is not None:
            return WriteReport(self.root.path, {})
        staging = ManagedFolder(self._steps, "staged")
        report = self._write(df if gathered else self.gather(df), staging, "append")
        self._apply(self._announce(step_id, "append", staging, report.rows))
        staging.discard()
        return report

    def rewrite_once(
        self,
        step_id: str,
        df: DataFrame,
        scope: Collection[Period],
        layout: WriteLayout | None = None,
    ) -> None:
        """Overwrite the partitions in ``scope`` with data derived from this table, once per step.

        Overwrites are not atomic, so a partial failure would destroy the only copy of the input.
        The new rows are staged first so that the overwrite can be retried from the staged copy.
        ``layout`` controls how rows are distributed across tasks, and therefore output files.
        """
        if not scope or self.finished_step(step_id) is not None:
            return
        staging = ManagedFolder(self._steps, "staged")
        df.write.options(**PARQUET_OPTIONS).parquet(staging.path, mode="append")
        manifest = self._announce(
            step_id, "rewrite", staging, scope, to_ddl(dict(df.dtypes))
        )
        self._apply(manifest, layout)
        staging.discard()

    def finish_pending_steps(self) -> None:
        """Commit any steps that an earlier run staged but did not finish."""
        for manifest in self._steps.glob("pending/*.json"):
            staging = self._apply(manifest)
            log.warning(
                "finished an interrupted write; %s is no longer needed", staging
            )

    def _folders(self) -> dict[Period, Location]:
        folders = {}
        for folder in self.root.glob("/".join(f"{key}=*" for key in self.keys)):
            values = [
                part.partition("=")[2]
                for part in folder.path.split("/")[-len(self.keys) :]
            ]
            if all(map(str.isdecimal, values)):
                folders[self.period(*map(int, values))] = folder
        return folders

    def _scan(
        self, reader: DataFrameReader, periods: Container[Period] | None
    ) -> DataFrame:
        # Pass explicit partition paths so that Spark does not list files in other partitions.
        paths = [
            f.path
            for p, f in self._folders().items()
            if periods is None or p in periods
        ]
        if not paths:
            return conform_to_schema(self.spark.range(0).drop("id"), self.columns)
        return reader.options(basePath=self.root.path, ignoreCorruptFiles=False).load(
            paths
        )

    def _write(
        self,
        df: DataFrame,
        target: Location,
        mode: str,
        measures: Mapping[str, Column] | None = None,
    ) -> WriteReport:
        # Observe after the last shuffle so that a recomputed stage cannot double-count rows.
        observation = Observation()
        partition_key = f"concat_ws(' ', {', '.join(self.keys)})"
        observed_df = df.observe(
            observation,
            expr(
                f"approx_top_k({partition_key}, {_MAX_PARTITIONS}, {_MAX_PARTITIONS}) AS tally"
            ),
            *(measure.alias(name) for name, measure in (measures or {}).items()),
        )
        padded = {
            key: expr(
                f"lpad({key}, greatest(length({key}), {_PARTITION_DIGITS[key]}), '0')"
            )
            for key in self.keys
        }
        sorted_df = observed_df.withColumns(padded).sortWithinPartitions(
            *self.keys, *self.order_by
        )
        writer = sorted_df.write.options(
            partitionOverwriteMode="dynamic", **PARQUET_OPTIONS
        )
        writer.parquet(target.path, mode=mode, partitionBy=list(self.keys))
        metrics = observation.get
        counts = {
            self.period(*map(int, key.split())): n for key, n in metrics.pop("tally")
        }
        return WriteReport(
            self.root.path, dict(sorted(counts.items())), measures=metrics
        )

    def _overwrite(
        self,
        df: DataFrame,
        scope: Container[Period],
        measures: Mapping[str, Column] | None = None,
    ) -> WriteReport:
        existing = self._folders()
        report = self._write(df, self.root, "overwrite", measures)
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them here.
        emptied = tuple(
            sorted(p for p in existing if p in scope and p not in report.rows)
        )
        for partition in emptied:
            df.drop(*self.keys).limit(0).write.parquet(
                existing[partition].path, mode="overwrite"
            )
        return WriteReport(report.path, report.rows, emptied, report.measures)

    def _note(self, state: str, step_id: str) -> Location:
        return self._steps / state / f"step-{quote(step_id, safe='')}.json"

    def _partitions_in(self, metadata: Mapping[str, Any]) -> list[Period]:
        return [self.period(*values) for values in metadata["partitions"]]

    def _announce(
        self,
        step_id: str,
        kind: str,
        staging: Location,
        scope: Collection[Period],
        ddl: str = "",
    ) -> Location:
        manifest = self._note("pending", step_id)
        metadata = {
            "kind": kind,
            "staged": staging.name,
            "partitions": list(scope),
            "schema": ddl,
        }
        manifest.create_text(json.dumps(metadata))
        return manifest

    def _apply(self, manifest: Location, layout: WriteLayout | None = None) -> Location:
        metadata = json.loads(manifest.read_text())
        staging = self._steps / metadata["staged"]
        if metadata["kind"] == "append":
            for file in staging.glob("*/" * len(self.keys) + "part-*"):
                target = self.root / file.path.rpartition(f"/{staging.name}/")[2]
                if not target.exists():
                    # Modification time checks must see the commit time, not the staging time.
                    file.touch()
                    file.move_to(target)
        else:
            df = self.spark.read.schema(metadata["schema"]).parquet(staging.path)
            self._overwrite((layout or self.gather)(df), self._partitions_in(metadata))
        manifest.move_to(self._steps / "applied" / manifest.name)
        return staging

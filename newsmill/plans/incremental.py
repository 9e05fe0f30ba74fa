"""Incremental ingestion that loads each dump exactly once, even if redelivered under a new name."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from newsmill.operators.cleaning import to_raw_schema
from newsmill.operators.groups import join_per_key
from newsmill.sources.digests import compute_body_digest, compute_file_digests
from newsmill.sources.dumps import (
    MAX_BROADCAST_BYTES,
    as_articles,
    resolve_layout,
    read_records_chunked,
    split_records,
)
from newsmill.sources.files import WHOLE_FILE_BYTES, SourceFiles, is_larger_than
from newsmill.storage.locations import ManagedFolder
from newsmill.storage.scratch import materialize_lookup, materialize_with_metrics
from newsmill.storage.tables import PartitionedTable

log = logging.getLogger(__name__)

_FileFilter = Callable[[DataFrame], DataFrame]


def list_dumps(spark: SparkSession, source: str, layout: str = "auto") -> DataFrame:
    """Return the files matching a glob, in the schema that :meth:`DumpLedger.ingest` expects."""
    return _as_dumps(SourceFiles(spark, source).whole(), layout)


class DumpLedger:
    """Ledger of the dumps ingested into a raw zone, stored inside that zone.

    A run reads each new dump once and stages its records next to the ledger. It then commits its
    ledger entries and appends their records as one idempotent step. A run that fails before the
    commit has no effect. If it fails afterwards, the next run completes it from the staged data,
    regardless of its own input files.
    """

    def __init__(self, raw: PartitionedTable) -> None:
        self.raw = raw
        self._folder = raw.root / "_ledger"

    def runs(self) -> list[int]:
        """Return the sorted numbers of the committed runs that found new files."""
        return sorted(
            int(marker.name.partition(".")[0])
            for marker in self._folder.glob("*.complete")
        )

    def entries(self, runs: list[int] | None = None) -> DataFrame:
        """Return one row per processed file: ``run_number``, ``duplicate_of``, ``rows_written``."""
        return self.raw.spark.read.parquet(*map(self._path_of, runs or self.runs()))

    def ingest(self, dumps: DataFrame) -> int:
        """Load the unprocessed dumps and return the number of rows added.

        ``dumps`` has ``file_id``, ``delivered_at``, ``layout`` and ``body``. Files are deduplicated
        by body, keeping the first by run, then delivery time, then ``file_id``.
        """
        return self._run(
            dumps,
            lambda is_recent, file_filter: _parse_hashed_records(
                file_filter(dumps.filter(is_recent))
            ),
        )

    def ingest_files(
        self, source: str, layout: str = "auto", whole_bytes: int = WHOLE_FILE_BYTES
    ) -> int:
        """Run :meth:`ingest` on a glob, splitting files over ``whole_bytes`` across tasks."""
        files = SourceFiles(self.raw.spark, source)
        is_large = is_larger_than(whole_bytes)

        def read_hashed_records(
            is_recent: Column, file_filter: _FileFilter
        ) -> DataFrame:
            records = _parse_hashed_records(
                file_filter(_as_dumps(files.whole(is_recent & ~is_large), layout))
            )
            if not files.has(needs_chunking := is_recent & is_large):
                return records
            file_digests = compute_file_digests(files, needs_chunking).withColumn(
                "file_id", col("source_file")
            )
            digests = materialize_lookup(file_filter(file_digests))
            chunked_records = read_records_chunked(files, needs_chunking, layout).join(
                digests, "source_file"
            )
            return records.unionByName(chunked_records).unionByName(
                digests, allowMissingColumns=True
            )

        return self._run(_as_dumps(files.listed, layout), read_hashed_records)

    def _run(
        self,
        dumps: DataFrame,
        read_hashed_records: Callable[[Column, _FileFilter], DataFrame],
    ) -> int:
        """Run one incremental load. ``read_hashed_records`` takes a predicate and a file filter."""
        runs = self.runs()
        rows_added = self._load(runs[-1]) if runs else 0
        previous_entries = self.entries(runs) if runs else None
        new_files = dumps.select("file_id", "delivered_at")
        if previous_entries:
            new_files = new_files.join(previous_entries, "file_id", "left_anti")
        new_files, metrics = materialize_with_metrics(
            new_files,
            since=F.min(unix_micros("delivered_at")),
            id_bytes=expr("coalesce(sum(octet_length(string(file_id))), 0)"),
        )
        if runs and metrics["since"] is None:
            log.info("no new dumps")
            return rows_added

        # This filter is pushed down to the scan, so older bodies are not read. Bodies are never
        # shuffled: if the new IDs are too large to broadcast, recent processed files are restaged.
        since = timestamp_micros(lit(metrics["since"]).cast("bigint"))

        def filter_new_files(files: DataFrame) -> DataFrame:
            can_broadcast = metrics["id_bytes"] <= MAX_BROADCAST_BYTES
            return (
                files.join(broadcast(new_files), "file_id", "left_semi")
                if can_broadcast
                else files
            )

        records = read_hashed_records(col("delivered_at") >= since, filter_new_files)
        run = max(runs, default=0) + 1
        staging = ManagedFolder(self._folder, "staged")
        self._staged_rows(records).write.parquet(staging.path, mode="append")
        entries = _build_ledger_entries(
            self.raw.spark.read.parquet(staging.path), new_files, previous_entries, run
        )
        entries.write.parquet(self._path_of(run), mode="overwrite")
        (self._folder / f"{run}.complete").create_text(staging.name)
        rows_added += self._load(run)
        staging.discard()
        return rows_added

    def _path_of(self, run: int) -> str:
        return f"{self._folder}/run-{run}"

    def _staged_rows(self, records: DataFrame) -> DataFrame:
        """Return at least one row per file: ``digest`` and ``article`` (null if no timestamp)."""
        article = when(isnotnull("published_ts"), struct(*self.raw.columns))
        rows = to_raw_schema(
            as_articles(records), origin="json", also=("file_id", "digest")
        )
        return rows.select("file_id", "digest", article.alias("article"))

    def _load(self, run: int) -> int:
        step = f"ledger-run-{run}"
        if self.raw.finished_step(step) is not None:
            return 0
        staging = self._folder / (self._folder / f"{run}.complete").read_text()
        staged = self.raw.spark.read.parquet(staging.path).filter(
            "article.year IS NOT NULL"
        )
        files_to_load = self.entries([run]).filter("rows_written > 0")
        rows = staged.join(files_to_load, "file_id", "left_semi").select("article.*")
        if rows.count() != (
            expected_count := files_to_load.agg(F.sum("rows_written")).first()[0] or 0
        ):
            raise RuntimeError(
                f"{staging} does not hold the {expected_count} rows of run {run}"
            )
        written = self.raw.append_once(step, rows)
        log.info("run %d: %s", run, written)
        return written.total


def _as_dumps(files: DataFrame, layout: str) -> DataFrame:
    renamed = files.withColumnRenamed("source_file", "file_id")
    return renamed.withColumn("layout", resolve_layout(col("file_id"), layout))


def _parse_hashed_records(dumps: DataFrame) -> DataFrame:
    new_columns = {
        "digest": compute_body_digest(col("body")),
        "source_file": col("file_id"),
    }
    return split_records(dumps.withColumns(new_columns), keep_empty=True).drop(
        "delivered_at"
    )


def _build_ledger_entries(
    staged: DataFrame,
    new_files: DataFrame,
    previous_entries: DataFrame | None,
    run: int,
) -> DataFrame:
    counts_by_file = staged.groupBy("file_id", "digest").agg(
        count("article.year").alias("timed_count")
    )
    new_entries = new_files.join(counts_by_file, "file_id").withColumn(
        "run_number", lit(run)
    )
    file_metadata = new_entries.drop("timed_count")
    all_files = (
        file_metadata.unionByName(previous_entries.select(file_metadata.columns))
        if previous_entries
        else file_metadata
    )
    first_per_digest = all_files.groupBy("digest").agg(
        expr("min(struct(run_number, delivered_at, file_id)).file_id AS first_id")
    )
    return join_per_key(new_entries, first_per_digest, ["digest"]).selectExpr(
        *file_metadata.columns,
        "nullif(first_id, file_id) AS duplicate_of",
        "if(first_id = file_id, timed_count, 0) AS rows_written",
    )

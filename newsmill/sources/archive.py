"""Unpack archived deliveries, stored as one table row per file, for re-ingestion."""

from __future__ import annotations

import os
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    expr,
    lit,
    percentile_approx,
    regexp_extract,
    unix_micros,
)

from newsmill.storage.locations import Location, ManagedFolder

# Matches a file ID, an optional part number and the file extension.
_UNPACKED_NAME_PATTERN = r"[/=](-?\d+)(?:_\d+)?\.(?:jsonl?|csv)(?:/part-[^/]*)?\z"


def unpack_dumps(dumps: DataFrame, output_dir: str) -> str:
    """Write archived dumps as ``<file_id>.json`` or ``.jsonl`` and return a glob matching them."""
    file_name = expr("concat(file_id, if(layout = 'lines', '.jsonl', '.json'))")
    return unpack_files(
        dumps.select(file_name.alias("name"), "body"), output_dir, "*.json*"
    )


def unpack_exports(exports: DataFrame, output_dir: str) -> str:
    """Write archived CSV exports as ``<file_id>.csv`` and return a glob matching them."""
    files = exports.selectExpr("concat(file_id, '.csv') AS name", "body")
    return unpack_files(files, output_dir, "*.csv")


def archived_file_id() -> Column:
    """Extract ``file_id`` from the ``source_file`` path of a file unpacked from an archive."""
    digits = regexp_extract("source_file", _UNPACKED_NAME_PATTERN, 1)
    return digits.try_cast("bigint").alias("file_id")


def split_into_batches(
    archive: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split an archive into ``num_batches`` batches of similar size, ordered by arrival time."""
    arrival_micros = unix_micros(arrival_col)
    percentiles = [i / num_batches for i in range(1, num_batches)]
    upper_bounds = (
        archive.agg(percentile_approx(arrival_micros, percentiles, 100)).first()[0]
        or []
    )
    batch_index = sum(
        ((arrival_micros > bound).cast("int") for bound in upper_bounds), lit(0)
    )
    return [archive.filter(batch_index == i) for i in range(num_batches)]


def unpack_files(files: DataFrame, output_dir: str, glob_pattern: str) -> str:
    """Write each ``body`` under its ``name`` and return the full glob path for ``glob_pattern``."""
    target = Location(files.sparkSession, output_dir).make_folder()
    if not target.is_mounted:
        # Spark's writer supports every store but cannot set file names, so partition by name.
        files.write.mode("append").partitionBy("name").text(target.path)
        return f"{target}/name={glob_pattern}/*.txt"
    mounted_path = target.mounted_path
    marker_dir = ManagedFolder(target, "_unpacking")
    marker_path = marker_dir.mounted_path

    def write_partition(rows: Iterable[Row]) -> None:
        if not os.path.isdir(marker_path):
            raise OSError(f"{mounted_path} is not the same folder on all machines")
        for name, body in rows:
            # Write to a temp file and rename it so failed or retried tasks leave no partial output.
            temp_path = os.path.join(mounted_path, f".draft-{uuid4().hex}")
            with open(temp_path, "w", encoding="utf-8", newline="") as file:
                # Spark's readers skip zero-byte files, which would then go unreported.
                file.write(body or "\n")
            os.replace(temp_path, os.path.join(mounted_path, name))

    files.foreachPartition(write_partition)
    marker_dir.discard()
    return f"{target}/{glob_pattern}"

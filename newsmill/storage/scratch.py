"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from newsmill.schema import PARQUET_OPTIONS
from newsmill.storage.locations import Location, ManagedFolder

_MAX_LOOKUP_BYTES = 8 << 20

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def app_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = ManagedFolder(
        Location(spark, _get_scratch_root(spark)), f"newsmill-{label}"
    )
    folder.discard_at_exit()
    return folder


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else the application.
    """
    folder = app_scratch_folder(spark, label)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Required for long-running jobs."""
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and read them back from a scratch table.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics
    for deciding whether to broadcast the result in later joins.
    """
    return _store(rows)[0]


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its size on disk is small enough.

    Broadcasting avoids shuffling the large side of a join. Larger lookup tables get no hint.
    """
    lookup_df, folder = _store(rows)
    return (
        lookup_df.hint("broadcast") if folder.size() <= _MAX_LOOKUP_BYTES else lookup_df
    )


def materialize_with_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _store(rows: DataFrame) -> tuple[DataFrame, Location]:
    folder = scratch_folder(rows.sparkSession, "table")
    rows.write.options(**PARQUET_OPTIONS).parquet(folder.path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path), folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()

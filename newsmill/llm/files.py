"""Streaming file I/O from within tasks, for formats that Spark has no writer for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from newsmill.storage.locations import Location

MANIFEST = "_manifest"


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its path as seen by executors. Fail if it is not empty."""
    folder = Location(spark, path)
    if folder.glob("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    return folder.mounted_path if folder.is_mounted else folder.qualified_path


def commit_manifest(files: DataFrame, path: str) -> DataFrame:
    """Run the tasks that write ``files`` and save the manifest, which marks the output complete."""
    files.write.parquet(f"{path}/{MANIFEST}")
    return files.sparkSession.read.schema(files.schema).parquet(
        f"{path}/{MANIFEST}/*.parquet"
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    file_system, resolved_path = resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically so that task retries are safe.

    The parent folder is not created here, so a task fails if its executor does not share the
    filesystem where the output folder was created.
    """
    file_system, resolved_path = resolve_filesystem(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)

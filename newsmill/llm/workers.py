"""Run this package's NumPy code in Spark's Python workers on size-limited Arrow batches."""

from __future__ import annotations

import ctypes
import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import newsmill
from newsmill.storage.scratch import app_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Tokenising a batch of text takes about ten times its size in memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"
_OUTPUT_ROWS = 10_000
_ARRAYS_PER_SUM = 64


def configure_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured."""
    _distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS, since idle workers count towards executor memory usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields batches as columns of ``schema``."""
    configure_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=output_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must return columns matching ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Map each group to rows matching ``schema``. The caller must bound the group size.

    ``func`` receives each non-key column as a tuple, passed by keyword. Unlike ``applyInArrow``,
    this sends many groups per batch, which matters when most groups have only two or three rows.
    """
    value_cols = [name for name in df.columns if name not in keys]

    def apply_to_groups(batches: Batches) -> Iterator[Iterable[tuple]]:
        for _, group in groupby(iter_rows(batches), lambda row: row[len(value_cols) :]):
            yield func(**dict(zip(value_cols, zip(*group))))

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for output_rows in batched(
            chain.from_iterable(apply_to_groups(batches)), _OUTPUT_ROWS
        ):
            yield list(zip(*output_rows))

    grouped = (
        df.select(*value_cols, *keys).repartition(*keys).sortWithinPartitions(*keys)
    )
    return map_partitions(grouped, process_partition, schema)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum the flattened result of ``func`` over non-empty partitions, or return ``[0]`` if none.

    Uses tree aggregation so that neither the driver nor any one task receives many arrays.
    """

    def aggregate_partition(batches: Batches) -> Iterator[Sequence]:
        yield [[func(batches).astype(np.float64).tobytes()]]

    serialised_rdd = map_partitions(df, aggregate_partition, "numbers binary").rdd
    depth = math.ceil(
        math.log(max(serialised_rdd.getNumPartitions(), 2), _ARRAYS_PER_SUM)
    )
    partial_sums = serialised_rdd.map(lambda row: np.frombuffer(row.numbers))
    return partial_sums.treeAggregate(np.zeros(1), np.add, np.add, depth)


@lru_cache(maxsize=1)
def _distribute_library(spark: SparkSession) -> None:
    package_dir = Path(newsmill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = app_scratch_folder(spark, "library")
    zip_location = folder / f"{folder.name}.zip"
    zip_location.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.path)

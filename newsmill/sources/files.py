"""List and read source files by glob pattern."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ltrim, when

# Files up to this uncompressed size are read by one task. Larger files are split across tasks.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

_BYTE_ORDER_MARK = "\ufeff"

# The extensions by which Spark's text reader recognises a compressed file.
_COMPRESSED = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_ESTIMATED_COMPRESSION_RATIO = 8


class SourceFiles:
    """The files selected by a path, a glob or a list of literal paths.

    A ``file_filter`` is a predicate on a file's ``source_file``, ``size`` and ``delivered_at``
    (modification time). It is evaluated on the file listing, so excluded files are never opened.
    """

    def __init__(self, spark: SparkSession, source: str | Sequence[str]) -> None:
        self.spark = spark
        if isinstance(source, str):
            self._path, self._options = split_wildcard(source)
        else:
            self._path = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", p) for p in source]
            self._options = {}
        self.listed = self._scan("binaryFile")

    def has(self, file_filter: Column) -> bool:
        return not self.listed.filter(file_filter).isEmpty()

    def whole(self, file_filter: Column | None = None) -> DataFrame:
        """Return one row per file: ``source_file``, ``delivered_at`` and its full ``body``."""
        file_filter = lit(True) if file_filter is None else file_filter
        metadata_columns = ("source_file", "delivered_at")
        # The binary reader opens files several times faster, but cannot decompress them.
        files = self.listed.filter(file_filter & ~_is_compressed()).select(
            *metadata_columns, _decode_body("content")
        )
        if self.has(file_filter & _is_compressed()):
            compressed = self._scan("text", wholetext="true").filter(
                file_filter & _is_compressed()
            )
            files = files.union(
                compressed.select(*metadata_columns, _decode_body("value"))
            )
        return files

    def pieces(self, file_filter: Column, separator: str) -> DataFrame:
        """Split files on ``separator``, returning ``source_file`` and each chunk as ``piece``.

        Large files are read by multiple tasks. ``split_start`` is the byte offset of a chunk's
        input split, and ``number`` orders the chunks within that split.
        """
        scan = self._scan("text", lineSep=separator).filter(file_filter)
        return scan.selectExpr(
            "source_file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS number",
            "value AS piece",
        )

    def summarise(
        self, parts: DataFrame, byte_length: Column, *aggregates: Column
    ) -> DataFrame:
        """Compute ``aggregates`` and an ``ends_in_separator`` flag for each ``source_file``.

        ``parts`` must cover each file in full, split on a single-byte separator, and
        ``byte_length`` is the size of a part. A trailing separator is not visible in the parts, so
        it is inferred from the file size. The flag is null for compressed files.
        """
        bytes_read = F.sum(byte_length + 1).alias("read")
        size_matches = (col("size") - col("read")).isin(
            0, len(_BYTE_ORDER_MARK.encode())
        )
        return (
            parts.groupBy("source_file")
            .agg(bytes_read, *aggregates)
            .join(self.listed.select("source_file", "size"), "source_file")
            .withColumn("ends_in_separator", when(~_is_compressed(), size_matches))
            .drop("read", "size")
        )

    def read(self, file_format: str, **options: str | bool) -> DataFrame:
        """Load the files with Spark's reader for ``file_format``."""
        return self.spark.read.load(self._path, file_format, **self._options, **options)

    def _scan(self, file_format: str, **options: str) -> DataFrame:
        return self.read(file_format, **options).selectExpr(
            "*",
            "_metadata.file_path AS source_file",
            "_metadata.file_size AS size",
            "_metadata.file_modification_time AS delivered_at",
        )


def is_larger_than(threshold_bytes: int) -> Column:
    """Check whether a file's uncompressed size (estimated if compressed) exceeds the threshold."""
    return (
        col("size") * when(_is_compressed(), _ESTIMATED_COMPRESSION_RATIO).otherwise(1)
        > threshold_bytes
    )


def split_wildcard(source: str) -> tuple[str, dict[str, str]]:
    """Return the load path and reader options that select the files matching ``source``.

    Spark looks up each glob match individually. When the last path segment is a file name pattern,
    such as ``*.json``, listing the directory once is far cheaper.
    """
    directory, _, name = source.rpartition("/")
    if directory and "." in name and re.search(r"[*?\[{]", name):
        return directory, {"pathGlobFilter": name}
    return source, {}


def _decode_body(content_col: str) -> Column:
    """Decode file content to a string column ``body``, stripping any byte order mark."""
    return ltrim(col(content_col).cast("string"), lit(_BYTE_ORDER_MARK)).alias("body")


def _is_compressed() -> Column:
    return col("source_file").rlike(_COMPRESSED)

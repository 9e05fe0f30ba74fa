"""Spark sessions with the settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Required for correct results.
_REQUIRED_CONFIG = {
    # Derive months and quarters in UTC, and interpret timestamps without a time zone as UTC.
    "spark.sql.session.timeZone": "UTC",
    # A nested JSON object with duplicate keys is still well-formed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only. Values already set on the session take precedence.
_DEFAULT_CONFIG = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text parsing and opening a file per month are costly per byte, so small shuffles use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # The 4 MB default caps a task at 32 files, however small, and each task adds driver overhead.
    "spark.sql.files.openCostInBytes": "256KB",
    # Unlike the default INT96, this encoding has the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These can be set only when a session starts.
_STARTUP_CONFIG = {
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ObjectStoreConfig:
    """Connection settings for ``s3a://`` paths. Unset values fall back to the cluster config."""

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("give both the access key and the secret key, or neither")

    def settings(self) -> dict[str, str]:
        """Return the Spark settings for this store."""
        options = {
            "endpoint": self.endpoint,
            # Self-hosted stores address buckets by path rather than by host name.
            "path.style.access": "true" if self.endpoint else None,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value
        }


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session. Call this before using the library."""
    # List many small dumps with one task per core instead of one task per file.
    parallelism = str(max(spark.sparkContext.defaultParallelism, 16))
    defaults = {
        **_DEFAULT_CONFIG,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in {**unset, **_REQUIRED_CONFIG}.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "newsmill",
    object_store: ObjectStoreConfig | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a configured session. The master comes from ``spark-submit`` or from ``settings``."""
    store_config = object_store.settings() if object_store else {}
    builder = SparkSession.builder.appName(app_name)
    return configure(
        builder.config(
            map={**_STARTUP_CONFIG, **store_config, **(settings or {})}
        ).getOrCreate()
    )

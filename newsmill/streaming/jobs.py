"""Base classes for streaming jobs, with checkpointing and exactly-once message processing.

Both new and redelivered messages can arrive arbitrarily late. A watermark would drop them, and
without one Spark's state store would grow unbounded. Jobs therefore keep their state in
partitioned tables, and each micro-batch reads and writes only the affected partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import day
from pyspark.sql.streaming import StreamingQuery

from newsmill.functions.times import month_keys
from newsmill.periods import Day
from newsmill.plans.compact import compact
from newsmill.sources.feed import parse_messages
from newsmill.storage.lake import Lake
from newsmill.storage.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that checkpoints to ``streams/<name>`` in the lake."""

    name: str

    def __init__(self, lake: Lake) -> None:
        self.lake = lake

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``interval`` is a trigger interval such as ``1 minute``. If omitted, the query processes
        all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._run_batch)
            .option(
                "checkpointLocation", self.lake.path(f"streams/{self.name}/progress")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def process(self, df: DataFrame, step_id: str) -> None:
        """Process one micro-batch. A batch replayed after a failure has the same ``step_id``."""

    def _run_batch(self, df: DataFrame, batch_id: int) -> None:
        # Spark stores the query ID in the checkpoint, so it is stable across restarts.
        query_id = self.lake.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            self.process(df, f"{self.name}-{query_id}-{batch_id}")


@dataclass(frozen=True)
class FeedBatch:
    """A feed micro-batch: all raw ``deliveries`` and the parsed, deduplicated new ``messages``."""

    step: str
    days_received: list[Day]
    deliveries: DataFrame
    messages: DataFrame

    @property
    def articles(self) -> DataFrame:
        """The new messages that are well-formed and have a valid publication time."""
        return self.messages.filter("skip_reason IS NULL")


class FeedJob(StreamJob):
    """A live feed job that deduplicates messages by ``message_id``.

    A redelivered message is identical to the original, including ``received_at``. Seen IDs are
    therefore partitioned by received date, and each batch is checked only against its own dates.
    """

    tidy_every = 100
    """Number of batches between compactions of the tables that only this job writes to."""

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self._seen = lake.table(
            f"streams/{self.name}/seen", Day, {"message_id": "bigint"}
        )

    @abstractmethod
    def update(self, batch: FeedBatch) -> None:
        """Write the batch's output, using ``batch.step`` as the idempotency key for each write."""

    def process(self, df: DataFrame, step_id: str) -> None:
        dated_df = df.withColumns(
            {**month_keys("received_at"), "day": day("received_at")}
        )
        ids_df = dated_df.select(*self._seen.columns)
        days = self._seen.partitions_of(ids_df)
        # The batch is the small side of the join, so the stored IDs are scanned without a shuffle.
        seen_df = self._seen.read(days).join(df, "message_id", "left_semi")
        new_df = df.dropDuplicates(["message_id"]).join(
            seen_df, "message_id", "left_anti"
        )
        self.update(FeedBatch(step_id, days, df, parse_messages(new_df)))
        # Record IDs last, so a replay finds either the same new messages or all steps committed.
        self._seen.append(ids_df.join(seen_df, "message_id", "left_anti").distinct())

    def tidy(self) -> None:
        """Compact the small files written by micro-batches."""
        compact(self._seen)

    def _run_batch(self, df: DataFrame, batch_id: int) -> None:
        super()._run_batch(df, batch_id)
        if (batch_id + 1) % self.tidy_every == 0:
            with scratch_scope():
                self.tidy()

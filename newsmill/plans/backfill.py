"""A checkpointed backfill that can be interrupted at any point and resumed."""

from __future__ import annotations

import json
import logging
from collections.abc import Container, Iterable, Mapping
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from newsmill.operators.scoring import Scorer, neutral_scorer
from newsmill.periods import ALL_MONTHS, Month, MonthRange
from newsmill.plans.clean import clean_months
from newsmill.plans.curate import curate_quarters
from newsmill.plans.ingest import ingest_json
from newsmill.storage.lake import Lake

log = logging.getLogger(__name__)


class CompletedTask(NamedTuple):
    """A completed task's checkpoint: its stage, run number and row counts per month."""

    stage: str
    run: int
    rows: Mapping[Month, int]


class Backfill:
    """A single run of the backfill ``name``. Prior progress is restored only from checkpoints.

    A task is checkpointed after its output is complete. Tasks without a checkpoint are rerun and
    overwrite any partial output from an interrupted run. Cleaning is checkpointed every
    ``months_per_step`` months, which limits the work lost on failure.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        months: MonthRange = ALL_MONTHS,
        scorer: Scorer = neutral_scorer,
        months_per_step: int = 24,
    ) -> None:
        self.lake = lake
        self.months = months
        self.scorer = scorer
        self.months_per_step = months_per_step
        # Scope checkpoints by month range, since progress on one range does not apply to another.
        range_key = f"{months.start or 'first'}_to_{months.end or 'last'}"
        self._folder = lake.base / "backfills" / quote(name, safe="") / range_key
        self.finished = [
            self._parse(path.read_text()) for path in self._folder.glob("*.json")
        ]
        self.run_number = max((task.run for task in self.finished), default=0) + 1

    def run(self, source: str, layout: str = "auto") -> None:
        """Run all remaining tasks, ingesting the JSON dumps that match the glob ``source``."""
        self.ingest(source, layout)
        self.clean()
        self.curate()

    def finished_in(self, stage: str) -> dict[Month, int]:
        """Map each completed month of ``stage`` to the number of the run that completed it."""
        return {
            m: task.run
            for task in self.finished
            if task.stage == stage
            for m in task.rows
        }

    def ingest(self, source: str, layout: str = "auto") -> None:
        """Ingest the whole range in one pass.

        Any dump may contain any month, so batching by month would rescan every dump per batch.
        """
        if self._has_finished("raw"):
            return
        row_counts = ingest_json(
            self.lake.raw,
            source,
            self.months,
            overwrite=True,
            scope=self.months,
            layout=layout,
        ).written.rows
        self._record(
            "raw", [*row_counts, *self.lake.cleaned.partitions(self.months)], row_counts
        )

    def clean(self, month_filter: Container[Month] = ALL_MONTHS) -> None:
        """Clean the ingested months in ``month_filter`` that have not been cleaned yet."""
        for batch in batched(
            (m for m in self._uncleaned() if m in month_filter), self.months_per_step
        ):
            self._record(
                "cleaned",
                batch,
                clean_months(self.lake, batch, self.scorer).written.rows,
            )

    def curate(self) -> None:
        """Aggregate the quarters in the range. All months must already be ingested and cleaned."""
        if self._uncleaned() or not self._has_finished("raw"):
            raise RuntimeError(
                "the range cannot be curated before it is ingested and cleaned"
            )
        if not self._has_finished("curated"):
            curate_quarters(self.lake, self.months)
            self._record("curated", (), {})

    def status(self) -> DataFrame:
        """Return each ingested month's raw and cleaned row counts and its cleaning run, if any."""
        partition_cols = ["year", "month"]
        raw_counts, cleaned_counts = (
            zone.read(self.months).groupBy(partition_cols).agg(count("*").alias(name))
            for name, zone in (
                ("raw_count", self.lake.raw),
                ("cleaned_count", self.lake.cleaned),
            )
        )
        runs_df = self.lake.spark.createDataFrame(
            [(*month, run) for month, run in self.finished_in("cleaned").items()],
            "year int, month int, cleaned_in_run int",
        )
        return (
            raw_counts.join(cleaned_counts, partition_cols, "left")
            .fillna(0)
            .join(runs_df, partition_cols, "left")
        )

    def _has_finished(self, stage: str) -> bool:
        return any(task.stage == stage for task in self.finished)

    def _uncleaned(self) -> list[Month]:
        return sorted(
            self.finished_in("raw").keys() - self.finished_in("cleaned").keys()
        )

    def _record(
        self, stage: str, months: Iterable[Month], rows: Mapping[Month, int]
    ) -> None:
        row_counts = {str(month): rows.get(month, 0) for month in months}
        checkpoint_json = json.dumps(
            {"stage": stage, "run": self.run_number, "rows": row_counts}
        )
        (self._folder / f"{len(self.finished) + 1:05d}.json").create_text(
            checkpoint_json
        )
        self.finished.append(self._parse(checkpoint_json))
        log.info("finished %s", checkpoint_json)

    @staticmethod
    def _parse(checkpoint_json: str) -> CompletedTask:
        checkpoint = json.loads(checkpoint_json)
        row_counts = {
            Month(*map(int, month.split("-"))): n
            for month, n in checkpoint["rows"].items()
        }
        return CompletedTask(checkpoint["stage"], checkpoint["run"], row_counts)

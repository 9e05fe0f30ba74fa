"""Incremental refresh of the cleaned and curated zones that reprocesses only stale partitions.

Late-arriving articles are appended to months whose scheduled run has already completed. These
months are detected by comparing their current raw files with those recorded in the cleaning
lineage, without reading any article data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from newsmill.operators.scoring import Scorer, neutral_scorer, get_scorer_name
from newsmill.periods import Month, Quarter
from newsmill.plans.clean import clean_months
from newsmill.plans.curate import curate_quarters
from newsmill.plans.lineage import CleaningLineage, raw_fingerprints, read_lineage
from newsmill.storage.lake import Lake
from newsmill.storage.tables import PartitionedTable, Period

log = logging.getLogger(__name__)


class ScorerMismatchError(ValueError):
    """Raised when a catch-up run would mix scores from different scorers."""


@dataclass(frozen=True)
class CatchUpReport:
    """The stale months and quarters found by a catch-up run."""

    months: list[Month]
    quarters: list[Quarter]


def catch_up(
    lake: Lake,
    scorer: Scorer = neutral_scorer,
    publish: Callable[[Lake, Sequence[Quarter]], object] = curate_quarters,
) -> CatchUpReport:
    """Clean the months with new or changed raw files, then ``publish`` the stale quarters.

    Each stage depends only on persisted state, so the next run completes an interrupted one.
    Existing months reuse their recorded settings, and new months use those of the most recently
    cleaned month. Raises :class:`ScorerMismatchError` if those settings name a different scorer;
    use ``rescore`` to change scorers.
    """
    lake.raw.finish_pending_steps()
    lineage_by_month = read_lineage(lake)
    scorer_name = get_scorer_name(scorer)
    default_lineage = next(
        reversed(lineage_by_month.values()), CleaningLineage(None, scorer_name, False)
    )._replace(raw_files=None)
    stale_months = {
        month: lineage
        for month, fingerprint in sorted(raw_fingerprints(lake).items())
        if (lineage := lineage_by_month.get(month, default_lineage)).raw_files
        != fingerprint
    }
    if other_scorers := {lineage.scorer for lineage in stale_months.values()} - {
        scorer_name
    }:
        raise ScorerMismatchError(
            f"the cleaned zone was scored by {', '.join(sorted(other_scorers))}, not {scorer_name}"
        )
    for keep_marks in {lineage.keep_marks for lineage in stale_months.values()}:
        batch = [
            month
            for month, lineage in stale_months.items()
            if lineage.keep_marks == keep_marks
        ]
        clean_months(lake, batch, scorer, keep_marks)
    if stale_quarters := _find_stale_quarters(lake):
        publish(lake, stale_quarters)
    log.info(
        "caught up on %d months and %d quarters", len(stale_months), len(stale_quarters)
    )
    return CatchUpReport(list(stale_months), stale_quarters)


def _find_stale_quarters(lake: Lake) -> list[Quarter]:
    """Return the curated quarters that are missing or no newer than one of their cleaned months."""
    lake.cleaned.finish_pending_steps()
    curated_at = _get_last_write_times(lake.curated)
    cleaned_at = _get_last_write_times(lake.cleaned)
    return sorted(
        {
            m.quarter
            for m, ts in cleaned_at.items()
            if ts >= curated_at.get(m.quarter, ts)
        }
    )


def _get_last_write_times(table: PartitionedTable) -> dict[Period, int]:
    last_writes_df = (
        table.files().groupBy(*table.keys).agg(unix_millis(F.max("written_at")))
    )
    return {table.period(*partition): ts for *partition, ts in last_writes_df.collect()}

"""The ingestion, cleaning and aggregation pipeline for one month or a range of months."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from newsmill.operators.scoring import Scorer, neutral_scorer
from newsmill.periods import ALL_MONTHS, Month, MonthRange
from newsmill.plans.clean import clean_months
from newsmill.plans.curate import curate_quarters
from newsmill.plans.ingest import ingest_json
from newsmill.storage.lake import Lake
from newsmill.storage.tables import WriteReport

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The number of rows written by each stage, per month or quarter."""

    raw: WriteReport
    cleaned: WriteReport
    curated: WriteReport

    def __str__(self) -> str:
        return f"raw: {self.raw}\ncleaned: {self.cleaned}\ncurated: {self.curated}"


def process_months(
    lake: Lake,
    articles: DataFrame,
    months: MonthRange = ALL_MONTHS,
    scorer: Scorer = neutral_scorer,
) -> RunReport:
    """Rebuild only the given ``months`` in every zone from the timestamped ``articles``.

    Each stage is one job over the whole range. Months without articles are cleared, and every
    quarter that overlaps the range is recomputed. A failed stage raises, so downstream stages do
    not run. The pipeline is idempotent and always safe to rerun.
    """
    raw_report = lake.raw.replace(articles.filter(months.predicate()), scope=months)
    return _run_downstream_stages(lake, raw_report, months, scorer)


def rescore(
    lake: Lake, scorer: Scorer, months: MonthRange = ALL_MONTHS
) -> tuple[WriteReport, WriteReport]:
    """Rebuild the cleaned and curated zones from the stored raw zone, which is not modified."""
    return clean_months(lake, months, scorer).written, curate_quarters(lake, months)


def process_dumps(
    lake: Lake,
    source: str,
    months: MonthRange = ALL_MONTHS,
    scorer: Scorer = neutral_scorer,
    layout: str = "auto",
) -> RunReport:
    """Run the :func:`process_months` pipeline on the JSON dumps matching the glob ``source``."""
    ingest_report = ingest_json(
        lake.raw, source, months, overwrite=True, scope=months, layout=layout
    )
    return _run_downstream_stages(lake, ingest_report.written, months, scorer)


def run_for_date(
    lake: Lake, source: str, run_date: date, scorer: Scorer = neutral_scorer
) -> RunReport:
    """Run the scheduled job for the last complete month before ``run_date``."""
    return process_dumps(lake, source, MonthRange.only(Month.before(run_date)), scorer)


def _run_downstream_stages(
    lake: Lake, raw_report: WriteReport, months: MonthRange, scorer: Scorer
) -> RunReport:
    report = RunReport(raw_report, *rescore(lake, scorer, months))
    log.info("%s", report)
    return report

"""Build the cleaned zone from the raw zone by normalising headlines and scoring sentiment."""

from __future__ import annotations

import logging
from collections.abc import Container, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsmill.operators.cleaning import clean_headlines
from newsmill.operators.scoring import (
    Scorer,
    neutral_scorer,
    score_articles,
    get_scorer_name,
)
from newsmill.periods import ALL_MONTHS, Month
from newsmill.plans.lineage import CleaningLineage, raw_fingerprints, record_lineage
from newsmill.schema import ARTICLE_COLUMNS, conform_to_schema
from newsmill.storage.lake import Lake
from newsmill.storage.tables import WriteReport

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanReport:
    written: WriteReport
    dropped_count: int

    def __str__(self) -> str:
        return f"{self.dropped_count} rows without a headline dropped; {self.written}"


def enrich(
    articles: DataFrame, scorer: Scorer = neutral_scorer, keep_marks: bool = False
) -> DataFrame:
    """Transform raw zone rows into cleaned zone rows, preserving all raw columns."""
    cleaned_df = clean_headlines(
        conform_to_schema(articles, ARTICLE_COLUMNS), keep_marks
    )
    return score_articles(cleaned_df, scorer)


def write_cleaned(
    lake: Lake,
    articles: DataFrame,
    scorer: Scorer = neutral_scorer,
    keep_marks: bool = False,
) -> WriteReport:
    """Clean timestamped articles from any source and overwrite their months in the cleaned zone.

    Articles are repartitioned by month first, to avoid shuffling both raw and cleaned headlines.
    """
    return _overwrite_months(
        lake, lake.cleaned.gather(articles), (), {}, scorer, keep_marks
    )


def clean_months(
    lake: Lake,
    months: Container[Month] = ALL_MONTHS,
    scorer: Scorer = neutral_scorer,
    keep_marks: bool = False,
) -> CleanReport:
    """Rebuild ``months`` of the cleaned zone, reading only the matching raw partitions.

    Both zones are partitioned by month, so no shuffle is needed.
    """
    lake.raw.finish_pending_steps()
    fingerprints = raw_fingerprints(lake, months)
    raw_df = lake.raw.read_stored(months)
    write_report = _overwrite_months(
        lake, raw_df, months, fingerprints, scorer, keep_marks
    )
    # Counting Parquet rows reads only the file footers.
    report = CleanReport(write_report, raw_df.count() - write_report.total)
    log.info("%d rows without a headline dropped", report.dropped_count)
    return report


def _overwrite_months(
    lake: Lake,
    articles: DataFrame,
    scope: Container[Month],
    fingerprints: Mapping[Month, str],
    scorer: Scorer,
    keep_marks: bool,
) -> WriteReport:
    """Enrich articles, overwrite their cleaned partitions and record lineage.

    The ``unscored`` measure counts the rows whose score was invalid and was written as null.
    """
    write_report = lake.cleaned.replace(
        enrich(articles, scorer, keep_marks),
        scope,
        gathered=True,
        unscored=expr("count_if(sentiment_score IS NULL)"),
    )
    scorer_name = get_scorer_name(scorer)
    months = (*fingerprints, *write_report.rows)
    record_lineage(
        lake,
        {
            m: CleaningLineage(fingerprints.get(m), scorer_name, keep_marks)
            for m in months
        },
    )
    log.info(
        "%d scores failed the range check; %s",
        write_report.measures["unscored"],
        write_report,
    )
    return write_report

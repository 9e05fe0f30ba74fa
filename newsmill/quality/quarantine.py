"""Quarantine articles rejected by ingestion or cleaning, and record the rejection reason."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, isnotnull, isnull, when

from newsmill.functions.text import headline, is_usable
from newsmill.operators.cleaning import with_publication_time
from newsmill.operators.scoring import Scorer, neutral_scorer
from newsmill.plans.clean import write_cleaned
from newsmill.storage.lake import Lake
from newsmill.storage.tables import WriteReport

log = logging.getLogger(__name__)

REJECTION_REASONS = ("missing_time", "bad_time", "empty_translation", "empty_title")


@dataclass(frozen=True)
class QuarantineReport:
    cleaned: WriteReport
    rejected: DataFrame
    rejected_counts: dict[str, int]


def with_rejection(articles: DataFrame) -> DataFrame:
    """Add the publication timestamp and, for rejected rows, the ``stage`` and ``reason``."""
    reason = (
        when(isnull("published_at"), "missing_time")
        .when(isnull("published_ts"), "bad_time")
        .when(is_usable(headline()), None)
        .when(isnotnull("en_title"), "empty_translation")
        .otherwise("empty_title")
    )
    stage = when(isnull("published_ts"), "ingest").when(isnotnull("reason"), "clean")
    parsed = with_publication_time(articles, "published_at")
    return parsed.withColumn("reason", reason).withColumn("stage", stage)


def clean_with_quarantine(
    lake: Lake, articles: DataFrame, scorer: Scorer = neutral_scorer
) -> QuarantineReport:
    """Write valid articles to the cleaned zone and quarantine the rest with their raw values."""
    checked = with_rejection(articles)
    cleaned = write_cleaned(
        lake, checked.filter("reason IS NULL").drop("stage", "reason"), scorer
    )
    metrics = Observation()
    rejected = (
        checked.filter("reason IS NOT NULL")
        .drop("published_ts", "year", "month")
        .hint("rebalance")
        .observe(
            metrics,
            *(expr(f"count_if(reason = '{r}') AS {r}") for r in REJECTION_REASONS),
        )
    )
    quarantined = lake.store_report("quarantine", rejected)
    log.info("rows quarantined: %s", metrics.get)
    return QuarantineReport(cleaned, quarantined, metrics.get)

"""Build the curated zone from the cleaned zone: article counts and mean sentiment per quarter."""

from __future__ import annotations

import logging
from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame

from newsmill.operators.aggregates import quarterly_sentiment
from newsmill.periods import ALL_MONTHS, Quarter
from newsmill.storage.lake import Lake
from newsmill.storage.tables import WriteReport

log = logging.getLogger(__name__)


def read_cleaned_quarters(
    lake: Lake, quarters: Container[Quarter] = ALL_MONTHS
) -> DataFrame:
    """Read cleaned articles from all existing monthly partitions in ``quarters``."""
    return lake.cleaned.read(
        {m for m in lake.cleaned.partitions() if m.quarter in quarters}
    )


def curate_quarters(
    lake: Lake,
    quarters: Container[Quarter] = ALL_MONTHS,
    measures: Sequence[Column] = (),
) -> WriteReport:
    """Recompute quarterly aggregates by language and source.

    A month range selects every quarter it overlaps. ``measures`` are additional aggregates to
    store alongside the count and mean sentiment.
    """
    aggregated_df = quarterly_sentiment(
        read_cleaned_quarters(lake, quarters), measures=measures
    )
    write_report = lake.curated.replace(aggregated_df, scope=quarters)
    log.info("%s", write_report)
    return write_report

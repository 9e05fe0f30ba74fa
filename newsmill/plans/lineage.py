"""Track the lineage of each cleaned month: its raw input files and cleaning settings."""

from __future__ import annotations

import json
from collections.abc import Container, Mapping
from typing import NamedTuple

from pyspark.sql.functions import expr

from newsmill.periods import Month
from newsmill.storage.lake import Lake
from newsmill.storage.locations import Location


class CleaningLineage(NamedTuple):
    raw_files: str | None
    """A fingerprint of the month's raw files, or None if it had none."""
    scorer: str
    keep_marks: bool


def raw_fingerprints(
    lake: Lake, months: Container[Month] | None = None
) -> dict[Month, str]:
    """Fingerprint each raw month by file names and sizes to detect changes. No file is opened."""
    fingerprint = expr(
        "concat(count(*), '-', hex(bit_xor(xxhash64(file_name, length))))"
    )
    fingerprints = lake.raw.files(months).groupBy("year", "month").agg(fingerprint)
    return {Month(year, month): value for year, month, value in fingerprints.collect()}


def read_lineage(lake: Lake) -> dict[Month, CleaningLineage]:
    """Return the lineage of every cleaned month, ordered from least to most recently cleaned."""
    lineage_files = _list_lineage_files(lake)
    entries = json.loads(lineage_files[-1].read_text()) if lineage_files else []
    return {Month(*month): CleaningLineage(*lineage) for month, lineage in entries}


def record_lineage(lake: Lake, updates: Mapping[Month, CleaningLineage]) -> None:
    unchanged = [
        entry for entry in read_lineage(lake).items() if entry[0] not in updates
    ]
    version = (
        max(
            (int(file.name.partition(".")[0]) for file in _list_lineage_files(lake)),
            default=0,
        )
        + 1
    )
    file = lake.cleaned.root / f"_recipes/{version:08d}.json"
    file.create_text(json.dumps([*unchanged, *updates.items()]))


def _list_lineage_files(lake: Lake) -> list[Location]:
    return sorted(lake.cleaned.root.glob("_recipes/*.json"), key=str)

"""Ingest JSON dumps and CSV exports into the raw zone, partitioned by publication month.

Dumps are parsed once into a scratch table, so their contents are validated before the zone is
modified and only accepted articles are shuffled into monthly partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from newsmill.functions.json_values import resolve_field_name
from newsmill.operators.cleaning import to_raw_schema
from newsmill.periods import ALL_MONTHS, Month, MonthRange
from newsmill.schema import ARTICLE_COLUMNS, to_ddl
from newsmill.sources.dumps import as_articles, read_records
from newsmill.sources.exports import exports_as_raw, read_exports
from newsmill.sources.extras import infer_types, extras_as_json, typed_columns
from newsmill.sources.files import SourceFiles
from newsmill.storage.lake import write_snapshot
from newsmill.storage.scratch import materialize, scratch_scope
from newsmill.storage.tables import PartitionedTable, WriteReport

log = logging.getLogger(__name__)

_MAX_REPORTED_FILES = 10


class NoLoadableFilesError(ValueError):
    """Raised when a source has no loadable files. Nothing is written."""


@dataclass(frozen=True)
class IngestReport:
    """The result of ingesting a delivery of dumps.

    ``records`` holds the well-formed records from files with a time field, or a sample of them.
    ``dropped_count`` covers corrupt records and those without a valid timestamp, in any month.
    A file that is corrupt as a whole counts as one corrupt record and is rejected.
    """

    records: DataFrame
    written: WriteReport
    refused_count: int
    dropped_count: int
    corrupt_count: int
    time_fields: list[str]

    def __str__(self) -> str:
        return (
            f"{self.dropped_count} records dropped, {self.corrupt_count} of them corrupt; "
            f"{self.refused_count} files refused; {self.written}"
        )


def append_to_raw(raw: PartitionedTable, articles: DataFrame) -> WriteReport:
    """Append timestamped articles from any source to the raw zone."""
    written = raw.append(articles)
    log.info("%s", written)
    return written


def ingest_json(
    raw: PartitionedTable,
    source: str,
    months: MonthRange = ALL_MONTHS,
    *,
    overwrite: bool = False,
    scope: Container[Month] = (),
    sample: int | None = None,
    layout: str = "auto",
    time_field: str | None = None,
    typed_extras: bool = False,
) -> IngestReport:
    """Ingest the articles published in ``months`` from the JSON dumps matching the glob ``source``.

    Appends by default. ``overwrite`` replaces the partitions that receive rows and clears the
    others within ``scope``. ``sample`` limits the ingest to that many records, as a trial run.
    ``typed_extras`` also stores each field outside the article schema as its own typed column.
    With ``sample`` or ``typed_extras``, the inferred fields are logged before anything is written.

    Corrupt records and those without a valid timestamp are dropped. A file without a time field is
    rejected and listed with its field names under ``_refused`` in the zone; the others still load.
    If no file is loadable, :class:`NoLoadableFilesError` is raised and the zone is unchanged.
    """
    rows = _to_raw_rows(read_records(raw.spark, source, layout, time_field))
    if sample is not None:
        rows = _take_sample(rows, sample)
    is_accepted = isnotnull("published_ts") & months.predicate()
    infer_schema = typed_extras or sample is not None
    metrics = Observation()
    observed = rows.observe(
        metrics,
        expr("count_if(published_ts IS NULL) AS dropped_count"),
        expr("count_if(record IS NULL) AS corrupt_count"),
        sort_array(collect_set(_record_time_field())).alias("time_fields"),
    )
    rows_to_stage = observed.filter(
        is_accepted | isnull("time_field") | lit(infer_schema)
    ).select(
        when(is_accepted, struct(*raw.columns)).alias("article"),
        expr("if(time_field IS NULL, source_file, NULL) AS refused_file"),
        expr("if(time_field IS NULL, map_keys(record), NULL) AS names"),
        when(lit(infer_schema), extras_as_json(col("record"))).alias("extras"),
    )
    with scratch_scope():
        staged = materialize(rows_to_stage)
        rejected = _find_rejected_files(staged)
        if not metrics.get["time_fields"]:
            raise NoLoadableFilesError(
                "\n".join(
                    [
                        f"no usable dump at {source}",
                        *_format_rejection_reasons(rejected),
                    ]
                )
            )
        log.info("time fields: %s", ", ".join(metrics.get["time_fields"]))
        extra_columns = (
            _infer_extra_columns(raw, staged, typed_extras) if infer_schema else []
        )
        articles = staged.filter("article IS NOT NULL").select(
            "article.*", *extra_columns
        )
        written = raw.replace(articles, scope) if overwrite else raw.append(articles)
        rejected_count = _record_rejected_files(raw, rejected)
    report = IngestReport(
        rows.filter(_is_readable()), written, rejected_count, **metrics.get
    )
    log.info("months %s: %s", "replaced" if overwrite else "appended to", report)
    return report


def ingest_csv(
    raw: PartitionedTable,
    source: str,
    month: Month | None = None,
    *,
    uniform: bool = False,
) -> WriteReport:
    """Ingest the CSV exports matching the glob ``source``.

    If ``month`` is given, overwrite that partition, even if no rows match. Otherwise append all
    rows. If no file matches, :class:`NoLoadableFilesError` is raised and the zone is unchanged.
    """
    files = SourceFiles(raw.spark, source)
    if not files.has(lit(True)):
        raise NoLoadableFilesError(f"no export at {source}")
    articles = exports_as_raw(read_exports(raw.spark, files, uniform))
    if month is None:
        return append_to_raw(raw, articles)
    written = raw.replace(
        articles.filter(MonthRange.only(month).predicate()), scope=[month]
    )
    log.info("%d rows written to %s", written.total, raw.folder_of(month))
    return written


def _to_raw_rows(records: DataFrame) -> DataFrame:
    return to_raw_schema(
        as_articles(records), origin="json", also=("time_field", "record")
    )


def _is_readable() -> Column:
    return expr("time_field IS NOT NULL AND record IS NOT NULL")


def _record_time_field() -> Column:
    return resolve_field_name(col("record"), col("time_field"))


def _take_sample(rows: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` readable records, materialized so later steps see the same sample.

    Writing a limited scan would launch a task per file, whereas ``take`` stops early and identifies
    the few files needed. If no record is readable, all rows are returned for error reporting.
    """
    readable = rows.filter(_is_readable())
    files = {row.source_file for row in readable.select("source_file").take(size)}
    if not files:
        return rows
    return materialize(readable.filter(col("source_file").isin(files)).limit(size))


def _infer_extra_columns(
    raw: PartitionedTable, staged: DataFrame, as_columns: bool
) -> list[Column]:
    """Infer and log the staged records' schema, and return the extra columns if ``as_columns``."""
    types = infer_types(staged, col("extras"))
    type_names = {name: data_type.simpleString() for name, data_type in types.items()}
    log.info(
        "article columns: %s; extra fields: %s",
        to_ddl(ARTICLE_COLUMNS),
        to_ddl(type_names) or "none",
    )
    return (
        typed_columns(col("extras"), types, raw.read_stored().schema)
        if as_columns
        else []
    )


def _find_rejected_files(staged: DataFrame) -> DataFrame:
    """Return each rejected file with its ``field_names`` and ``is_corrupt`` (no record parsed)."""
    return (
        staged.filter("refused_file IS NOT NULL")
        .selectExpr(
            "refused_file AS source_file", "names", "explode_outer(names) AS name"
        )
        .groupBy("source_file")
        .agg(
            expr("sort_array(collect_set(name)) AS field_names"),
            expr("bool_and(names IS NULL) AS is_corrupt"),
        )
    )


def _format_rejection_reasons(rejected: DataFrame) -> list[str]:
    return [
        f"refused {file}: "
        + ("corrupt" if is_corrupt else f"no time field among {field_names}")
        for file, field_names, is_corrupt in rejected.take(_MAX_REPORTED_FILES)
    ]


def _record_rejected_files(raw: PartitionedTable, rejected: DataFrame) -> int:
    if not (reasons := _format_rejection_reasons(rejected)):
        return 0
    folder = raw.root / "_refused"
    metrics = Observation()
    write_snapshot(folder, rejected.observe(metrics, count("*").alias("files")))
    log.warning("%s\nall refused files are listed in %s", "\n".join(reasons), folder)
    return metrics.get["files"]

"""Consumer lookups for listing available quarters and reading a quarter's rows.

These work on any table partitioned by quarter, such as the curated zone or category statistics.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from newsmill.periods import Quarter
from newsmill.storage.tables import PartitionedTable


class DatasetNotFoundError(LookupError):
    """Raised when a table has no rows for a quarter. Read failures raise a different error."""


def list_datasets(table: PartitionedTable) -> DataFrame:
    """List the non-empty quarters, each with a ``dataset`` name like ``year=Y/quarter=Q``."""
    quarters = table.read().select("year", "quarter").distinct()
    return quarters.orderBy("year", "quarter").selectExpr(
        "concat('year=', year, '/quarter=', quarter) AS dataset", "year", "quarter"
    )


def lookup_quarter(
    table: PartitionedTable, quarter: Quarter, missing_ok: bool = False
) -> DataFrame:
    """Return a quarter's rows, with the total row count in ``record_count``.

    Only that partition's files are listed and read. If it has no rows, raise
    :class:`DatasetNotFoundError`, or return an empty DataFrame if ``missing_ok`` is set.
    """
    df = table.read([quarter]).select("year", "quarter", *_fields(table))
    record_count = df.count()
    if not record_count and not missing_ok:
        raise DatasetNotFoundError(f"{table.root} has no data for {quarter}")
    return df.withColumn("record_count", lit(record_count).cast("bigint"))


def iter_quarter_json(table: PartitionedTable, quarter: Quarter) -> Iterator[str]:
    """Serialize a quarter as one JSON document with ``year``, ``quarter``, ``count`` and ``data``.

    Return an iterator of chunks, fetched one partition at a time, so a service can stream them.
    """
    json_col = to_json(struct(*_fields(table)), {"ignoreNullFields": "false"})
    records = (
        lookup_quarter(table, quarter)
        .select("record_count", json_col)
        .toLocalIterator()
    )

    def iter_chunks() -> Iterator[str]:
        count, first = next(records)
        yield f'{{"year":{quarter.year},"quarter":{quarter.quarter},"count":{count},"data":[{first}'
        yield from (f",{record_json}" for _, record_json in records)
        yield "]}"

    return iter_chunks()


def _fields(table: PartitionedTable) -> list[str]:
    return [name for name in table.columns if name not in table.keys]

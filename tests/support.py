"""Test data builders and assertion helpers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from newsmill.corpus import TABLES
from newsmill.operators.cleaning import clean_headlines, filter_valid_publication_times
from newsmill.schema import ARTICLE_COLUMNS, to_ddl


def article(
    article_id: int = 1, published_at: str | None = "2020-07-01", **fields
) -> dict:
    """Build a test article with the given fields and defaults for the rest."""
    defaults = {"title": "Plain news", "language": "en", "source_name": "Wire"}
    overrides = {"article_id": article_id, "published_at": published_at, **fields}
    return {**dict.fromkeys(ARTICLE_COLUMNS), **defaults, **overrides}


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, to_ddl(TABLES[name]))


def timed(spark: SparkSession, *articles: dict) -> DataFrame:
    return filter_valid_publication_times(table(spark, "articles", list(articles)))


def cleaned(spark: SparkSession, *articles: dict) -> DataFrame:
    return clean_headlines(timed(spark, *articles))


def create_dumps_df(spark: SparkSession, dumps: list[tuple[str, str]]) -> DataFrame:
    """Build a dump_files DataFrame from (layout, body) pairs, with file IDs starting at 0."""
    rows = [
        (n, datetime(2021, 1, 1), body, layout)
        for n, (layout, body) in enumerate(dumps)
    ]
    return table(spark, "dump_files", rows)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, body in contents.items():
        (folder / name).write_bytes(body.encode())
    return str(folder)


class InjectedFailure(Exception):
    pass


@contextmanager
def failing(owner: object, function: str, after: int = 0) -> Iterator[None]:
    """Patch a function to fail after `after` calls and assert that the block raises that error."""
    original = getattr(owner, function)
    call_counter = count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after:
            raise InjectedFailure("failure injected by the test")
        return original(*args, **kwargs)

    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises(Exception, match="injected by the test"),
    ):
        patch.setattr(owner, function, call_or_fail)
        yield


def applied(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(function(df.text)).collect()]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    return sorted(row[0] for row in df.select(column).collect())


def count_nonempty_partitions(df: DataFrame) -> int:
    return df.select(spark_partition_id()).distinct().count()


def list_data_files(root: object) -> set[str]:
    """Return the Parquet file paths of a partitioned table, relative to its root."""
    folder = Path(str(root))
    return {
        str(file.relative_to(folder)) for file in folder.glob("year=*/**/*.parquet")
    }


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a corpus folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match DuckDB's, in any row order, with float tolerance."""
    expected = connect_duckdb(folder).sql(sql)
    spark_types = {"varchar": "string", "integer": "int"}
    types = [
        spark_types.get(name, name) for name in (str(t).lower() for t in expected.types)
    ]
    assert df.dtypes == list(zip(expected.columns, types))

    def sort_rows(rows: list) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            return [repr(v) for v in row if not isinstance(v, float)], repr(row)

        return sorted(map(tuple, rows), key=sort_key)

    actual_rows = sort_rows(df.collect())
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for actual_val, expected_val, data_type in zip(actual_row, expected_row, types):
            if isinstance(actual_val, float) and isinstance(expected_val, float):
                tolerance = 1e-6 if data_type == "float" else 1e-10
                is_close = math.isclose(
                    actual_val, expected_val, rel_tol=tolerance, abs_tol=1e-12
                )
                assert is_close, (actual_row, expected_row)
            else:
                assert actual_val == expected_val, (actual_row, expected_row)

from datetime import date, datetime

import pytest
from pyspark.sql.functions import collect_list

from newsmill.functions.times import parse_export_time, parse_time
from newsmill.operators.cleaning import (
    MissingTimeFieldError,
    collected_between,
    find_time_column,
    with_publication_time,
)
from tests.support import applied

VALID_TIMESTAMPS = {
    "2020-07-01T10:00:00Z": datetime(2020, 7, 1, 10),
    "2020-07-01T10:00:00": datetime(2020, 7, 1, 10),
    "2020-07-01 10:00:00Z": datetime(2020, 7, 1, 10),
    "2020-07-01T10:00:00.1Z": datetime(2020, 7, 1, 10, 0, 0, 100_000),
    "2020-07-01T10:00:00.123456+01:00": datetime(2020, 7, 1, 9, 0, 0, 123_456),
    "2020/07/01 10:00:00": datetime(2020, 7, 1, 10),
    "2020-7-1": datetime(2020, 7, 1),
    "2020-7-1 10:00:00": datetime(2020, 7, 1, 10),
    "  2020-02-29 ": datetime(2020, 2, 29),
    "2020-06-30T23:30:00-05:00": datetime(2020, 7, 1, 4, 30),
    "2020-01-01T00:00:00+18:00": datetime(2019, 12, 31, 6),
    "2020-01-01T00:00:00-00:30": datetime(2020, 1, 1, 0, 30),
    "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2020",
    "2020-07",
    "1594000000",
    "July 1, 2020",
    "2020-02-30",
    "2021-02-29",
    "0000-01-01",
    "2020/07/01",
    "2020/7/1 10:00:00",
    "2020/07/01T10:00:00",
    "2020-07-01Z",
    "2020-07-01T10:00",
    "2020-07-01T24:00:00",
    "2020-07-01T23:59:60Z",
    "2020-07-01T10:00:00.Z",
    "2020-07-01T10:00:00.1234567Z",
    "2020-07-01T10:00:00+0100",
    "2020-07-01T10:00:00+18:01",
    "2020-07-01T10:00:00+01:60",
    "2020-07-01T10:00:00 UTC",
    "2020-07-01\n",
    "\t2020-07-01",
    "٢٠٢٠-07-01",
]


def test_parse_time_converts_valid_formats_to_utc(spark):
    assert applied(spark, parse_time, VALID_TIMESTAMPS) == list(
        VALID_TIMESTAMPS.values()
    )


def test_parse_time_returns_null_for_invalid_input(spark):
    assert applied(spark, parse_time, INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )


def test_parse_export_time_accepts_only_one_format(spark):
    texts = [
        *VALID_TIMESTAMPS,
        *INVALID_TIMESTAMPS,
        " 2020-07-01T10:00:00Z",
        "2020-02-30T10:00:00Z",
    ]
    accepted = [
        text for text, ts in zip(texts, applied(spark, parse_export_time, texts)) if ts
    ]
    assert accepted == ["2020-07-01T10:00:00Z", "1969-12-31T23:59:59Z"]


@pytest.mark.parametrize(
    ("columns", "chosen"),
    [
        (["collectedAt", "publishedAt"], "publishedAt"),
        (["title", "PUBLISHEDAT"], "PUBLISHEDAT"),
        (["collected", "Date", "timestamp"], "Date"),
    ],
)
def test_finds_highest_priority_time_column_case_insensitively(columns, chosen):
    assert find_time_column(columns) == chosen


def test_missing_time_column_error_lists_available_columns():
    with pytest.raises(MissingTimeFieldError, match="issued"):
        find_time_column(["title", "issued"])


@pytest.mark.parametrize(
    ("data_type", "value", "expected"),
    [
        ("bigint", 1_594_000_000, datetime(2020, 7, 6, 1, 46, 40)),
        ("bigint", 2**63 - 1, None),
        ("double", float("nan"), None),
        ("date", date(2020, 7, 6), datetime(2020, 7, 6)),
        ("timestamp_ntz", datetime(2020, 7, 6, 1), datetime(2020, 7, 6, 1)),
    ],
)
def test_converts_non_string_time_columns_to_timestamps(
    spark, data_type, value, expected
):
    df = spark.createDataFrame([(value,)], f"pubDate {data_type}")
    assert with_publication_time(df).first().published_ts == expected


def test_collected_between_is_false_for_invalid_timestamps(spark):
    timestamps = ["2020-06-30T23:59:59Z", "2020-07-01", "2020-08-01", "unknown", None]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "collected_at string")
    in_range = df.select(
        collect_list(collected_between("2020-07-01", "2020-08-01"))
    ).first()[0]
    assert sorted(in_range) == [False, False, False, False, True]

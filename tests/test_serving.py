import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from newsmill.periods import Quarter
from newsmill.plans.clean import enrich
from newsmill.schema import to_ddl
from newsmill.serving.lookup import (
    DatasetNotFoundError,
    list_datasets,
    lookup_quarter,
    iter_quarter_json,
)
from newsmill.serving.queries import serving_table_load
from newsmill.serving.sql import CATEGORY_STATISTICS
from newsmill.serving.stats_table import STATS_COLUMNS, QuarterlyStats
from tests.support import (
    article,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    timed,
    values,
)

THIRD_QUARTER = Quarter(2020, 3)


@pytest.fixture
def published(spark, lake):
    rows = [
        (None, "Голос 😀", 2, 0.25, 2020, 3),
        ("", None, 1, None, 2020, 3),
        ("en", "Wire", 1, 0.0, 1970, 1),
    ]
    lake.curated.replace(spark.createDataFrame(rows, to_ddl(lake.curated.columns)))
    return lake


def test_list_datasets_is_empty_for_missing_zone(lake):
    assert list_datasets(lake.curated).isEmpty()


def test_list_datasets_ignores_markers_and_temporary_folders(published):
    for ignored_dir in ("_temporary/0", "year=2020/_temporary", "year=2021/quarter=1"):
        Path(published.curated.root.path, ignored_dir).mkdir(parents=True)
    datasets = values(list_datasets(published.curated), "dataset")
    assert datasets == ["year=1970/quarter=1", "year=2020/quarter=3"]


def test_quarter_serializes_to_single_json_document_preserving_nulls(published):
    document = json.loads("".join(iter_quarter_json(published.curated, THIRD_QUARTER)))
    data = sorted(document.pop("data"), key=lambda row: row["article_count"])
    assert document == {"year": 2020, "quarter": 3, "count": 2}
    assert data == [
        {
            "language": "",
            "source_name": None,
            "article_count": 1,
            "avg_sentiment": None,
        },
        {
            "language": None,
            "source_name": "Голос 😀",
            "article_count": 2,
            "avg_sentiment": 0.25,
        },
    ]


def test_lookup_distinguishes_missing_from_corrupt_partition(published):
    with pytest.raises(DatasetNotFoundError, match="2020-Q4"):
        lookup_quarter(published.curated, Quarter(2020, 4))
    assert lookup_quarter(
        published.curated, Quarter(2020, 4), missing_ok=True
    ).isEmpty()
    # Deliberately write an invalid Parquet file.
    Path(
        published.curated.folder_of(THIRD_QUARTER).path, "part-broken.parquet"
    ).write_text("broken")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lookup_quarter(published.curated, THIRD_QUARTER)


def test_serving_table_contains_corpus_statistics_and_load_timestamp(
    spark, corpus_folder
):
    stats = serving_table_load(spark, corpus_folder)
    assert stats.dtypes == list(STATS_COLUMNS.items())
    assert_matches_sql(stats.drop("created_at"), CATEGORY_STATISTICS, corpus_folder)
    [created_at] = set(values(stats, "created_at"))
    assert created_at.microsecond == 0


def test_serving_table_is_sorted_and_registered_in_catalog(spark, lake):
    categories = ["world", None, "health", "", "Sports"]
    stats = QuarterlyStats(lake)
    for _ in range(2):
        stats.load(
            enrich(timed(spark, *(article(category=name) for name in categories)))
        )
    [file] = list_data_files(stats.table.root)
    stored = pq.ParquetFile(f"{stats.table.root}/{file}").read()["category"].to_pylist()
    assert stored == [None, "", "Sports", "health", "world"]
    stats.register("quarterly_stats")
    assert (
        spark.sql("SELECT count(*) FROM quarterly_stats WHERE quarter = 3").first()[0]
        == 5
    )


def test_rejects_existing_table_with_mismatched_schema(lake):
    stats = QuarterlyStats(lake)
    (stats.table.root / "_schema").create_text("topic string")
    with pytest.raises(ValueError, match="topic string"):
        stats.create_if_absent()


def test_add_delivery_is_idempotent_and_rewrites_only_affected_partitions(spark, lake):
    stats = QuarterlyStats(lake)
    stats.add_delivery("first", timed(spark, article(1), article(2, "2020-10-01")))
    q4_files = {
        file for file in list_data_files(stats.table.root) if "quarter=4" in file
    }
    second_batch = timed(
        spark, article(3, "2020-08-01"), article(4, "2020-11-01", title="?")
    )
    assert [stats.add_delivery("second", second_batch) for _ in range(2)] == [
        [THIRD_QUARTER],
        [THIRD_QUARTER],
    ]
    assert set(to_multiset(stats.table.read(), "quarter", "article_count")) == {
        (3, 2),
        (4, 1),
    }
    assert q4_files < list_data_files(stats.table.root)

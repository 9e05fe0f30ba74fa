from pathlib import Path

import pytest

from newsmill.periods import Month
from newsmill.plans.compact import compact
from newsmill.plans.queries import compact_raw_zone
from newsmill.plans.sql import RAW_MONTH_CONTENTS
from newsmill.storage.locations import Location
from newsmill.storage.tables import PartitionedTable
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_data_files,
    failing,
    values,
)

JULY, AUGUST = Month(2020, 7), Month(2020, 8)


@pytest.fixture
def numbers(lake):
    return lake.table("numbers", Month, {"n": "bigint"})


def rows(spark, *pairs):
    records = [(n, *month) for n, month in pairs]
    return spark.createDataFrame(records, "n bigint, year int, month int")


def test_missing_table_reads_as_empty_with_declared_schema(numbers):
    assert numbers.read().dtypes == [("n", "bigint"), ("year", "int"), ("month", "int")]
    assert (
        numbers.read().count()
        == numbers.read_stored().count()
        == numbers.files().count()
        == 0
    )


def test_partition_values_are_zero_padded_and_read_back_as_integers(spark, numbers):
    months = [Month(1, 2), JULY, Month(10000, 1)]
    numbers.append(rows(spark, *enumerate(months)))
    partition_dirs = {path.rpartition("/")[0] for path in list_data_files(numbers.root)}
    assert partition_dirs == {
        "year=0001/month=02",
        "year=2020/month=07",
        "year=10000/month=01",
    }
    assert numbers.partitions() == numbers.partitions_of(numbers.read()) == months


def test_read_lists_only_requested_partitions(spark, numbers):
    numbers.append(rows(spark, (1, JULY), (2, AUGUST)))
    pruned_df = numbers.read([JULY, Month(2020, 9)])
    assert ["month=07" in file for file in pruned_df.inputFiles()] == [True]


def test_replace_clears_only_partitions_in_scope(spark, numbers):
    numbers.append(rows(spark, (1, Month(2020, 6)), (2, JULY), (3, AUGUST)))
    report = numbers.replace(
        rows(spark, (4, JULY)), scope=[JULY, AUGUST, Month(2020, 9)]
    )
    assert (report.rows, report.emptied) == ({JULY: 1}, (AUGUST,))
    assert values(spark.read.parquet(numbers.root.path), "n") == [1, 4]


def test_failed_replace_leaves_table_unchanged(spark, numbers):
    numbers.append(rows(spark, (1, JULY)))
    failing_df = rows(spark, (0, JULY)).selectExpr("1 div n AS n", "year", "month")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        numbers.replace(failing_df, scope=[JULY])
    assert values(numbers.read(), "n") == [1]


def test_append_once_is_idempotent(spark, numbers):
    assert numbers.append_once("a/b", rows(spark, (1, JULY))).total == 1
    assert numbers.append_once("a/b", rows(spark, (1, JULY))).total == 0
    assert numbers.finished_step("a/b") == [JULY] and numbers.finished_step("c") is None
    assert values(numbers.read(), "n") == [1]


@pytest.mark.parametrize("moves_before_failure", range(4))
def test_interrupted_append_writes_exactly_once_on_retry(
    spark, numbers, moves_before_failure
):
    df = rows(spark, (1, JULY), (2, AUGUST))
    with failing(Location, "move_to", after=moves_before_failure):
        numbers.append_once("step", df)
    numbers.append_once("step", df)
    assert values(numbers.read(), "n") == [1, 2]


def test_rewrite_recovers_from_staged_copy_after_input_is_deleted(spark, numbers):
    def read_doubled():
        return numbers.read().selectExpr("2 * n AS n", "year", "month")

    numbers.append(rows(spark, (1, JULY), (2, AUGUST)))
    with failing(PartitionedTable, "_overwrite"):
        numbers.rewrite_once("double", read_doubled(), [JULY, AUGUST])
    # Worst-case failure: a partition's old files are deleted but the new ones are not yet in place.
    spark.range(0).toDF("n").write.parquet(
        numbers.folder_of(JULY).path, mode="overwrite"
    )
    numbers.rewrite_once("double", read_doubled(), [JULY, AUGUST])
    assert values(numbers.read(), "n") == [2, 4]


def test_completed_steps_clean_up_staged_files(spark, numbers):
    numbers.append_once("add", rows(spark, (1, JULY)))
    numbers.rewrite_once("again", numbers.read(), [JULY])
    assert not list(Path(numbers.root.path, "_steps").rglob("*.parquet"))


def test_compaction_preserves_rows_and_undeclared_columns_and_skips_compact_partitions(
    spark, numbers
):
    numbers.append(rows(spark, (1, JULY), (2, AUGUST)))
    numbers.append(rows(spark, (1, JULY), (1, JULY)).selectExpr("*", "'kept' AS note"))
    rows_before = to_multiset(numbers.read_stored())
    august_files = {f for f in list_data_files(numbers.root) if "=08" in f}
    assert set(to_multiset(compact(numbers))) == {(2020, 7, 2, 1), (2020, 8, 1, 1)}
    assert to_multiset(numbers.read_stored()) == rows_before
    assert august_files < list_data_files(numbers.root)


def test_compaction_splits_large_partition_of_duplicates_into_balanced_files(
    spark, numbers
):
    for _ in range(4):
        numbers.append(rows(spark, *[(1, JULY)] * 500))
    total_bytes = sum(values(numbers.files(), "length"))
    assert compact(numbers, target_bytes=total_bytes // 2 + 1).first().files_after == 2
    rows_per_file = values(
        numbers.read().groupBy("_metadata.file_name").count(), "count"
    )
    assert sum(rows_per_file) == 2000 and min(rows_per_file) > 800


def test_compaction_retry_preserves_rows_appended_after_failure(spark, numbers):
    numbers.append(rows(spark, (1, JULY)))
    numbers.append(rows(spark, (2, JULY)))
    with failing(PartitionedTable, "_overwrite"):
        compact(numbers)
    numbers.append(rows(spark, (3, JULY)))
    compact(numbers)
    assert (
        values(numbers.read(), "n") == [1, 2, 3]
        and len(list_data_files(numbers.root)) == 1
    )


def test_corpus_compaction_preserves_rows_in_one_file_per_partition(
    spark, corpus_folder
):
    report = compact_raw_zone(spark, corpus_folder)
    contents = report.drop("files_before", "files_after")
    assert_matches_sql(contents, RAW_MONTH_CONTENTS, corpus_folder)
    assert (
        set(values(report, "files_after")) == {1}
        and max(values(report, "files_before")) > 1
    )

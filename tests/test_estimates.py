"""Check that estimates stay within error bounds, even when a third of the rows are identical."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import spark_partition_id

from newsmill.reports import queries, sql
from newsmill.reports.estimates import frequent_terms, deterministic_sample
from tests.support import to_multiset, connect_duckdb, table


@pytest.fixture(params=["corpus_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(folder: str, statement: str) -> list[tuple]:
    return connect_duckdb(folder).sql(statement).fetchall()


def test_distinct_counts(spark, folder):
    estimates = {
        row[0]: row
        for row in queries.approx_distinct_by_period(spark, folder).collect()
    }
    exact_counts = run_reference_query(folder, sql.EXACT_DISTINCT_BY_PERIOD)
    assert len(estimates) == len(exact_counts)
    for period, row_count, *distinct_counts in exact_counts:
        assert estimates[period].article_count == row_count
        assert estimates[period][2:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_lag_quantiles(spark, folder):
    estimates = queries.approx_collection_lag(spark, folder).collect()
    exact_lags = dict(run_reference_query(folder, sql.SORTED_COLLECTION_LAGS))
    assert len(estimates) == len(exact_lags)
    for row in estimates:
        lags = exact_lags[row[:3]]
        assert (
            row.article_count == len(lags) and row.lag_p50 <= row.lag_p90 <= row.lag_p99
        )
        for quantile, lag in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.005 * len(lags) + 1
            )


def test_frequent_terms(spark, folder):
    estimates = {
        row[:2]: row for row in queries.approx_frequent_terms(spark, folder).collect()
    }
    for year, term, count, total in run_reference_query(
        folder, sql.EXACT_TERM_OCCURRENCES
    ):
        if estimate := estimates.pop((year, term), None):
            assert count >= 0.001 * total and estimate.total_terms == total
            assert abs(estimate.approx_count - count) <= 0.0005 * total
        else:
            assert count < 0.002 * total
    assert not estimates


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term_expr = "if(id % 500 = 0, 'often', if(id % 1250 = 1, 'rarely', string(id)))"
    headlines = spark.range(1_000_000).selectExpr(
        "2020 AS year", f"{term_expr} AS clean_headline"
    )
    [estimate] = frequent_terms(headlines, table(spark, "stop_words", [])).collect()
    assert estimate.term == "often" and abs(estimate.approx_count - 2000) <= 500


def test_sampled_quarter_estimates(spark, folder):
    estimates = {
        row[:2]: row
        for row in queries.sampled_quarter_estimate(spark, folder).collect()
    }
    for year, quarter, count, mean in run_reference_query(
        folder, sql.EXACT_QUARTER_TOTALS
    ):
        estimate = estimates.pop((year, quarter), None)
        assert (
            abs((estimate.estimated_count if estimate else 0) - count)
            <= 30 + 20 * count**0.5
        )
        if estimate:
            assert estimate.estimated_count == 10 * estimate.sample_count
            assert (
                abs(estimate.estimated_sentiment - mean)
                <= 4 / estimate.sample_count**0.5
            )
    assert not estimates


def test_sample_is_independent_of_input_splits(spark, tmp_path, settings):
    path = str(tmp_path / "rows")
    spark.range(20_000, numPartitions=1).write.option(
        "parquet.block.size", 10_000
    ).parquet(path)
    unsplit_rows = to_multiset(
        deterministic_sample(spark.read.parquet(path), one_in=10)
    )
    settings({"spark.sql.files.maxPartitionBytes": 10_000})
    split_df = deterministic_sample(spark.read.parquet(path), one_in=10)
    assert split_df.select(spark_partition_id()).distinct().count() > 1
    assert to_multiset(split_df) == unsplit_rows and 1800 < unsplit_rows.total() < 2200

"""Approximate aggregates with stated error bounds, using fixed-size sketches or sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    unix_seconds,
    xxhash64,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.functions.times import parse_time
from newsmill.operators.aggregates import article_count
from newsmill.operators.cleaning import with_quarter
from newsmill.operators.terms import explode_terms
from newsmill.periods import Month
from newsmill.storage.lake import Lake
from newsmill.storage.tables import PartitionedTable

# 2^14 registers: 8 KB per sketch, for a standard error of 0.8%.
_SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def month_summaries_table(lake: Lake) -> PartitionedTable:
    columns = {"article_count": "bigint", "articles": "binary", "headlines": "binary"}
    return lake.table("month_summaries", Month, columns)


def summarise_months(cleaned: DataFrame) -> DataFrame:
    """Return each month's row count and HyperLogLog sketches of its article IDs and headlines."""
    return cleaned.groupBy("year", "month").agg(
        article_count(),
        hll_sketch_agg("article_id", _SKETCH_PRECISION).alias("articles"),
        hll_sketch_agg("clean_headline", _SKETCH_PRECISION).alias("headlines"),
    )


def distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct articles and headlines per month, quarter and year by merging sketches."""
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d-Q%d", "year", "quarter"),
        format_string("%04d", "year"),
    )
    return (
        with_quarter(summaries)
        .withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("article_count").alias("article_count"),
            hll_sketch_estimate(hll_union_agg("articles")).alias("approx_articles"),
            hll_sketch_estimate(hll_union_agg("headlines")).alias("approx_headlines"),
        )
    )


def collection_lag(
    timed: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of collection lag, in whole seconds, per quarter and language."""
    lag = unix_seconds(parse_time(col("collected_at"))) - unix_seconds("published_ts")
    lag_percentiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_quarter(timed)
        .withColumn("lag", evaluate_once(lag))
        .filter("lag IS NOT NULL")
        .groupBy("year", "quarter", "language")
        .agg(article_count(), lag_percentiles.alias("lags"))
        .withColumns({f"lag_p{p}": col("lags")[i] for i, p in enumerate(percentiles)})
        .drop("lags")
    )


def frequent_terms(
    cleaned: DataFrame, stop_words: DataFrame, support: float = 0.002
) -> DataFrame:
    """Find each year's frequent terms using a frequent-items sketch.

    Every term with a relative frequency of at least ``support`` is returned, and none below half
    of it. The sketch overestimates a relative frequency by at most ``3.5 / max_tracked``, which is
    less than a fifth of ``support``.
    """
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(20 / support)
    return (
        explode_terms(cleaned, stop_words, repeats=True)
        .groupBy("year")
        .agg(
            count("*").alias("total_terms"),
            expr(f"approx_top_k(term, {top_k}, {max_tracked}) AS top"),
        )
        .select("year", inline("top").alias("term", "approx_count"), "total_terms")
        .filter(col("approx_count") >= col("total_terms") * (0.75 * support))
    )


def deterministic_sample(df: DataFrame, one_in: int, seed: int = 0) -> DataFrame:
    """Deterministically sample the rows of a Parquet scan with probability ``1 / one_in``.

    Rows are selected by a hash of their file and row index. Unlike ``DataFrame.sample``, this does
    not depend on input splits, and unlike a hash of the values it samples duplicates independently.
    """
    file_columns = ("_metadata.file_name", "_metadata.file_size")
    position_hash = xxhash64(*file_columns, "_metadata.row_index", lit(seed))
    return df.filter(shiftrightunsigned(position_hash, 1) <= (2**63 - 1) // one_in)


def estimate_quarterly_stats(scored_sample: DataFrame, one_in: int) -> DataFrame:
    """Estimate each quarter's article count and sentiment from a ``1 / one_in`` sample."""
    return (
        with_quarter(scored_sample)
        .groupBy("year", "quarter")
        .agg(
            count("*").alias("sample_count"),
            (count("*") * one_in).alias("estimated_count"),
            avg("sentiment_score").alias("estimated_sentiment"),
        )
    )

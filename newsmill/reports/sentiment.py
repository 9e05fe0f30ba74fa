"""Sentiment reports over scored articles.

Window functions run on pre-aggregated data, so each window partition has at most one row per
calendar period or outlet, regardless of the number of articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    first,
    flatten,
    inline,
    lit,
    struct,
    to_date,
    transform,
    try_divide,
    unix_date,
    when,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.operators.aggregates import (
    BY_SOURCE,
    article_count,
    avg_sentiment,
    quarterly_sentiment,
)
from newsmill.operators.cleaning import with_quarter
from newsmill.operators.groups import top_per_group

_SCORE_TOTALS = (
    "count(sentiment_score) AS scores",
    "sum(sentiment_score) AS score_sum",
)


def rollup(scored: DataFrame) -> DataFrame:
    """Roll up article counts and mean sentiment by year, quarter, language and source.

    ``depth`` is the number of grouping keys used. It distinguishes subtotals from null-key groups.

    Counts and sums are rolled up from the finest-grained aggregates. For distinct article counts,
    each ID is shuffled once with its groups before being exploded to the five depths.
    """
    keys = ("year", "quarter", *BY_SOURCE)
    df = with_quarter(scored)

    def expand_levels(group: Column) -> Column:
        def build_level(depth: int) -> Column:
            cols = (
                when(lit(i < depth), group[key]).alias(key)
                for i, key in enumerate(keys)
            )
            return struct(lit(depth).alias("depth"), *cols)

        return array(*map(build_level, range(len(keys) + 1)))

    base_df = df.groupBy(*keys).agg(article_count(), *map(expr, _SCORE_TOTALS))
    totals = base_df.select(
        inline(expand_levels(struct(*keys))), *base_df.columns[len(keys) :]
    )
    article_groups = (
        df.filter("article_id IS NOT NULL")
        .groupBy("article_id")
        .agg(collect_set(struct(*keys)).alias("groups"))
        .select(inline(array_distinct(flatten(transform("groups", expand_levels)))))
    )
    return (
        totals.unionByName(article_groups, allowMissingColumns=True)
        .groupBy("depth", *keys)
        .agg(
            expr("sum(article_count) AS article_count"),
            expr("count_if(scores IS NULL) AS distinct_articles"),
            expr("try_divide(sum(score_sum), sum(scores)) AS avg_sentiment"),
        )
    )


def change_from_previous_quarter(scored: DataFrame) -> DataFrame:
    """Compare volume and sentiment with the previous calendar quarter per language and source."""
    previous_quarter = (
        Window.partitionBy(*BY_SOURCE)
        .orderBy(expr("year * 4 + quarter"))
        .rangeBetween(-1, -1)
    )
    quarterly = quarterly_sentiment(scored).withColumns(
        {
            "previous_count": coalesce(
                first("article_count").over(previous_quarter), lit(0)
            ),
            "previous_sentiment": first("avg_sentiment").over(previous_quarter),
        }
    )
    return quarterly.withColumn(
        "count_growth", try_divide("article_count", "previous_count")
    )


def daily_trend(scored: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day metrics per language, weighting articles equally."""
    daily = scored.groupBy(
        "language", to_date("published_ts").alias("published_date")
    ).agg(article_count(), avg_sentiment(), *map(expr, _SCORE_TOTALS))
    week = (
        Window.partitionBy("language")
        .orderBy(unix_date("published_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "week_count": F.sum("article_count").over(week),
            "week_sentiment": try_divide(
                F.sum("score_sum").over(week), F.sum("scores").over(week)
            ),
        }
    ).drop("scores", "score_sum")


def extremes(scored: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` most positive and most negative headlines per quarter and category.

    Ties are broken by descending article count.
    """
    group_keys = ("year", "quarter", "category", "tone")
    headlines = (
        with_quarter(scored)
        .withColumn(
            "sentiment_score", evaluate_once(col("sentiment_score").cast("float"))
        )
        .filter("sentiment_score != 0")
        .withColumn("tone", expr("if(sentiment_score > 0, 'positive', 'negative')"))
        .groupBy(*group_keys, "clean_headline", "sentiment_score")
        .agg(article_count())
    )
    order_by = (
        F.abs("sentiment_score").desc(),
        desc("article_count"),
        "clean_headline",
    )
    return top_per_group(
        headlines, group_keys, order_by, count, "headline_rank"
    ).select(
        *group_keys,
        "headline_rank",
        "clean_headline",
        "sentiment_score",
        "article_count",
    )


def tone_against_peers(scored: DataFrame) -> DataFrame:
    """Compare each outlet's sentiment with other outlets in the same categories and months.

    The peer mean is derived by subtracting the outlet's totals from the totals for the month and
    category, which avoids a self-join on articles.
    """
    peer_keys = ("year", "month", "category")
    source_totals = (
        scored.filter("source_name IS NOT NULL")
        .groupBy(*peer_keys, "source_name")
        .agg(*map(expr, _SCORE_TOTALS))
    )
    peer_mean = "(all_sum - score_sum) / (all_scores - scores)"
    peer_window = Window.partitionBy(*peer_keys)
    group_totals = {
        "all_scores": F.sum("scores").over(peer_window),
        "all_sum": F.sum("score_sum").over(peer_window),
    }
    return (
        source_totals.withColumns(group_totals)
        .filter("least(scores, all_scores - scores) > 0")
        .groupBy("source_name")
        .agg(
            expr("sum(scores) AS compared_count"),
            expr("sum(score_sum) / sum(scores) AS avg_sentiment"),
            expr(f"sum(scores * {peer_mean}) / sum(scores) AS peer_sentiment"),
        )
    )

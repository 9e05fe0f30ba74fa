"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

from pyspark.sql.functions import col

from newsmill.operators.aggregates import monthly_counts
from newsmill.quality import feeds
from newsmill.reports import outlets, sentiment, stories, terms, volume
from tests.support import article, to_multiset, cleaned, table, timed


def scored(spark, *pairs):
    """Build a DataFrame of cleaned articles from (sentiment score, article) pairs."""
    df = cleaned(spark, *({**record, "url": str(score)} for score, record in pairs))
    return df.withColumn("sentiment_score", col("url").try_cast("double"))


def listed(df, *columns):
    return sorted(to_multiset(df, *columns).elements(), key=repr)


def test_monthly_counts_are_in_calendar_order(spark):
    days = (
        "2021-1-5",
        "2020-10-1",
        "2020-2-1",
        "2020-12-31T23:30:00-01:00",
        "2021-2-1",
    )
    articles = timed(spark, *(article(1, day) for day in days))
    expected = [(2020, 2, 1), (2020, 10, 1), (2021, 1, 2), (2021, 2, 1)]
    assert monthly_counts(articles).collect() == expected
    assert volume.month_of_year_counts(articles).collect() == [(1, 2), (2, 2), (10, 1)]


def test_spike_lookback_window_spans_year_boundary(spark):
    daily_counts = {"2020-12-28": 3, "2020-12-31": 2, "2021-01-01": 3, "2021-01-02": 7}
    articles = [
        article(1, day, category="world")
        for day, n in daily_counts.items()
        for _ in range(n)
    ]
    spikes = volume.spike_days(timed(spark, *articles, *[article()] * 9), days_before=2)
    assert listed(spikes, "published_date", "prior_count", "spike_ratio") == [
        (date(2020, 12, 28), 0, None),
        (date(2021, 1, 1), 2, 3.0),
    ]


def test_quarter_over_quarter_change_uses_previous_calendar_quarter(spark):
    days = [
        (0.5, "2020-12-01"),
        (1, "2021-01-01"),
        (-1, "2021-03-31"),
        (1, "2021-07-01"),
    ]
    df = scored(
        spark, *((score, article(1, day, source_name=None)) for score, day in days)
    )
    columns = (
        "year",
        "quarter",
        "previous_count",
        "previous_sentiment",
        "count_growth",
    )
    assert listed(sentiment.change_from_previous_quarter(df), *columns) == [
        (2020, 4, 0, None, None),
        (2021, 1, 1, 0.5, 2.0),
        (2021, 3, 0, None, None),
    ]


def test_rolling_weekly_average_weights_articles_equally(spark):
    days = [(1, "2020-12-26"), *[(-1, "2021-01-01")] * 3, (0, "2021-01-02")]
    trend = sentiment.daily_trend(
        scored(spark, *((score, article(1, d)) for score, d in days))
    )
    assert listed(trend, "published_date", "week_count", "week_sentiment") == [
        (date(2020, 12, 26), 1, 1.0),
        (date(2021, 1, 1), 4, -0.5),
        (date(2021, 1, 2), 4, -0.75),
    ]


def test_sentiment_extremes_break_ties_by_count_then_text(spark):
    titles = [(0.5, "c"), (0.5, "c"), (0.5, "b"), (0.5, "a"), (0, "calm"), (-0.25, "d")]
    extremes = sentiment.extremes(
        scored(spark, *((s, article(title=t)) for s, t in titles)), 2
    )
    assert listed(extremes, "category", "tone", "headline_rank", "clean_headline") == [
        (None, "negative", 1, "d"),
        (None, "positive", 1, "c"),
        (None, "positive", 2, "a"),
    ]


def test_peers_are_other_outlets_in_same_month_and_category(spark):
    july = [
        (s, article(source_name=n))
        for s, n in [(1, "A"), (0, "A"), (-1, "B"), (1, None)]
    ]
    df = scored(spark, *july, (1, article(1, "2020-08-01", source_name="B")))
    assert listed(sentiment.tone_against_peers(df)) == [
        ("A", 2, 0.5, -1.0),
        ("B", 1, -1.0, 0.5),
    ]


def test_rollup_distinguishes_null_groups_from_subtotals_and_counts_distinct_articles(
    spark,
):
    df = scored(
        spark,
        (1, article(1, language=None)),
        (0, article(1)),
        (None, article(2, "2021-01-01")),
    )
    totals = sentiment.rollup(df).filter(
        "coalesce(year, 2020) = 2020 AND depth IN (0, 2, 3)"
    )
    assert listed(totals.drop("year", "quarter", "source_name")) == [
        (0, None, 3, 2, 0.5),
        (2, None, 2, 1, 0.5),
        (3, "en", 1, 1, 0.0),
        (3, None, 1, 1, 1.0),
    ]


def test_trending_terms_compare_across_year_boundary_and_break_ties_by_text(spark):
    december = article(1, "2020-12-31", title="snow")
    january = article(1, "2021-01-01")
    df = cleaned(
        spark, december, *[{**january, "title": "the snow snow ice frost"}] * 3
    )
    trending = terms.trending(df, table(spark, "stop_words", [("xx", "the")]))
    assert listed(trending, "term_rank", "term", "previous_count", "growth") == [
        (1, "frost", 0, 4.0),
        (2, "ice", 0, 4.0),
        (3, "snow", 1, 2.0),
    ]


def test_syndication_breaks_first_outlet_ties_by_name(spark):
    sources = [("B", "en", 1), ("A", None, 1), ("A", "de", 3), (None, "fr", 9)]
    copies = [
        article(1, f"2020-7-{d}", source_name=s, language=code)
        for s, code, d in sources
    ]
    single_source = [article(title="Own", language=code) for code in ("en", "de")]
    assert listed(stories.syndicated(cleaned(spark, *copies, *single_source))) == [
        ("plain news", 3, 2, 2, "A", datetime(2020, 7, 1), datetime(2020, 7, 3))
    ]


def test_revisions_track_headline_changes_in_collection_order(spark):
    versions = [
        (0.5, "Last", "2021-01-01"),
        (-0.25, "First", "?"),
        (1, "Between", "2020-12-31"),
    ]
    revised = [
        (score, article(1, title=t, collected_at=ts)) for score, t, ts in versions
    ]
    df = scored(
        spark, *revised, (0, article(2, title="Same")), (0, article(2, title="SAME!"))
    )
    assert listed(stories.revisions(df)) == [(1, 3, "first", "last", 0.75)]


def test_late_arrivals_count_calendar_months_across_year_boundary(spark):
    timestamps = ("2020-11-30", "2020-12-31", "2021-01-01", None)
    df = timed(spark, *(article(1, "2020-12-31", collected_at=ts) for ts in timestamps))
    assert listed(feeds.late_arrivals(df), "months_late", "article_count", "share") == [
        (0, 2, 0.5),
        (1, 1, 0.25),
        (None, 1, 0.25),
    ]


def test_source_health_distinguishes_duplicates_from_revisions(spark):
    rows = [
        article(1),
        article(1),
        article(1, title="New"),
        article(2),
        article(2, title=None),
    ]
    rows.append(article(3, "never", source_name=None, language="de"))
    assert listed(feeds.source_health(table(spark, "articles", rows))) == [
        ("Wire", 5, 2, 1, 1, 0, 0),
        (None, 1, 1, 0, 0, 1, 1),
    ]


def test_outlet_aliases_and_language_tags_are_merged(spark):
    inputs = [
        (1, "Wire", "pt"),
        (1, "Wire", "pt"),
        (-0.5, "The Wire", "PT-br"),
        (0, None, "pt"),
    ]
    df = scored(
        spark, *((s, article(source_name=n, language=code)) for s, n, code in inputs)
    )
    aliases = [("Wire", "Wire"), ("The Wire", "Wire")]
    outlet_mapping = spark.createDataFrame(
        aliases, "source_name string, outlet_name string"
    )
    assert listed(outlets.quarterly_by_outlet(df, outlet_mapping)) == [
        (2020, 3, "pt", "Wire", 2, 3, 0.5),
        (2020, 3, "pt", None, 0, 1, 0.0),
    ]

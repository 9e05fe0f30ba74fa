from newsmill.periods import Month, Quarter
from newsmill.plans.clean import write_cleaned
from newsmill.quality.quarantine import REJECTION_REASONS, clean_with_quarantine
from newsmill.quality.zones import preview, publish_passing_quarters
from newsmill.schema import ARTICLE_COLUMNS
from tests.support import article, to_multiset, table, timed, values


def test_quality_gate_allows_exactly_five_percent_invalid_rows(spark, lake):
    def make_articles(day: str, count: int) -> list[dict]:
        return [
            article(1, day, language=None),
            *[article(1, day, source_name="")] * (count - 1),
        ]

    articles = (
        make_articles("2020-07-01", 20)
        + make_articles("2020-10-01", 19)
        + make_articles("2020-11-01", 40)
    )
    write_cleaned(lake, timed(spark, *articles))
    results = to_multiset(
        publish_passing_quarters(lake), "month", "month_passed", "quarter_published"
    )
    assert set(results) == {(7, True, True), (10, False, False), (11, True, False)}
    assert lake.curated.partitions() == [Quarter(2020, 3)]
    assert sum(values(lake.curated.read(), "article_count")) == 20


def test_union_of_quarantined_and_cleaned_rows_equals_input(spark, lake):
    rows = [
        article(1),
        article(2, None),
        article(3, ""),
        article(3, ""),
        article(4, en_title="…"),
    ]
    articles = table(spark, "articles", rows)
    report = clean_with_quarantine(lake, articles)
    assert report.rejected_counts == dict(zip(REJECTION_REASONS, [1, 2, 1, 0]))
    stored = to_multiset(report.rejected, *ARTICLE_COLUMNS) + to_multiset(
        lake.cleaned.read(), *ARTICLE_COLUMNS
    )
    assert stored == to_multiset(articles)


def test_store_report_writes_new_edition_per_call(spark, lake):
    assert [
        lake.store_report("counts", spark.range(size)).count() for size in (1, 2)
    ] == [1, 2]
    assert values(spark.read.parquet(lake.path("reports/counts")), "edition") == [
        1,
        2,
        2,
    ]


def test_preview_shows_untruncated_rows_and_zero_counts_for_missing_month(
    spark, lake, capsys
):
    title = "A headline far longer than the twenty characters that Spark shows"
    write_cleaned(lake, timed(spark, article(title=title, category="")))
    july, august = (preview(lake.cleaned, Month(2020, month)) for month in (7, 8))
    non_null_counts = dict(july.select("column_name", "non_null_count").collect())
    assert (
        non_null_counts["category"],
        non_null_counts["url"],
        len(non_null_counts),
    ) == (1, 0, 13)
    assert title in capsys.readouterr().out
    assert to_multiset(august, "non_null_count", "row_count") == {(0, 0): 13}

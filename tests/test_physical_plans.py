"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql.functions import col, count

from newsmill.corpus import Corpus
from newsmill.models.bayes import NaiveBayes
from newsmill.operators.aggregates import quarterly_sentiment
from newsmill.operators.cleaning import filter_valid_publication_times
from newsmill.operators.gazetteer import Gazetteer
from newsmill.operators.groups import with_group_aggregates
from newsmill.periods import Month
from newsmill.plans.clean import enrich, write_cleaned
from newsmill.reports import queries as reports
from newsmill.reports.entities import comentions
from newsmill.sources.dumps import as_articles, read_records
from newsmill.sources.files import SourceFiles
from tests.support import (
    article,
    cleaned,
    list_data_files,
    table,
    count_nonempty_partitions,
    timed,
    write_files,
)

# Lower the thresholds so that kilobytes of test data are planned like hundreds of megabytes.
SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def plan_of(capsys, settings):
    def get_executed_plan(df) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    settings({"spark.sql.maxMetadataStringLength": 1000})
    return get_executed_plan


def test_cleaning_and_scoring_parse_once_without_shuffle_or_python_udf(
    spark, corpus_folder, plan_of
):
    corpus = Corpus(spark, corpus_folder)
    plan = plan_of(
        enrich(
            filter_valid_publication_times(corpus.table("articles")), corpus.lexicon()
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_replace") == plan.count("as timestamp") == 1


def test_quarterly_aggregation_prunes_columns_and_partitions_and_shuffles_once(
    spark, lake, plan_of
):
    write_cleaned(lake, timed(spark, article()))
    plan = plan_of(quarterly_sentiment(lake.cleaned.read().filter("month = 7")))
    scanned_columns = re.findall(
        r"([\w-]+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "language",
        "source_name",
        "source-name",
        "source",
        "sentiment_score",
    }
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert re.search(r"PartitionFilters: \[.*month#\d+ = 7", plan)


def test_dump_parsing_and_timestamp_extraction_share_one_scan(spark, tmp_path, plan_of):
    source = write_files(
        tmp_path / "in", {"a.json": '[{"date": 0}]', "b.jsonl": '{"date": 0}'}
    )
    plan = plan_of(as_articles(read_records(spark, source)).select("published_ts"))
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_each_dump_is_opened_by_one_reader_only(spark, tmp_path, settings, monkeypatch):
    dumps = {
        "a.json": "[{}]",
        "b.json": '[{"id": 1}]',
        "c.jsonl": "{}",
        "d.jsonl": '{"id": 1}',
    }
    source = write_files(tmp_path / "in", dumps)
    settings({"spark.sql.files.maxPartitionBytes": 100})
    scans = []

    def spy_on(reader):
        return lambda *args: scans.append(reader(*args)) or scans[-1]

    for name in ("whole", "pieces"):
        monkeypatch.setattr(SourceFiles, name, spy_on(getattr(SourceFiles, name)))
    assert read_records(spark, source, whole_bytes=5).count() == len(dumps)
    assert sum(scan.rdd.getNumPartitions() for scan in scans) == len(dumps)


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {f"{n}.json": '{"date": 0}' for n in range(1000)}
    )
    records = read_records(spark, source, "documents")
    assert count_nonempty_partitions(records) <= max(
        spark.sparkContext.defaultParallelism, 2
    )
    assert records.count() == 1000


@pytest.mark.parametrize(
    "query",
    [
        reports.top_terms_per_quarter,
        reports.top_sources_per_language,
        reports.extreme_headlines,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, corpus_folder, plan_of, query
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(query(spark, corpus_folder))
    )


@pytest.mark.parametrize(
    "query", [reports.top_sources_per_language, reports.source_tone_against_peers]
)
def test_group_totals_reuse_input_scan(spark, corpus_folder, plan_of, query):
    assert plan_of(query(spark, corpus_folder)).count("FileScan") == 1


def test_rollup_shuffles_each_article_once(spark, corpus_folder, plan_of):
    plan = plan_of(reports.sentiment_rollup(spark, corpus_folder))
    assert (
        "Expand" not in plan
        and len(re.findall(r"hashpartitioning\(.*article_id", plan)) == 1
    )


def test_syndication_avoids_window_and_shuffles_headlines_once(
    spark, corpus_folder, plan_of
):
    plan = plan_of(reports.syndicated_headlines(spark, corpus_folder))
    assert (
        "Window" not in plan
        and len(re.findall(r"hashpartitioning.*clean_headline", plan)) == 1
    )


def test_comention_pair_generation_is_distributed_for_long_text(spark, plan_of):
    names = table(spark, "entity_names", [(n, "place", f"town{n}") for n in range(100)])
    long_article = cleaned(
        spark, article(title=" ".join(f"town{n}" for n in range(100)))
    )
    pairs = comentions(long_article, Gazetteer(names), min_articles=1)
    assert re.search(r"hashpartitioning\(entity_a#\d+L, partners", plan_of(pairs))
    assert pairs.count() == 100 * 99 // 2


def test_naive_bayes_uses_skew_join_for_frequent_term(spark, settings, plan_of):
    settings(SMALL_PARTITION_CONF)
    df = spark.range(30_000).selectExpr(
        "array('the', string(id)) AS terms", "id % 2 AS label"
    )
    assert "skew=true" in plan_of(NaiveBayes.fit(df, 2).with_chances(df, col("terms")))


def test_group_aggregates_use_skew_join_for_hot_key(spark, settings, plan_of):
    settings(SMALL_PARTITION_CONF)
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    assert "skew=true" in plan_of(with_group_aggregates(df, ["key"], size=count("*")))


def test_single_row_group_table_is_repartitioned_to_default_parallelism(
    spark, tmp_path
):
    titles = spark.range(50_000, numPartitions=1).selectExpr("md5(string(id)) AS title")
    titles.write.parquet(f"{tmp_path}/articles.parquet")
    repartitioned = Corpus(spark, tmp_path).spread("articles")
    assert (
        count_nonempty_partitions(repartitioned)
        == spark.sparkContext.defaultParallelism
    )


def test_large_month_partition_is_written_by_multiple_tasks(spark, lake, settings):
    settings(SMALL_PARTITION_CONF)
    texts_table = lake.table("texts", Month, {"text": "string"})
    df = spark.range(60_000).selectExpr(
        "md5(string(id)) AS text", "2020 AS year", "7 AS month"
    )
    texts_table.append(df)
    assert len(list_data_files(texts_table.root)) > 1

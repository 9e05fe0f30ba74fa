"""Test text model shuffle sizes on synthetic headlines with automatic broadcast joins disabled."""

import re
from contextlib import suppress
from functools import partial
from pathlib import Path

import pytest

from newsmill.models import blocks, queries
from newsmill.models.bayes import NaiveBayes
from newsmill.models.events import cluster_events
from newsmill.models.glossary import learn_glossary
from newsmill.models.topics import TopicModel
from newsmill.operators.terms import StopWords
from newsmill.storage import scratch
from newsmill.storage.tables import PartitionedTable
from tests.support import article, table

HEADLINES, WORDS = 5000, 30


@pytest.fixture(scope="module")
def stop_words(spark):
    return StopWords(table(spark, "stop_words", [("en", "the")]))


@pytest.fixture(scope="module")
def headlines(spark):
    words_expr = f"transform(sequence(1, {WORDS}), n -> 'w' || pmod(hash(id, n), 100))"
    df = spark.range(HEADLINES).selectExpr(
        "id AS article_id",
        "'en' AS language",
        "timestamp_seconds(1600000000 + 500 * id) AS published_ts",
        "string(NULL) AS en_title",
        f"array_join({words_expr}, ' ') AS title",
    )
    return scratch.materialize(df.withColumn("clean_headline", df.title))


@pytest.fixture
def bytes_per_word(spark, settings, monkeypatch):
    """Return a function that measures a computation's shuffle file bytes per headline word."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    original_store, file_sizes = scratch._store, {}

    def poll_shuffle_bytes() -> int:
        for file in (
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return sum(file_sizes.values())

    def store_and_poll(df):
        stored = original_store(df)
        poll_shuffle_bytes()
        return stored

    def measure(build_df) -> float:
        bytes_before = poll_shuffle_bytes()
        scratch.materialize(build_df())
        return (poll_shuffle_bytes() - bytes_before) / (HEADLINES * WORDS)

    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(scratch, "_store", store_and_poll)
    return measure


def test_event_clustering_avoids_per_word_shuffle(
    headlines, stop_words, bytes_per_word
):
    glossary = learn_glossary(headlines)
    assert bytes_per_word(lambda: cluster_events(headlines, stop_words, glossary)) < 40


def test_topic_training_iterations_do_not_shuffle_headlines(
    headlines, stop_words, bytes_per_word
):
    def compute_top_terms():
        return TopicModel.train(headlines, stop_words, iterations=4).leading_terms()

    assert bytes_per_word(compute_top_terms) < 20


def test_blockwise_topic_assignment_limits_shuffle_size(
    headlines, stop_words, bytes_per_word, monkeypatch
):
    model = TopicModel.train(headlines, stop_words, iterations=0)
    monkeypatch.setattr(blocks, "BLOCK_USES", 10_000)
    assert (
        bytes_per_word(lambda: model.assign(headlines, stop_words).select("topic")) < 20
    )


def test_blockwise_probabilities_match_per_word_scoring(spark, monkeypatch):
    examples = [(["goal", "late"], 0), (["goal"], 0), (["vote", "late"], 1)]
    model = NaiveBayes.fit(
        spark.createDataFrame(examples, "terms array<string>, label int"), 3
    )
    edge_cases = [
        None,
        [],
        ["unseen"],
        [None, "vote"],
        ["goal", "goal", "late"],
        ["vote"] * 5000,
    ]
    texts = spark.createDataFrame(
        list(enumerate(edge_cases * 2)), "id int, terms array<string>"
    )
    by_word = model.with_chances(texts, texts.terms).sort("id").collect()
    monkeypatch.setattr(blocks, "BLOCK_USES", 500)
    by_block = model.with_chances(texts, texts.terms).sort("id").collect()
    assert len(by_block) == 2 * len(edge_cases)
    for expected, actual in zip(by_word, by_block, strict=True):
        assert actual.likeliest == expected.likeliest and actual.best_chance == max(
            actual.chances
        )
        assert actual.chances == pytest.approx(expected.chances, abs=1e-12)


def test_topic_statistics_do_not_shuffle_text_columns(
    spark, tmp_path, settings, monkeypatch, capsys
):
    table(spark, "articles", [article()]).write.parquet(f"{tmp_path}/articles.parquet")
    for name, row in (
        ("stop_words", ("en", "the")),
        ("sentiment_lexicon", ("en", "plain", 0.5)),
    ):
        table(spark, name, [row]).write.parquet(f"{tmp_path}/{name}.parquet")
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(TopicModel, "train", partial(TopicModel.train, iterations=1))
    monkeypatch.setattr(
        PartitionedTable, "replace", lambda _, df: df.explain("formatted")
    )
    queries.quarterly_topic_stats(spark, str(tmp_path))
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    )
    assert "sentiment_score" in exchange_inputs and not re.search(
        "title|headline", exchange_inputs
    )

"""Tests comparing the shared operators with brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from newsmill.operators.gazetteer import Gazetteer
from newsmill.operators.graphs import connected_components, page_rank
from newsmill.operators.lookup import MAX_INLINE_BYTES, KeyValueLookup
from newsmill.operators.scoring import Lexicon
from newsmill.operators.spans import with_session_min
from newsmill.operators.terms import StopWords
from newsmill.reports.entities import mentions
from tests.support import article, to_multiset, cleaned, table

parametrize_inline_and_join = pytest.mark.parametrize(
    "limit", [MAX_INLINE_BYTES, 0], ids=["inline", "joined"]
)


@parametrize_inline_and_join
def test_lookup_preserves_rows_and_array_positions(spark, limit):
    entries = {'quo"te': 1.5, "ж\\": -0.1, "": 1e-300}
    lookup = KeyValueLookup(
        spark.createDataFrame(entries.items(), "word string, value double"), limit
    )
    assert lookup.is_inline == bool(limit)
    key_lists = [[*entries, "other", None, "ж\\"], [], ["other"], ["other"], None]
    df = spark.createDataFrame(enumerate(key_lists), "n int, keys array<string>")
    actual = lookup.values_of(df, col("keys"), "found").sort("n").collect()
    assert [row.found for row in actual] == [
        keys and list(map(entries.get, keys)) for keys in key_lists
    ]


@parametrize_inline_and_join
def test_lexicon_scores_in_source_language_or_english_when_translated(spark, limit):
    weights = [
        ("en", "good", 1.0),
        ("en", "bad", -0.5),
        ("de", "bad", 0.25),
        ("x", "good en", 1.0),
    ]
    articles = cleaned(
        spark,
        article(1, title="Good, GOOD... bad news"),
        article(2, title="Bad", language="de"),
        article(3, title="Bad", en_title="bad", language="de"),
        article(4, title="good", language=None),
        article(5, title="good", language="EN"),
        article(6, title="good", language="en x"),
    )
    scored = Lexicon(table(spark, "sentiment_lexicon", weights), limit)(articles).sort(
        "article_id"
    )
    actual = [(row.matched_words, row.sentiment_score) for row in scored.collect()]
    assert actual == [(3, 0.5), (1, 0.25), (1, -0.5), (0, 0), (0, 0), (0, 0)]


def test_empty_word_lists_match_nothing(spark):
    articles = cleaned(spark, article())
    assert (
        Lexicon(table(spark, "sentiment_lexicon", []))(articles).first().sentiment_score
        == 0
    )
    assert mentions(articles, Gazetteer(table(spark, "entity_names", []))).isEmpty()
    terms = StopWords(table(spark, "stop_words", [])).with_terms(articles).first().terms
    assert terms == ["plain", "news"]


@parametrize_inline_and_join
def test_mentions_are_longest_gazetteer_matches(spark, limit):
    rng = random.Random(3)
    names = [
        (n, "place", " ".join(rng.choices("abc", k=rng.randint(1, 4))))
        for n in range(15)
    ]
    token_lists = [rng.choices("abcd", k=rng.randint(1, 12)) for _ in range(100)]
    expected = Counter()
    for article_id, tokens in enumerate(token_lists):
        spans = [
            (start, start + len(phrase.split()), entity_id, phrase)
            for entity_id, _, phrase in names
            for start in range(len(tokens))
            if tokens[start:][: len(phrase.split())] == phrase.split()
        ]
        for start, end, entity_id, phrase in spans:
            if not any(
                a <= start and end <= b and b - a > end - start for a, b, *_ in spans
            ):
                expected[article_id, start + 1, phrase, entity_id, "place"] += 1
    articles = cleaned(
        spark,
        *(article(n, title="-".join(tokens)) for n, tokens in enumerate(token_lists)),
    )
    gazetteer = Gazetteer(table(spark, "entity_names", names), limit)
    assert to_multiset(mentions(articles, gazetteer)) == expected


def test_text_operators_do_not_truncate_long_text(spark):
    articles = cleaned(spark, article(title="new york " * 100_000 + "good"))
    names = table(
        spark, "entity_names", [(1, "place", "new york"), (2, "place", "york")]
    )
    mention_counts = mentions(articles, Gazetteer(names)).groupBy("phrase").count()
    assert to_multiset(mention_counts) == {("new york", 100_000): 1}
    lexicon = Lexicon(table(spark, "sentiment_lexicon", [("en", "good", 0.5)]))
    assert lexicon(articles).first().sentiment_score == 0.5
    stop_words = StopWords(table(spark, "stop_words", [("en", "new"), ("en", "york")]))
    assert stop_words.with_terms(articles).first().terms == ["good"]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), (-7, -7), (999, 200)]
    edges += [(999, leaf) for leaf in range(200, 500)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)
    ]
    min_labels = {node: node for edge in edges for node in edge}
    for _ in chain:
        for src, dst in edges:
            min_labels[src] = min_labels[dst] = min(min_labels[src], min_labels[dst])
    roots = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert to_multiset(roots) == Counter(
        (node, root) for node, root in min_labels.items() if node != root
    )


@pytest.mark.parametrize(
    "links", [[], [(1, 2), (3, 1), (3, 1), (5, 4)]], ids=["none", "stars"]
)
def test_connected_components_on_already_converged_graphs(spark, links):
    roots = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert to_multiset(roots) == Counter({(max(edge), min(edge)) for edge in links})


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 2)]
    num_nodes = 5
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        transition_matrix[src, dst] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * expected @ transition_matrix
    ranks = page_rank(
        spark.range(num_nodes), spark.createDataFrame(edges), iterations=7, damping=0.85
    )
    assert dict(ranks.collect()) == pytest.approx(dict(enumerate(expected)), rel=1e-12)


def test_sessions_split_only_when_inactivity_exceeds_gap(spark):
    rng = random.Random(5)
    gap = timedelta(hours=1)
    epsilon = timedelta(microseconds=1)
    events, expected = [], Counter()
    for key in ("a", None):
        event_time = datetime(1969, 12, 30)
        session_min = len(events)
        for _ in range(100):
            events.append((key, event_time, len(events)))
            expected[len(events) - 1, session_min] += 1
            delta = rng.choice(
                [
                    0 * epsilon,
                    epsilon,
                    gap / 3,
                    gap - epsilon,
                    gap,
                    gap + epsilon,
                    2 * gap,
                ]
            )
            event_time = event_time + delta
            session_min = len(events) if delta > gap else session_min
    df = spark.createDataFrame(events, "key string, time timestamp, n int")
    assert (
        to_multiset(with_session_min(df, ["key"], "time", gap, "n"), "n", "least")
        == expected
    )

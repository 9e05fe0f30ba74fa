"""Tests for the trained models, evaluated on held-out rows. Headlines built here are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from statistics import correlation, fmean, pstdev

import pytest
from pyspark.sql.functions import col, expr, inline, isnotnull, lit, lower

from newsmill.corpus import Corpus
from newsmill.functions.text import is_in_english, is_usable, normalise, words
from newsmill.models import queries
from newsmill.models.categories import CategoryModel
from newsmill.models.events import cluster_events
from newsmill.models.glossary import learn_glossary, with_english_gloss
from newsmill.models.names import NamedEntityModel
from newsmill.models.sentiment import SentimentModel
from newsmill.models.topics import TopicModel
from newsmill.operators.aggregates import quarterly_sentiment
from newsmill.operators.scoring import filter_valid_ratings
from newsmill.operators.terms import StopWords
from newsmill.schema import CATEGORIES
from tests.support import article, to_multiset, cleaned, table, values


@pytest.fixture(scope="module")
def corpus(spark, corpus_folder):
    return Corpus(spark, corpus_folder)


@pytest.fixture(scope="module")
def stop_words(spark):
    return StopWords(table(spark, "stop_words", [("en", "the")]))


def test_sentiment_model_beats_mean_baseline_on_held_out_articles(spark, corpus_folder):
    rows = queries.sentiment_model_training(spark, corpus_folder).collect()
    rmse = math.sqrt(fmean((row.rating - row.predicted) ** 2 for row in rows))
    assert rmse <= 0.8 * pstdev(row.rating for row in rows)
    assert all(row.article_id % 5 == 0 and -1 <= row.predicted <= 1 for row in rows)


def test_saved_sentiment_model_scores_all_cleaned_articles(spark, corpus):
    scored = queries.model_sentiment_enrich(spark, corpus.folder)
    columns = ("article_id", "clean_headline")
    assert to_multiset(scored, *columns) == to_multiset(corpus.cleaned(), *columns)
    scores = dict(scored.groupBy("article_id").avg("sentiment_score").collect())
    labels = filter_valid_ratings(corpus.table("sentiment_labels")).collect()
    pairs = [
        (row.rating, scores[row.article_id])
        for row in labels
        if row.article_id in scores
    ]
    assert correlation(*zip(*pairs)) > 0.7
    assert (
        pstdev(
            scores[key] for key in scores.keys() - {row.article_id for row in labels}
        )
        > 0.2
    )


def test_sentiment_model_version_survives_save_and_load(spark, tmp_path):
    rated = cleaned(spark, article()).withColumn("rating", lit(0.5))
    model = SentimentModel.train(rated)
    retrained = SentimentModel.train(rated)
    model.save(f"{tmp_path}/model")
    assert (
        SentimentModel.load(f"{tmp_path}/model").version
        == model.version
        != retrained.version
    )


def test_models_trained_on_empty_data_return_default_predictions(spark, stop_words):
    empty_set = cleaned(spark).withColumn("rating", lit(0.0))
    single_article = cleaned(spark, article())
    assert SentimentModel.train(empty_set)(single_article).first().sentiment_score == 0
    assert (
        CategoryModel.train(empty_set)
        .predict(single_article)
        .first()
        .predicted_category
        in CATEGORIES
    )
    topic_model = TopicModel.train(empty_set, stop_words, iterations=1)
    assert topic_model.assign(single_article, stop_words).first().topic_share == 0.125


def test_category_classifier_accuracy_on_held_out_articles(spark, corpus_folder):
    rows = queries.category_classifier(spark, corpus_folder).collect()
    labelled = [row for row in rows if row.category in CATEGORIES]
    assert all(row.article_id % 5 == 0 for row in labelled)
    assert {row.predicted_category for row in rows} <= set(CATEGORIES)
    assert fmean(row.category == row.predicted_category for row in labelled) > 0.75


def test_saved_classifier_predicts_correctly_when_trained_on_category_subset(
    spark, tmp_path
):
    examples = {"sports": "Late goal", "world": "Summit"}
    articles = cleaned(
        spark, *(article(category=c, title=title) for c, title in examples.items())
    )
    CategoryModel.train(articles).save(str(tmp_path / "model"))
    predicted = CategoryModel.load(spark, str(tmp_path / "model")).predict(articles)
    assert dict(predicted.select("predicted_category", "title").collect()) == examples


def test_classifier_uses_rarest_terms_in_large_vocabulary(spark):
    category_expr = "if(id % 2 = 0, 'world', 'health')"
    common = spark.range(600_000).selectExpr("concat('w', id div 2)", category_expr)
    rare = spark.createDataFrame([("zebra", "world"), ("zinc", "health")])
    articles = common.union(rare).toDF("clean_headline", "category")
    predicted = CategoryModel.train(articles).predict(rare.toDF(*articles.columns))
    assert to_multiset(
        predicted, "clean_headline", "predicted_category"
    ) == to_multiset(rare)


def test_training_counts_duplicate_rows(spark, stop_words):
    duplicate_rows = [article(title="Final", category="sports")] * 99
    unique_rows = [
        article(title=title, category="politics") for title in ("Final", "Vote")
    ]
    articles = cleaned(spark, *duplicate_rows, *unique_rows)
    predicted = CategoryModel.train(articles).predict(
        articles.filter("title = 'Final'")
    )
    assert set(values(predicted, "predicted_category")) == {"sports"}
    counts = TopicModel.train(
        articles, stop_words, iterations=1
    ).mixture.table.collect()
    assert {term: sum(topic_counts) for term, topic_counts in counts} == pytest.approx(
        {"final": 100, "vote": 1}
    )


def test_imputes_only_missing_or_unknown_categories(spark):
    examples = [("sports", "goal"), ("sports", "late goal"), ("world", "summit goal")]
    examples += [(None, "Goal!"), ("Sports", "summit")]
    articles = cleaned(
        spark, *(article(n, category=c, title=t) for n, (c, t) in enumerate(examples))
    )
    imputed = (
        CategoryModel.train(articles).complete(articles).sort("article_id").collect()
    )
    assert [row.category for row in imputed] == [
        "sports",
        "sports",
        "world",
        "sports",
        "world",
    ]


def test_serving_table_with_imputed_categories_covers_all_articles(spark, odd_folder):
    stats = queries.serving_table_all_categorised(spark, odd_folder)
    assert set(values(stats, "category")) <= set(CATEGORIES)
    quarterly_counts = quarterly_sentiment(Corpus(spark, odd_folder).scored(), []).drop(
        "avg_sentiment"
    )
    assert to_multiset(
        stats.groupBy("year", "quarter").sum("article_count")
    ) == to_multiset(quarterly_counts)


def test_unsupervised_topics_align_with_categories(spark, corpus):
    rows = queries.topic_assignments(spark, corpus.folder).collect()
    assert len(rows) == corpus.cleaned().filter(is_in_english()).count()
    topic_by_headline = {}
    category_counts_by_topic = defaultdict(Counter)
    for row in rows:
        assert topic_by_headline.setdefault(row.clean_headline, row.topic) == row.topic
        if row.topic is not None and row.category is not None:
            category_counts_by_topic[row.topic][row.category] += 1
            assert 0.125 <= row.topic_share <= 1
    category_totals = sum(category_counts_by_topic.values(), Counter())
    assert sum(
        max(counts.values()) for counts in category_counts_by_topic.values()
    ) > 2 * max(category_totals.values())


def test_top_terms_cooccur_more_within_topics_than_across(spark, corpus):
    terms_by_topic = defaultdict(dict)
    for row in sorted(queries.topic_model_terms(spark, corpus.folder).collect()):
        terms_by_topic[row.topic][row.term] = row.weight
    for terms in terms_by_topic.values():
        weights = list(terms.values())
        assert (
            len(weights) == 10
            and weights == sorted(weights, reverse=True)
            and sum(weights) <= 1
        )
    top_terms = set().union(*terms_by_topic.values())
    cooccurrences = Counter()
    for headline in values(corpus.cleaned(), "clean_headline"):
        cooccurrences.update(
            combinations(sorted(top_terms.intersection(headline.split())), 2)
        )
    same_topic_pairs = {
        pair
        for terms in terms_by_topic.values()
        for pair in combinations(sorted(terms), 2)
    }
    cross_topic_pairs = set(combinations(sorted(top_terms), 2)) - same_topic_pairs
    assert len(terms_by_topic) == 8 and len(top_terms) >= 40
    assert fmean(cooccurrences[pair] for pair in same_topic_pairs) > 2 * fmean(
        cooccurrences[pair] for pair in cross_topic_pairs
    )


def test_topic_is_null_only_when_headline_is_all_stop_words(spark, stop_words):
    titles = ["The", "The goal", "unseen"]
    articles = cleaned(
        spark, *(article(n, title=title) for n, title in enumerate(titles))
    )
    model = TopicModel.train(
        articles.filter("title != 'unseen'"), stop_words, iterations=1
    )
    assert values(
        model.assign(articles, stop_words).filter("topic IS NULL"), "title"
    ) == ["The"]
    assert (
        model.assign(articles, stop_words, always=True)
        .filter("topic IS NULL")
        .isEmpty()
    )
    assert set(values(model.leading_terms(), "term")) == {"goal"}


def test_untranslated_title_gets_same_topic_as_translation(corpus):
    stop_words = corpus.stop_words()
    is_held_out = expr("article_id % 5 = 0")
    training_set = corpus.cleaned().filter(~is_held_out)
    english_model = TopicModel.train(training_set, stop_words)
    translated = corpus.cleaned().filter(is_held_out & isnotnull("en_title"))
    expected = english_model.assign(translated, stop_words).select(
        col("topic").alias("expected"), normalise(col("title")).alias("clean_headline")
    )
    actual = english_model.with_other_languages(training_set, stop_words).assign(
        expected, stop_words
    )
    # Random assignment would give an agreement rate of 1/8.
    assert fmean(row.topic == row.expected for row in actual.collect()) > 0.5


def test_topic_stats_reconcile_with_totals_per_quarter_and_language(spark, corpus):
    stats = queries.quarterly_topic_stats(spark, corpus.folder).collect()
    for *group_key, count, mean in quarterly_sentiment(
        corpus.scored(), ["language"]
    ).collect():
        counts, means = zip(*(row[4:] for row in stats if list(row[:3]) == group_key))
        assert sum(counts) == count and fmean(means, counts) == pytest.approx(mean)
    topic_sizes = [
        sum(row.article_count for row in stats if row.topic == topic)
        for topic in range(8)
    ]
    assert max(topic_sizes) < 0.4 * sum(topic_sizes)


def test_ner_recognises_entities_held_out_of_gazetteer(spark, corpus, tmp_path):
    entities = corpus.table("entity_names")
    articles = corpus.table("articles")
    training_entities = entities.filter("entity_id % 4 != 0")
    NamedEntityModel.train(articles, training_entities).save(str(tmp_path / "model"))
    recognised = NamedEntityModel.load(spark, str(tmp_path / "model")).recognise(
        articles
    )
    predicted_types = {
        (row.article_id, row.name.lower()): row.entity_type
        for row in recognised.collect()
    }

    held_out = set(values(entities, "phrase")) - set(
        values(training_entities, "phrase")
    )
    tagged_articles = corpus.gazetteer().with_mentions(articles, words(lower("title")))
    expected_types = {
        (row.article_id, row.phrase): row.entities[0].entity_type
        for row in tagged_articles.select("article_id", inline("mentions")).collect()
        if row.phrase in held_out
    }
    assert fmean(mention in predicted_types for mention in expected_types) > 0.75
    # Check multi-word names only: a title gives no signal for the type of a single unknown word.
    assert (
        fmean(
            predicted_types.get(key) == entity_type
            for key, entity_type in expected_types.items()
            if " " in key[1]
        )
        > 0.65
    )


def test_ner_finds_mostly_gazetteer_entities_and_some_new_ones(spark, data_root):
    rows = queries.named_entity_recognition(spark, str(data_root / "sf0.001")).collect()
    assert 0.6 < fmean(row.listed for row in rows) < 0.95
    assert {"en", "ru", "ar", "zh"} <= {row.language for row in rows}


def test_ner_agrees_with_human_annotations(spark, corpus):
    labels = corpus.stored("name_labels").filter("names IS NOT NULL")
    recognised = queries.named_entity_recognition(spark, corpus.folder)
    predicted = recognised.join(labels, "article_id", "semi")
    annotated = labels.select("article_id", inline("names"))
    actual, expected = (
        set(to_multiset(df.select("article_id", normalise(df.name))))
        for df in (predicted, annotated)
    )
    assert len(actual & expected) > 0.7 * max(len(actual), len(expected))


def test_glossary_translates_held_out_titles_with_language_tag_variants(spark, corpus):
    languages = set(
        values(queries.translation_glossary(spark, corpus.folder), "language")
    )
    assert len(languages) >= 10 and all(
        code.isalpha() and code.islower() for code in languages
    )

    glossary = learn_glossary(corpus.table("articles").filter("hash(title) % 5 != 0"))
    held_out = corpus.cleaned().filter(
        expr("hash(title) % 5 = 0") & is_usable(col("en_title"))
    )
    overrides = {"en_title": lit(None), "language": expr("upper(language) || '-XX'")}
    rows = with_english_gloss(held_out.withColumns(overrides), glossary).collect()
    assert (
        fmean(
            w in row.clean_headline.split() for row in rows for w in row.gloss.split()
        )
        > 0.5
    )


def reverse_each_word(text: str) -> str:
    return " ".join(word[::-1] for word in text.split())


def test_clusters_events_across_paraphrases_and_languages(spark, stop_words):
    rng = random.Random(8)

    def make_filler(count: int) -> str:
        return " ".join(f"word{n}" for n in rng.sample(range(300), count))

    def make_foreign_article(
        article_id: int, day: str, text: str, translated: bool = True
    ) -> dict:
        translation = text if translated else None
        return article(
            article_id,
            day,
            title=reverse_each_word(text),
            en_title=translation,
            language="xx",
        )

    articles = cleaned(
        spark,
        *(
            make_foreign_article(n, f"2020-{n % 12 + 1}-{n % 28 + 1}", make_filler(6))
            for n in range(100, 700)
        ),
        *(
            make_foreign_article(
                n, f"2020-3-{n % 2 + 1}", f"river {make_filler(3)} flood", n < 8
            )
            for n in range(10)
        ),
        article(20, "2020-5-1", title="Mayor opens new park"),
        article(21, "2020-5-2", title="Mayor opens the new garden"),
        article(22, "2020-9-1", title="Mayor opens new park"),
        article(23, title="The"),
    )
    glossary = learn_glossary(articles)
    assert (
        fmean(row.token == reverse_each_word(row.english) for row in glossary.collect())
        > 0.95
    )

    ids_by_event = defaultdict(list)
    for row in cluster_events(articles, stop_words, glossary).collect():
        ids_by_event[row.event_id, row.event_terms, row.event_size].append(
            row.article_id
        )
    assert sum(map(len, ids_by_event.values())) == 614
    multi_article_events = {
        (terms, size): sorted(ids)
        for (_, terms, size), ids in ids_by_event.items()
        if size > 1
    }
    assert multi_article_events == {
        ("flood river", 10): list(range(10)),
        (None, 2): [20, 21],
    }


def test_clusters_near_duplicates_transitively_across_months(spark, stop_words):
    terms, chain = ["a", "b", "c", "d", "e"], []
    for n in range(40):
        terms[n % 5] += "x"
        day = date(2020, 1, 1) + timedelta(days=2 * n)
        chain.append(article(n, str(day), title=" ".join(terms)))
    article_after_gap = article(40, str(day + timedelta(days=3)), title=" ".join(terms))
    articles = cleaned(spark, *chain, article_after_gap)
    events = cluster_events(articles, stop_words, learn_glossary(articles))
    assert values(events, "event_size") == [1] + [40] * 40


def test_clustering_separates_overlapping_events(spark, stop_words):
    rng = random.Random(9)
    # The first three events overlap in time and terms; the last repeats the first months later.
    synthetic_events = [
        ("river flood", 3),
        ("river bridge", 3),
        ("bank strike", 3),
        ("river flood", 9),
    ]

    def make_article(article_id: int, day: str, terms: str = "") -> dict:
        filler = " ".join(
            f"word{n}" for n in rng.sample(range(400), 6 - len(terms.split()))
        )
        return article(article_id, day, title=f"{terms} {filler}")

    articles = cleaned(
        spark,
        *(make_article(n, f"2020-{n % 12 + 1}-{n % 28 + 1}") for n in range(100, 900)),
        *(
            make_article(
                n,
                f"2020-{synthetic_events[n % 4][1]}-{n % 3 + 1}",
                synthetic_events[n % 4][0],
            )
            for n in range(48)
        ),
    )
    ids_by_event = defaultdict(list)
    for row in cluster_events(articles, stop_words, learn_glossary(articles)).collect():
        ids_by_event[row.event_id].append(row.article_id)
    predicted_pairs = {
        pair for ids in ids_by_event.values() for pair in combinations(sorted(ids), 2)
    }
    expected_pairs = {
        (id_a, id_b)
        for id_a, id_b in combinations(range(48), 2)
        if id_a % 4 == id_b % 4
    }
    assert len(predicted_pairs & expected_pairs) > 0.9 * max(
        len(predicted_pairs), len(expected_pairs)
    )


def test_event_clustering_precision_and_recall_on_labelled_pairs(spark, corpus):
    events_by_article = defaultdict(set)
    for row in queries.news_event_clusters(spark, corpus.folder).collect():
        events_by_article[row.article_id].add(row.event_id)
    confusion_matrix = Counter(
        (
            pair.same_event,
            bool(
                events_by_article[pair.article_id]
                & events_by_article[pair.other_article_id]
            ),
        )
        for pair in corpus.stored("event_pair_labels").collect()
        if pair.article_id in events_by_article
        and pair.other_article_id in events_by_article
    )
    tp = confusion_matrix[True, True]
    fn = confusion_matrix[True, False]
    fp = confusion_matrix[False, True]
    assert tp / (tp + fp) > 0.95 and tp / (tp + fn) > 0.75


def test_assigns_one_event_to_each_edge_case_row(spark, odd_folder):
    columns = ("article_id", "published_ts", "clean_headline")
    events = queries.news_event_clusters(spark, odd_folder).filter(
        "event_id IS NOT NULL"
    )
    assert to_multiset(events, *columns) == to_multiset(
        Corpus(spark, odd_folder).cleaned(), *columns
    )

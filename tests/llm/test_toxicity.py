import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from newsmill.llm.crf import marginals
from newsmill.llm.queries import toxicity_scores
from newsmill.llm.shingles import SimilarityConfig
from newsmill.llm.toxicity import SampleLimits, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

# Synthetic insults. They share a stem so the model can recognise unseen forms.
INSULTS = [f"zwyx{suffix}" for suffix in ("a", "er", "ling", "ish", "oid", "y")]


def make_toxic_sample(rng):
    prefix = generate_random_text(rng, 20) + " "
    insult = " ".join(rng.sample(INSULTS, 2))
    return f"{prefix}{insult} {generate_random_text(rng, 20)}", [
        (len(prefix), len(prefix) + len(insult))
    ]


@pytest.fixture
def fitted_rows(monkeypatch):
    """Return a function that reports which (text, label) rows reach ToxicityModel._fit."""

    def fake_fit(tokens, token_labels, doc_labels):
        words = tokens.words.distinct.take(tokens.words.indices).to_pylist()
        texts = (
            " ".join(words[start:end]) for start, end in pairwise(tokens.words.bounds)
        )
        return list(zip(texts, doc_labels.tolist()))

    monkeypatch.setattr(ToxicityModel, "_fit", fake_fit)
    return lambda rows: ToxicityModel._of_flags(
        pa.table(list(zip(*rows)), ["text", "label"])
    )


@pytest.mark.parametrize("length", [1, 2, 3, 8, 11])
def test_forward_backward_matches_brute_force_marginals(length):
    log_odds, couplings = np.random.default_rng(length).normal(0, 3, (2, length))
    tag_sequences = np.array(list(product((0, 1), repeat=length)))
    adjacent_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ log_odds + adjacent_pairs @ couplings[1:])
    unary_marginals, pairwise_marginals = marginals(log_odds, couplings)
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ adjacent_pairs / weights.sum())


@pytest.mark.parametrize(
    "learn", [ToxicityModel.from_spans, ToxicityModel.from_documents]
)
def test_locates_unseen_insults_without_flagging_edge_case_texts(spark, learn):
    rng = random.Random(1)
    examples = [
        make_toxic_sample(rng) if n % 5 == 0 else (generate_random_text(rng, 40), [])
        for n in range(300)
    ]
    examples += [(text, []) for text in EDGE_CASE_TEXTS]
    rows = [(n, spans, len(spans)) for n, (_, spans) in enumerate(examples)]
    labels_df = spark.createDataFrame(
        [*rows, rows[0], (None, [], 0), (1, None, None)],
        "doc_id bigint, spans array<struct<start: int, end: int>>, toxic int",
    )
    train_df = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    model = learn(train_df, labels_df, SampleLimits(max_documents=250))

    toxic_text = f"\U0001f600 é  {generate_random_text(rng, 30)} Zwyxful zwyxer!\n{generate_random_text(rng, 9)}"
    clean_texts = [*EDGE_CASE_TEXTS, generate_random_text(rng, 50_000)]
    test_df = documents(
        spark,
        [(1, toxic_text), (1, toxic_text), *((None, text) for text in clean_texts)],
    )
    scored_rows = model.score(
        with_conflicting_columns(test_df, "verdict", "score")
    ).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [True] * 2 + [False] * len(
        clean_texts
    )
    assert [toxic_text[span.start : span.end] for span in scored_rows[0].spans] == [
        "Zwyxful zwyxer!"
    ]
    assert not any(row.spans for row in scored_rows[2:]) and scored_rows[2].score == 0


def test_training_keeps_rows_with_partial_overlap_or_different_labels(fitted_rows):
    rng = random.Random(2)
    shared_passage = generate_random_text(rng, 40)
    rows = [
        (f"{generate_random_text(rng, 20)} {shared_passage}", n % 3 == 0)
        for n in range(30)
    ]
    rows += [(rows[0][0], False)]
    near_duplicates = [(f"{text} more", label) for text, label in rows]
    assert sorted(fitted_rows(rows + near_duplicates)) == sorted(rows)


def test_training_drops_only_near_duplicates_of_retained_rows(fitted_rows):
    rng = random.Random(3)
    base_docs = [generate_random_text(rng, 70).split() for _ in range(400)]
    texts = [
        " ".join(words[start : start + 60])
        for words in base_docs
        for start in (0, 5, 10)
    ]
    rng.shuffle(texts)
    similar_pairs = set(zip(*SimilarityConfig().similar_pairs(pa.array(texts))))
    retained_indices = []
    for index in range(len(texts)):
        if not any(
            (prior_index, index) in similar_pairs for prior_index in retained_indices
        ):
            retained_indices.append(index)
    assert len(base_docs) < len(retained_indices) < 2 * len(base_docs)
    rows = [(text, False) for text in texts]
    assert sorted(fitted_rows(rows)) == sorted(
        rows[index] for index in retained_indices
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    labels_df = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = ToxicityModel.from_documents(documents(spark, []), labels_df)
    assert model.score(documents(spark, [(1, "any text")])).first().score < 0.5
    assert model.score(documents(spark, [(1, None)])).first().score == 0
    assert model.score(documents(spark, [])).count() == 0


def test_held_out_corpus_f1_exceeds_threshold(spark, data_root):
    corpus_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(str(corpus_dir / "labels.parquet"))
    held_out_df = (
        toxicity_scores(spark, str(corpus_dir))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    (f1,) = held_out_df.selectExpr(
        "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    ).first()
    assert f1 > 0.9

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from newsmill.llm.arrays import lengths_to_offsets
from newsmill.llm.gru import END, PADDING, GRUNetwork
from newsmill.llm.language_model import TrainingConfig, score_documents
from newsmill.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    folded_words,
    generate_random_text,
    with_conflicting_columns,
)

VOCAB_SIZE = 30


@pytest.fixture
def network():
    model = GRUNetwork.untrained(1000 // np.arange(1, VOCAB_SIZE + 1), width=3, seed=0)
    model.values = np.random.default_rng(0).normal(size=len(model.values))
    return model


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, VOCAB_SIZE, (2, 6, 4))
    inputs[3, 1], targets[4:, 2] = END, PADDING
    state = rng.normal(size=(3, 4))
    gradient = np.zeros_like(network.values)
    baseline_score = network.run(inputs, targets, state, gradient)[0].sum()
    for index, derivative in enumerate(gradient):
        network.values[index] += 1e-7
        perturbed_score = network.run(inputs, targets, state)[0].sum()
        assert derivative == pytest.approx(
            (baseline_score - perturbed_score) / 1e-7, abs=1e-4
        )
        network.values[index] -= 1e-7


def test_factored_probabilities_sum_to_one(network):
    inputs = np.full((1, VOCAB_SIZE), 7)
    targets = np.arange(VOCAB_SIZE)[None]
    log_probs, _ = network.run(inputs, targets, network.blank_state(VOCAB_SIZE))
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_batching_and_windowing_preserve_log_likelihoods(network):
    rng = np.random.default_rng(2)
    lengths = [3000, 0, *rng.integers(0, 900, 30)]
    sequences = [
        np.append(rng.integers(1, VOCAB_SIZE, length), END) for length in lengths
    ]
    unbatched = [
        network.run(np.roll(ids, 1)[:, None], ids[:, None], network.blank_state(1))[
            0
        ].sum()
        for ids in sequences
    ]
    batched = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert batched == pytest.approx(unbatched)


def test_token_counts_are_exact_and_model_learns_word_order(spark):
    rng = random.Random(3)
    cycle = "one two three four five six".split() * 10
    texts = (
        [" ".join(cycle)] * 300
        + [generate_random_text(rng, 30, "abC") for _ in range(30)]
        + EDGE_CASE_TEXTS * 2
    )
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (1, texts[1]),
        (2001, generate_random_text(rng, 20_000, "ab")),
    ]
    rows.append((1000, " ".join(rng.sample(cycle, len(cycle)))))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "word", "held_out", "score"
    )
    config = TrainingConfig(word_symbols=20, family_symbols=4, local_words=30)
    scored_rows = score_documents(docs_df, col("doc_id") % 10 == 0, config).collect()

    tokens_by_id = {doc_id: [*folded_words(text), ""] for doc_id, text in rows}
    counts = Counter(
        token for n, _ in rows if n is None or n % 10 for token in tokens_by_id[n]
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        tokens = tokens_by_id[row.doc_id]
        assert row[2:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        unigram_probs = [(counts[token] + 1) / smoothed_total for token in tokens]
        assert row.base_score == pytest.approx(np.log10(unigram_probs).sum())
    ordered, shuffled = (
        next(row for row in scored_rows if row.doc_id == n) for n in (0, 1000)
    )
    assert ordered.score > ordered.base_score / 2 and ordered.score > shuffled.score / 2


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, []), lit(False)).count() == 0
    (row,) = score_documents(documents(spark, [(1, "two words")]), lit(True)).collect()
    assert row[2:6] == (3, 0, 0, 0.0) and -math.inf < row.score < 0


def test_handles_empty_training_phases_with_single_document(spark):
    (row,) = score_documents(documents(spark, [(1, None)]), lit(False)).collect()
    assert row[2:5] == (1, 1, 1) and row.base_score == pytest.approx(math.log10(2 / 3))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_folder):
    held_out_df = language_model_scores(spark, corpus_folder).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.15
    )

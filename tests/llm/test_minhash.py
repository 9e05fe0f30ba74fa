import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsmill.llm import minhash, sql
from newsmill.llm.queries import near_duplicate_documents
from newsmill.llm.shingles import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    folded_words,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset


def brute_force_clusters(texts, shingle_size, threshold):
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(folded_words, texts)
    ]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return {(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)}


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("width, threshold", [(3, "0.85"), (5, "0.8")])
def test_dense_and_transitive_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(minhash, "_BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(minhash, "_TILE_SIGNATURES", 8)
    rng = random.Random(width)
    base_text = generate_random_text(rng, 120)
    edit_chain = [generate_random_text(rng, 100)]
    long_text = generate_random_text(rng, 30_000)
    variants = [
        apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(90)
    ]
    near_duplicates = [apply_random_edits(rng, text, 2) for text in variants[:40]]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    short_texts = [
        "a b",
        "A  b",
        "b a",
        "a b a",
        "a a a a a a a",
        "a a a a a",
        "É",
        "é",
    ]
    texts = [
        *variants,
        *near_duplicates,
        *edit_chain,
        *EDGE_CASE_TEXTS * 2,
        *short_texts,
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    result_df = minhash.find_near_duplicates(
        documents(spark, list(enumerate(texts))),
        SimilarityConfig(width, float(threshold)),
    )
    assert set(to_multiset(result_df)) == brute_force_clusters(
        texts, width, Fraction(threshold)
    )


def test_signature_match_rate_estimates_jaccard_similarity():
    config = SimilarityConfig(shingle_words=1)
    rng = random.Random(0)
    match_rates = []
    for _ in range(100):
        words = [str(rng.random()) for _ in range(100)]
        shingle_sets = config.shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])])
        )
        left, right = config.matrix(
            [config.signature(shingles) for shingles in shingle_sets]
        )
        assert config.signatures_agree(left, right)
        match_rates.append(np.mean(left == right))
    assert (
        np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
        and np.std(match_rates) < 0.035
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_random_text(random.Random(3), 50)
    rows = [(1, text), (1, text), (2, text.upper()), (None, text), (3, None), (4, None)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "content", "component_id"
    )
    deduplicated_df = minhash.deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "kept") == {
        (n, "decoy"): 1 for n in (1, None, 3, 4)
    }


def test_empty_input_returns_no_clusters(spark):
    assert minhash.find_near_duplicates(documents(spark, [])).count() == 0


def test_corpus_clusters_match_reference_sql(spark, corpus_folder):
    result_df = near_duplicate_documents(spark, corpus_folder)
    assert_matches_sql(result_df, sql.NEAR_DUPLICATE_DOCUMENTS, corpus_folder)

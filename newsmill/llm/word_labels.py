"""Infer word-level labels from document-level labels."""

from __future__ import annotations

import numpy as np

from newsmill.llm.arrays import segment_ids
from newsmill.llm.crf import ABSENT_FEATURE, NUM_FEATURES, TokenBatch

# Log-likelihood ratio threshold that fewer than one feature is expected to reach by chance.
_MIN_EVIDENCE = np.log(NUM_FEATURES)


def infer_word_labels(tokens: TokenBatch, doc_labels: np.ndarray) -> np.ndarray:
    """Return a mask of the words that occur in a positive document and have a predictive feature.

    A feature is predictive if its positive rate is significantly above the base rate over all
    words, and closer to 1 than to that base rate. Features are selected greedily by log-likelihood
    ratio. Each is re-scored on the words not covered by a stronger feature, so that one toxic word
    does not cause every word with the same prefix to be flagged. A word counts once per document.
    """
    words = tokens.words
    vocab_size = len(tokens.features)
    doc_indices = segment_ids(words.bounds)
    pairs = np.unique(doc_indices * vocab_size + words.indices, return_counts=True)[0]
    doc_freq = np.bincount(pairs % max(vocab_size, 1), minlength=vocab_size)
    positive_freq = np.bincount(
        pairs % max(vocab_size, 1), doc_labels[pairs // max(vocab_size, 1)], vocab_size
    )
    if not 0 < positive_freq.sum() < doc_freq.sum():
        return np.zeros(len(doc_indices), bool)
    base_rate = positive_freq.sum() / doc_freq.sum()

    def log_likelihood_ratio(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        rate = np.clip(positives / np.maximum(total, 1), 1e-12, 1 - 1e-12)
        llr = positives * np.log(rate / base_rate) + (total - positives) * np.log(
            (1 - rate) / (1 - base_rate)
        )
        return np.where(rate > (1 + base_rate) / 2, llr, 0)

    def sum_by_feature(counts: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(column, counts, NUM_FEATURES) for column in tokens.features.T
        )

    scores = log_likelihood_ratio(
        sum_by_feature(positive_freq), sum_by_feature(doc_freq)
    )
    scores[ABSENT_FEATURE] = 0
    word_ids, feature_cols = np.nonzero((scores >= _MIN_EVIDENCE)[tokens.features])
    candidate_features = tokens.features[word_ids, feature_cols]
    is_flagged = np.zeros(vocab_size, bool)
    for feature in sorted(
        np.unique(candidate_features), key=lambda feature: -scores[feature]
    ):
        uncovered = word_ids[(candidate_features == feature) & ~is_flagged[word_ids]]
        if (
            log_likelihood_ratio(
                positive_freq[uncovered].sum(), doc_freq[uncovered].sum()
            )
            >= _MIN_EVIDENCE
        ):
            is_flagged[uncovered] = True
    return is_flagged[words.indices] & doc_labels[doc_indices]

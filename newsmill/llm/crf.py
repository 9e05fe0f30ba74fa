"""A linear-chain conditional random field (CRF) for binary token labelling.

The score of a label sequence is the sum of the feature weights of its positive tokens, plus a
coupling weight for each pair of adjacent positive tokens. With two labels, this is as expressive
as a full transition matrix.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsmill.llm.arrays import WordBatch, lengths_to_offsets, hash_strings, splitmix64

NUM_FEATURES = 1 << 20
ABSENT_FEATURE = 0
"""Placeholder feature for words too short to have a given affix. Its weight is fixed at 0."""

_PREFIX_BYTES = range(3, 10)
_SUFFIX_BYTES = range(4, 6)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_MAX_LOG_ODDS = 30
_RUN_WORDS, _MIN_STEPS = 20_000, 300

# Probability of dropping a word's unique features during training, to generalise to unseen words.
_WORD_DROPOUT_RATE = 0.2


@dataclass(frozen=True)
class TokenBatch:
    """A batch of tokenised texts, with a row of hashed features for each distinct word."""

    words: WordBatch
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        """Extract word, prefix and suffix features, ignoring case and surrounding punctuation."""
        words = WordBatch.of(texts)
        normalised = pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)
        lengths = pc.binary_length(normalised).to_numpy()
        word_bytes = np.append(
            np.frombuffer(normalised.buffers()[2] or b"", np.uint8), np.uint8(0)
        )
        offsets = lengths_to_offsets(lengths)
        hashes = [hash_strings(normalised)]
        prefix_spec = (offsets[:-1], 1, _PREFIX_BYTES)
        suffix_spec = (offsets[1:] - 1, -1, _SUFFIX_BYTES)
        for starts, step, sizes in (prefix_spec, suffix_spec):
            affix_hashes = np.full(len(normalised), sizes.start << 8, np.uint64)
            for size in range(1, sizes.stop):
                affix_hashes = splitmix64(
                    affix_hashes
                    ^ word_bytes.take(starts + step * (size - 1), mode="clip")
                )
                if size in sizes:
                    hashes.append(
                        np.where(lengths >= size, affix_hashes, ABSENT_FEATURE)
                    )
        return cls(
            words,
            np.column_stack([(h % NUM_FEATURES).astype(np.int32) for h in hashes]),
        )

    def follows(self) -> np.ndarray:
        """Return a mask of the tokens that have a preceding token in the same text."""
        has_previous = np.ones(len(self.words.indices) + 1, bool)
        has_previous[self.words.bounds] = False
        return has_previous[:-1]

    def runs(self) -> list[slice]:
        """Split the tokens at text boundaries into mini-batch slices sized for the CPU cache."""
        offsets = self.words.bounds
        target_offsets = np.append(np.arange(0, offsets[-1], _RUN_WORDS), offsets[-1])
        return [
            slice(*span)
            for span in pairwise(
                np.unique(offsets[offsets.searchsorted(target_offsets)])
            )
        ]


@dataclass
class LinearChainCRF:
    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(NUM_FEATURES, np.float32)
    )
    bias: float = 0.0
    coupling: float = 0.0

    @classmethod
    def fit(
        cls,
        tokens: TokenBatch,
        labels: np.ndarray,
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> LinearChainCRF:
        """Maximise the likelihood of ``labels`` using AdaGrad on mini-batches of whole texts."""
        if not labels.any():
            return cls(bias=-_MAX_LOG_ODDS)
        model = cls(bias=float(np.log(labels.mean())))
        has_previous = tokens.follows()
        batches = tokens.runs()
        vocab_features = tokens.features[
            np.unique(tokens.features[:, 0], return_index=True)[1]
        ]
        is_singleton = np.bincount(vocab_features.ravel(), minlength=NUM_FEATURES) == 1
        grad_sq_sum = np.ones(NUM_FEATURES)
        global_grad_sq_sum = np.ones(2)
        rng = np.random.default_rng(0)
        for batch in batches * max(epochs, _MIN_STEPS // len(batches)):
            word_ids, word_inverse = np.unique(
                tokens.words.indices[batch], return_inverse=True
            )
            features = tokens.features[word_ids]
            batch_labels = labels[batch]
            dropout_mask = rng.random((len(word_ids), 1)) < _WORD_DROPOUT_RATE
            features = np.where(
                dropout_mask & is_singleton[features], ABSENT_FEATURE, features
            )
            couplings = model.coupling * has_previous[batch]
            token_probs, pair_probs = marginals(
                model._log_odds(features)[word_inverse], couplings
            )
            errors = np.bincount(word_inverse, batch_labels - token_probs)
            # Most words are easy negatives, so skipping their weight updates saves most of the work.
            needs_update = np.abs(errors) > 1e-3
            feature_ids, feature_inverse = np.unique(
                features[needs_update], return_inverse=True
            )
            grads = np.bincount(
                feature_inverse.ravel(),
                np.repeat(errors[needs_update], features.shape[1]),
            )
            grad_sq_sum[feature_ids] += grads**2
            model.weights[feature_ids] += (
                learning_rate * grads / np.sqrt(grad_sq_sum[feature_ids])
            )
            model.weights[ABSENT_FEATURE] = 0
            pair_errors = (batch_labels[1:] & batch_labels[:-1]) - pair_probs
            global_grads = np.array(
                [errors.sum(), pair_errors @ has_previous[batch][1:]]
            )
            global_grad_sq_sum += global_grads**2
            updates = learning_rate * global_grads / np.sqrt(global_grad_sq_sum)
            model.bias, model.coupling = (
                model.bias + updates[0],
                model.coupling + updates[1],
            )
        return model

    def probabilities(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's marginal probability of a positive label, given its whole text."""
        log_odds = self._log_odds(tokens.features)
        has_previous = tokens.follows()
        indices = tokens.words.indices
        probs = np.empty(len(has_previous))
        for batch in tokens.runs():
            probs[batch], _ = marginals(
                log_odds[indices[batch]], self.coupling * has_previous[batch]
            )
        return probs

    def _log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=1, dtype=np.float64) + self.bias


def marginals(
    log_odds: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute token and pairwise marginals with the forward-backward algorithm.

    Returns the probability that each token is positive, and that both it and the next token are.
    ``couplings[n]`` is the weight between tokens ``n - 1`` and ``n``; a zero separates two texts.
    """
    odds = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.exp(couplings)
    ones = np.broadcast_to(1.0, odds.shape)
    forward = _forward_messages(odds * transitions, odds, ones)
    backward = _forward_messages(
        (odds * np.roll(transitions, -1))[::-1], odds[::-1], ones
    )[::-1]
    token_odds = forward * backward / odds
    pair_scores = forward[:-1] * transitions[1:] * backward[1:]
    return token_odds / (1 + token_odds), pair_scores / (
        1 + forward[:-1] + backward[1:] + pair_scores
    )


def _forward_messages(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[n] = (a[n] * x[n - 1] + b[n]) / (c[n] * x[n - 1] + 1)`` from initial state 0.

    This is the forward recursion expressed as odds. Two steps compose into one of the same form,
    so a prefix scan can halve the sequence recursively and avoid a per-token loop on long texts.
    """
    x = b.copy()
    if len(x) > 1:
        (a1, b1, c1), (a2, b2, c2) = (
            (v[:-1:2] for v in (a, b, c)),
            (v[1::2] for v in (a, b, c)),
        )
        scale = 1 / (c2 * b1 + 1)
        x[1::2] = _forward_messages(
            *(v * scale for v in (a2 * a1 + b2 * c1, a2 * b1 + b2, c2 * a1 + c1))
        )
        x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x

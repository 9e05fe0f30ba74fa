"""Word shingling, MinHash signatures and exact Jaccard comparison within small groups."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from newsmill.llm.arrays import WordBatch, hash_strings, splitmix64

# Block sizes for hashing and comparing shingles, chosen to fit in the CPU cache.
_HASHED_AT_ONCE, _COMPARED_AT_ONCE = 256, 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and false-negative tolerance for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    """Minimum Jaccard similarity of the shingle sets."""
    hashes: int = 256
    miss_rate: float = 1e-6
    """Maximum false-negative rate at the threshold, per stage (LSH banding, signature check)."""
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if (1 - self.threshold) ** self.hashes > self.miss_rate:
            raise ValueError("too few hashes for this threshold and miss rate")

    @cached_property
    def band_rows(self) -> int:
        """Largest LSH band size that satisfies ``miss_rate``, which minimizes false positives."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if (1 - self.threshold**rows) ** (self.hashes // rows) <= self.miss_rate
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum MinHash matches for a pair at the threshold, at confidence ``1 - miss_rate``."""
        n, p = self.hashes, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        words = WordBatch.of(texts, fold_case=True)
        hashes = hash_strings(words.distinct)[words.indices]
        lengths = np.diff(words.bounds)
        shingles = hashes.copy()
        short_text_hashes = np.zeros(len(lengths), np.uint64)
        for width in range(1, self.shingle_words):
            short_text_hashes[lengths == width] = shingles[
                words.bounds[:-1][lengths == width]
            ]
            shingles[:-width] = splitmix64(shingles[:-width]) + hashes[width:]
        for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield short_text_hashes[text_index : text_index + (end > start)]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute a MinHash signature with one byte per hash function ``a * x + b`` modulo 2^32.

        With odd ``a``, the high bits of these hashes form the universal multiply-shift family.
        """
        multipliers, addends = self._coefficients
        keys = (shingles[:, None] >> 32).astype(np.uint32)
        min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _HASHED_AT_ONCE):
            hashed = keys[start : start + _HASHED_AT_ONCE] * multipliers
            hashed += addends
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        return (min_hashes * multipliers >> 24).astype(np.uint8).tobytes()

    def matrix(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, self.hashes)

    def signatures_agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare two signature matrices row-wise and flag candidate near-duplicates."""
        return (left == right).sum(axis=-1, dtype=np.uint16) >= self.least_agreement

    def similar_pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of texts whose exact Jaccard similarity meets the threshold.

        The threshold check uses integer arithmetic.
        """
        sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        text_indices = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles)
        _, doc_freq = np.unique(shingles[order], return_counts=True)
        # Only shingles that occur in multiple texts get a column in the incidence matrix.
        text_indices = text_indices[order][np.repeat(doc_freq > 1, doc_freq)]
        columns = np.repeat(
            np.arange(np.count_nonzero(doc_freq > 1)), doc_freq[doc_freq > 1]
        )
        intersection = np.zeros((len(sets), len(sets)), np.int64)
        block_ids, columns = np.divmod(columns, _COMPARED_AT_ONCE)
        split_indices = np.flatnonzero(np.diff(block_ids)) + 1
        for rows, cols in zip(
            np.split(text_indices, split_indices), np.split(columns, split_indices)
        ):
            incidence = np.zeros((len(sets), cols.max(initial=0) + 1), np.float32)
            incidence[rows, cols] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        threshold = Fraction(self.threshold).limit_denominator()
        union = sizes[:, None] + sizes - intersection
        is_similar = (
            intersection * threshold.denominator >= union * threshold.numerator
        ) & (intersection > 0)
        return np.nonzero(np.triu(is_similar, 1))

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        coeffs = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, self.hashes), np.uint32
        )
        return coeffs[0] | 1, coeffs[1]

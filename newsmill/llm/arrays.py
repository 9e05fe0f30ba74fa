"""Numpy building blocks for the work that a task does on one batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts. Costly work is done once per ``distinct`` word."""

    distinct: pa.Array
    indices: np.ndarray
    """For each word of each text in turn, its place in ``distinct``."""
    bounds: np.ndarray
    """Text ``n`` has the words from ``bounds[n]`` up to ``bounds[n + 1]``."""

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> WordBatch:
        """Cut at ASCII white space. Null has no words, and ``fold_case`` lowers A to Z."""
        texts = texts.fill_null("")
        pieces = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        words = pieces.flatten()
        bounds = pieces.offsets.to_numpy().astype(np.int64)
        is_empty = pc.binary_length(words).to_numpy() == 0
        if is_empty.any():
            words = words.filter(~is_empty)
            bounds -= np.searchsorted(np.flatnonzero(is_empty), bounds)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each run of values to one number. An empty run gives 0."""
    filled = np.diff(bounds) > 0
    reduced = operation.reduceat(values, bounds[:-1][filled])
    results = np.zeros(len(filled), reduced.dtype)
    results[filled] = reduced
    return results


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit numbers in which each bit affects all."""
    numbers = (numbers ^ (numbers >> 30)) * 0xBF58476D1CE4E5B9
    numbers = (numbers ^ (numbers >> 27)) * 0x94D049BB133111EB
    return numbers ^ (numbers >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class UnionFind:
    """Reduces any number of links between a task's nodes to fewer links than nodes."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids = ids
        self._roots = np.arange(len(ids))

    def link(self, one: np.ndarray, other: np.ndarray) -> None:
        """Join nodes pairwise, by their places in ``ids``."""
        while (apart := self._roots[one] != self._roots[other]).any():
            one = self._roots[one[apart]]
            other = self._roots[other[apart]]
            np.minimum.at(self._roots, np.maximum(one, other), np.minimum(one, other))
            while not np.array_equal(higher := self._roots[self._roots], self._roots):
                self._roots = higher

    def root_ids(self) -> np.ndarray:
        """For each node, the id of the first node of its tree."""
        return self._ids[self._roots]

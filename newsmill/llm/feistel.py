"""A keyed pseudorandom permutation of any integer range, without a lookup table or a sort."""

from __future__ import annotations

import hashlib

import numpy as np

from newsmill.llm.arrays import splitmix64


def permute(indices: np.ndarray, domain_size: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(domain_size)`` determined by ``key``.

    A Feistel network permutes the smallest enclosing range with an even bit width. Out-of-range
    results are permuted again until they fall below ``domain_size`` (cycle walking), which takes
    fewer than four passes on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < domain_size:
        raise ValueError(f"numbers must lie in range({domain_size})")
    half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    results = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = results[pending] >> half_bits
        right = results[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (splitmix64(right ^ subkey) & mask)
        results[pending] = (left << half_bits) | right
        pending = pending[results[pending] >= domain_size]
    return results.astype(np.int64)

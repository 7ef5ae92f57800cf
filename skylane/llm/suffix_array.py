"""Suffix arrays by the difference cover modulo 3."""

from __future__ import annotations

import numpy as np


def _joined(high: np.ndarray, low: np.ndarray, size: int) -> np.ndarray:
    """Numbers in the order of the pairs; low is below size."""
    if int(high.max(initial=0)) >= (1 << 62) // size:
        high = np.unique(high, return_inverse=True)[1]
    return high * size + low


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of a sequence of positive numbers, in sorted order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    at = np.concatenate((text.astype(np.int64), np.zeros(3, np.int64)))
    size = int(at.max()) + 1
    # Sampled suffixes are those that start one or two behind a multiple of 3. Their triples get
    # names in sorted order; the order of the names' suffixes is the order of the sampled ones.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate((one, two))
    triples = _joined(_joined(at[sampled], at[sampled + 1], size), at[sampled + 2], size)
    names = np.unique(triples, return_inverse=True)[1] + 1
    if names.max() < len(names):
        order = suffix_array(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    # The rest are sorted by one number and the rank behind it, and merged with either kind of
    # sampled suffix by as many numbers as lead both to a rank.
    rest = np.arange(0, n, 3)
    by_one = lambda i: _joined(at[i], rank[i + 1], n + 3)
    rest = rest[np.argsort(by_one(rest))]
    one, two = (x[np.argsort(rank[x])] for x in (one, two))

    def merge(a: np.ndarray, b: np.ndarray, numbers: int) -> tuple[np.ndarray, np.ndarray]:
        """How many of b are before each of a, and of a before each of b."""
        both = np.concatenate((a, b))
        key = by_one(both) if numbers == 1 else _joined(_joined(at[both], at[both + 1], size), rank[both + 2], n + 3)
        return np.searchsorted(key[len(a):], key[:len(a)]), np.searchsorted(key[:len(a)], key[len(a):])

    ones_before, rest_before_one = merge(rest, one, 1)
    twos_before, rest_before_two = merge(rest, two, 2)
    out = np.empty(n + 1, np.int64)
    out[np.arange(len(rest)) + ones_before + twos_before] = rest
    out[rank[one] - 1 + rest_before_one] = one
    out[rank[two] - 1 + rest_before_two] = two
    # The sample has the empty suffix too when n is one more than a multiple of 3.
    out = out[:n + (n % 3 == 1)]
    return out[out < n]

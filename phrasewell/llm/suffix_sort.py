"""Sparse suffix array construction using merge sort with hash-based suffix comparison.

Polynomial prefix hashes allow constant-time substring equality checks, so a binary search finds
the longest common prefix (LCP) of two suffixes, and hence their order, in logarithmic time. The
result is verified against the raw bytes; if a hash collision corrupted the order, the sort is
retried with a different base. Every step is vectorised across all suffixes.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from phrasewell.llm.batches import find_run_starts

_PRIME = 2**31 - 1


@dataclass(frozen=True)
class SuffixArray:
    """The ``rank`` of each suffix and the LCP array ``common``, indexed by rank.

    ``common`` is the LCP length in bytes with the previous suffix, or -1 for the first in a group.
    """

    rank: np.ndarray
    common: np.ndarray

    def classes(self, length: int, suffixes: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for suffixes, by group and first ``length`` bytes."""
        return np.cumsum(self.common < length)[self.rank[suffixes]]


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    modulus: int = _PRIME,
) -> SuffixArray:
    """Sort the suffixes ``text[start : start + length]`` within each run of equal ``groups``."""
    group_starts = find_run_starts(groups)
    group_pos = np.arange(len(groups)) - np.repeat(
        group_starts, np.diff(group_starts, append=len(groups))
    )
    non_first_idx = np.flatnonzero(group_pos)
    padded = np.concatenate([text, np.zeros(lengths.max() + 1, np.uint8)])
    for attempt in count():
        suffixes = _HashedSuffixes(padded, starts, lengths, attempt, modulus)
        order = _merge_sort(suffixes, group_pos)
        previous = order[non_first_idx - 1]
        current = order[non_first_idx]
        lcp = suffixes.extension_by_bytes(previous, current)
        if suffixes.in_order(previous, current, lcp).all():
            lcp_array = np.full(len(order), -1)
            lcp_array[non_first_idx] = lcp
            return SuffixArray(np.argsort(order), lcp_array)


class _HashedSuffixes:
    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        seed: int,
        modulus: int,
    ):
        self._text = text
        self._starts = starts
        self._lengths = lengths
        self._modulus = modulus
        self._powers = _powers(seed, modulus, len(text).bit_length())
        self._prefixes = np.zeros(len(text) + 1, np.int64)
        np.multiply(text, self._powers[: len(text)], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def extension_by_hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length using hashes. A collision can give a wrong result."""
        left, right = self._starts[a], self._starts[b]
        lcp = np.minimum(self._lengths[a], self._lengths[b])
        mismatch_idx = np.flatnonzero(~self._equal(left, right, lcp))
        left = left[mismatch_idx]
        right = right[mismatch_idx]
        high = lcp[mismatch_idx]
        low = np.zeros_like(high)
        while (high - low > 1).any():
            middle = (low + high) >> 1
            equal = self._equal(left, right, middle)
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle)
        lcp[mismatch_idx] = low
        return lcp

    def extension_by_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's exact LCP length by comparing bytes."""
        windows = sliding_window_view(self._text, self._lengths.max() + 1)
        stop_mask = windows[self._starts[a]] != windows[self._starts[b]]
        stop_mask[np.arange(len(a)), np.minimum(self._lengths[a], self._lengths[b])] = (
            True
        )
        return stop_mask.argmax(axis=1)

    def in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether suffix ``a`` <= suffix ``b`` for each pair, given its LCP length."""
        next_a, next_b = (self._text[self._starts[side] + lcp] for side in (a, b))
        a_exhausted = lcp == self._lengths[a]
        b_has_more = lcp < self._lengths[b]
        return a_exhausted | (b_has_more & (next_a < next_b))

    def _equal(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        left_hash, right_hash = (
            (self._prefixes[start + length] - self._prefixes[start]) % self._modulus
            for start in (left, right)
        )
        return (
            left_hash * self._powers[right] - right_hash * self._powers[left]
        ) % self._modulus == 0


def _merge_sort(suffixes: _HashedSuffixes, group_pos: np.ndarray) -> np.ndarray:
    """Merge sort bottom-up, binary searching the left run for each right-run insertion point."""
    order, width = np.arange(len(group_pos)), 1
    while width <= group_pos.max():
        in_right_run = (group_pos & width) > 0
        right_idx = np.flatnonzero(in_right_run)
        low = right_idx - (group_pos[right_idx] & (2 * width - 1))
        high = low + width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            a, b = order[middle], order[right_idx[active]]
            sorts_after = suffixes.in_order(a, b, suffixes.extension_by_hashes(a, b))
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        # The running maximum keeps slots distinct even if a hash collision corrupted a search.
        right_slots = np.zeros(len(order), bool)
        right_slots[
            np.maximum.accumulate(low) + (group_pos[right_idx] & (width - 1))
        ] = True
        merged = np.empty_like(order)
        merged[right_slots], merged[~right_slots] = (
            order[in_right_run],
            order[~in_right_run],
        )
        order, width = merged, 2 * width
    return order


@lru_cache(maxsize=1)
def _powers(seed: int, modulus: int, n_doublings: int) -> np.ndarray:
    base = int(np.random.default_rng(seed).integers(2, modulus))
    powers = np.ones(1, np.int64)
    for _ in range(n_doublings):
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), modulus) % modulus]
        )
    return powers

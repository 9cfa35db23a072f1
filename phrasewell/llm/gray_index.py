"""A hierarchical index for Hamming distance search over fingerprints in Gray code order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Adjacent fingerprints in Gray order share many bits. Bits common to all children
of a node are factored out into that node, so each bit is compared once per root-to-leaf path, and
a subtree is pruned as soon as the accumulated distance exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_VISITS_PER_BATCH = 2**14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index of unsigned ``fingerprints``, deduplicated and sorted in Gray order."""

    def __init__(self, fingerprints: np.ndarray):
        distinct = np.unique(fingerprints)
        self.fingerprints = patterns = distinct[np.argsort(gray_rank(distinct))]
        masks = np.full(len(patterns), 2**64 - 1, np.uint64)
        self._levels = []
        while len(patterns) > 1:
            starts = np.arange(0, len(patterns), _FANOUT)
            set_in_any = np.bitwise_or.reduceat(patterns, starts)
            set_in_all = np.bitwise_and.reduceat(patterns, starts)
            shared_masks = np.bitwise_and.reduceat(masks, starts) & ~(
                set_in_any ^ set_in_all
            )
            self._levels.append(
                (masks & ~np.repeat(shared_masks, _FANOUT)[: len(masks)], patterns)
            )
            masks, patterns = shared_masks, patterns[starts]
        self._levels.append((masks, patterns))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(later, earlier)`` indices for all pairs within ``max_distance``."""
        size = len(self.fingerprints)
        root_state = (
            np.arange(size),
            np.zeros(size, np.int64),
            np.zeros(size, np.uint8),
        )
        stack = [(len(self._levels) - 1, *root_state)]
        while stack:
            level, probes, nodes, distances = stack.pop()
            masks, patterns = self._levels[level]
            diff_bits = (self.fingerprints[probes] ^ patterns[nodes]) & masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            matches = np.flatnonzero((distances <= max_distance) & (probes > 0))
            if level == 0:
                yield probes[matches], nodes[matches]
                continue
            for start in range(0, len(matches), _VISITS_PER_BATCH):
                batch = matches[start : start + _VISITS_PER_BATCH]
                children = nodes[batch, None] * _FANOUT + np.arange(_FANOUT)
                is_earlier = children * _FANOUT ** (level - 1) < probes[batch, None]
                batch = np.repeat(batch, is_earlier.sum(axis=1))
                stack.append(
                    (level - 1, probes[batch], children[is_earlier], distances[batch])
                )

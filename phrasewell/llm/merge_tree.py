"""Byte-pair merging with a segment tree over the byte positions of a piece.

Each leaf holds the rank of the token pair that starts at its position, with the position in the
low bits, and each internal node holds the minimum of its children. The root therefore identifies
the leftmost pair with the lowest rank. Merging it updates three leaves, its own and those of its
live neighbours. Each update propagates up the tree once, so a piece of n bytes takes O(n log n).

Most pieces are short words, so trees of the same size are batched and processed in lockstep.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from phrasewell.llm.batches import sizes_to_offsets

ID_TYPE = np.dtype("<i4")

_NO_RANK = 2**31 - 1
_REMOVED = -1
_MIN_LOCKSTEP_SIZE = 48
_LEAVES_PER_BATCH = 2**16


class BPEMerger:
    """Encodes pieces using a vocabulary's merge ``ranks``, which are also its token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must have a token for every byte")
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        sorted_pair_ranks = [*sorted(self._pair_ranks.items()), (2**63 - 1, _NO_RANK)]
        self._sorted_pairs, self._sorted_ranks = np.array(sorted_pair_ranks).T.copy()

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each piece's ids, packed as `ID_TYPE`. In-vocabulary pieces map to a single id."""
        encoded, indices_by_size = [b""] * len(pieces), {}
        for index, piece in enumerate(pieces):
            if piece in self._ranks:
                encoded[index] = self._ranks[piece].to_bytes(ID_TYPE.itemsize, "little")
            elif piece:
                indices_by_size.setdefault(
                    1 << (len(piece) + 1).bit_length(), []
                ).append(index)
        for size, indices in indices_by_size.items():
            batch_size = max(_LEAVES_PER_BATCH // size, 1)
            for start in range(0, len(indices), batch_size):
                batch = [pieces[index] for index in indices[start : start + batch_size]]
                if len(batch) >= _MIN_LOCKSTEP_SIZE:
                    merged = self._merge_in_step(batch, size)
                else:
                    merged = [self._merge_one(piece, size) for piece in batch]
                for index, ids in zip(indices[start : start + batch_size], merged):
                    encoded[index] = ids
        return encoded

    def _merge_one(self, piece: bytes, size: int) -> bytes:
        ids, tree = (values[0].tolist() for values in self._planted([piece], size))
        prev_pos = list(range(-1, size - 1))
        next_pos = list(range(1, size + 1))
        while tree[1] >> 32 != _NO_RANK:
            left = tree[1] & size - 1
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> 32, _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (prev_pos[left], left, right):
                node = size + position
                pair = ids[position] << 32 | ids[next_pos[position]]
                tree[node] = self._pair_ranks.get(pair, _NO_RANK) << 32 | position
                while node > 1 and tree[node >> 1] != (
                    minimum := min(tree[node], tree[node ^ 1])
                ):
                    node >>= 1
                    tree[node] = minimum
        return np.array(
            [token for token in ids if token != _REMOVED], ID_TYPE
        ).tobytes()

    def _merge_in_step(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Vectorised `_merge_one`, with all trees and positions concatenated into flat arrays."""
        ids, tree = (values.ravel() for values in self._planted(pieces, size))
        prev_pos = np.arange(len(ids)) - 1
        next_pos = np.arange(len(ids)) + 1
        starts = np.arange(len(pieces)) * size
        while len(starts := starts[tree[2 * starts + 1] >> 32 != _NO_RANK]):
            best = tree[2 * starts + 1]
            left = starts + (best & size - 1)
            right = next_pos[left]
            ids[left], ids[right] = best >> 32, _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            live = np.concatenate([prev_pos[left], left])
            ranks = np.full(3 * len(left), _NO_RANK)
            ranks[: len(live)] = self._rank_of(ids[live], ids[next_pos[live]])
            positions = np.append(live, right) & size - 1
            tree_offsets = np.tile(2 * starts, 3)
            nodes = size + positions
            tree[tree_offsets + nodes] = ranks << 32 | positions
            for _ in range(size.bit_length() - 1):
                changed, nodes = tree_offsets + nodes, nodes >> 1
                tree[tree_offsets + nodes] = np.minimum(
                    tree[changed], tree[changed ^ 1]
                )
        live_mask = ids != _REMOVED
        packed = ids[live_mask].astype(ID_TYPE).tobytes()
        byte_offsets = (
            sizes_to_offsets(live_mask.reshape(-1, size).sum(axis=1)) * ID_TYPE.itemsize
        ).tolist()
        return [packed[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]

    def _planted(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Build each piece's byte ids, padded at both ends, and its segment tree in heap order."""
        positions = np.arange(size)
        lengths = np.array([len(piece) for piece in pieces])
        byte_mask = (positions > 0) & (positions <= lengths[:, None])
        ids = np.full(byte_mask.shape, _REMOVED)
        ids[byte_mask] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full(byte_mask.shape, _NO_RANK)
        ranks[byte_mask] = self._rank_of(ids[byte_mask], ids[np.roll(byte_mask, 1)])
        tree = np.hstack([ranks, ranks << 32 | positions])
        while size := size // 2:
            children = tree[:, 2 * size : 4 * size]
            tree[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        return ids, tree

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._sorted_pairs.searchsorted(pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs, self._sorted_ranks[indices], _NO_RANK
        )

"""A compact hash table mapping short words to integers, with vectorised batch lookups."""

import numpy as np
import pyarrow as pa

from phrasewell.llm.batches import flatten_bytes

KEY_BYTES = 15

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class WordTable:
    """Open-addressing hash table for up to ``capacity`` words of at most `KEY_BYTES` bytes.

    Each slot holds an entry index, or 0 if empty. Entries are stored contiguously in insertion
    order with the word's full bytes and length, so lookups are exact despite hash collisions.
    """

    def __init__(self, capacity: int):
        self.room = capacity
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._slots = np.zeros(1 << self._bits, np.int32)
        self._keys = np.zeros((capacity + 1, 2), np.uint64)
        self._values = np.full(capacity + 1, -1, np.int32)

    def add(self, words: pa.Array, values: np.ndarray) -> None:
        """Insert distinct new words with 31-bit values, skipping any too long or over capacity."""
        head, tail, pending, slots = self._locate(words)
        pending = pending[: self.room]
        slots = slots[: self.room]
        entries = len(self._keys) - self.room + np.arange(len(pending))
        self.room -= len(pending)
        self._keys[entries] = np.column_stack([head[pending], tail[pending]])
        self._values[entries] = values[pending]
        while len(entries):
            is_empty = self._slots[slots] == 0
            self._slots[slots[is_empty]] = entries[is_empty]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = self._next(slots[collided])

    def get(self, words: pa.Array) -> np.ndarray:
        """Return each word's value, or -1 if it is not in the table."""
        matched_entries = np.zeros(len(words), np.int64)
        head, tail, pending, slots = self._locate(words)
        while len(pending):
            entries = self._slots.take(slots)
            stored_head, stored_tail = self._keys.take(entries, axis=0).T
            is_match = (stored_head == head[pending]) & (stored_tail == tail[pending])
            matched_entries[pending] = entries * is_match
            probing = np.flatnonzero(~is_match & (entries > 0))
            pending = pending[probing]
            slots = self._next(slots[probing])
        return self._values.take(matched_entries).astype(np.int64)

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return both key halves, plus the indices and initial slots of words that fit in a key."""
        data, offsets = flatten_bytes(words)
        starts, sizes = offsets[:-1], np.diff(offsets)
        uint64_windows = np.ndarray(
            len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=(1,)
        )
        head = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        tail = uint64_windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        tail = tail << np.uint64(8) | sizes.astype(np.uint8)
        eligible_idx = np.flatnonzero(sizes <= KEY_BYTES)
        hashes = (head * _HASH_MULTIPLIERS[0] + tail * _HASH_MULTIPLIERS[1])[
            eligible_idx
        ]
        return (
            head,
            tail,
            eligible_idx,
            (hashes >> np.uint64(64 - self._bits)).view(np.int64),
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)

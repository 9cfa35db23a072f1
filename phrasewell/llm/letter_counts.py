"""Find word pairs at edit distance 1 within a block, using Gram matrices of letter counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phrasewell.llm.batches import (
    expand_ranges,
    flatten_bytes,
    sizes_to_offsets,
    find_run_starts,
)

# Letters can collide in a column, but that only reduces distances, so no pairs are missed.
_N_COLUMNS = 47
_ROWS_PER_BATCH = 128
_LETTERS_PER_BATCH = 2**20
# Up to this word length, every product is exactly representable in float32.
_MAX_FLOAT32_WORD_LENGTH = 2000

Pairs = tuple[np.ndarray, ...]


def find_neighbour_pairs(
    words: pa.Array, blocks: np.ndarray, is_long: np.ndarray
) -> Iterator[Pairs]:
    """Yield batches of indices ``a < b`` of words one edit apart, with the first mismatch position.

    Each block's words must be contiguous, with the long words before those one letter shorter.
    Two short words are never paired.
    """
    text = flatten_bytes(words)[0].tobytes().decode()
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    starts = sizes_to_offsets(lengths)
    for a, b in _find_candidate_pairs(
        _count_letters(letters, lengths), blocks, is_long
    ):
        split_points = find_run_starts(np.cumsum(lengths[b]) // _LETTERS_PER_BATCH)[1:]
        for batch_a, batch_b in zip(
            np.split(a, split_points), np.split(b, split_points)
        ):
            yield _filter_single_edit_pairs(letters, starts, lengths, batch_a, batch_b)


def _count_letters(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * _N_COLUMNS, lengths) + letters % _N_COLUMNS
    )
    counts = np.bincount(flat_indices, minlength=len(lengths) * _N_COLUMNS).reshape(
        -1, _N_COLUMNS
    )
    return counts.astype(
        np.float32 if lengths.max() <= _MAX_FLOAT32_WORD_LENGTH else np.float64
    )


def _find_candidate_pairs(
    counts: np.ndarray, blocks: np.ndarray, is_long: np.ndarray
) -> Iterator[Pairs]:
    """Pair each long word with later words in its block at a squared distance of at most 2."""
    squared_norms = (counts**2).sum(axis=1)
    ones = np.ones(len(counts), counts.dtype)
    # With two extra columns, one matrix product gives |x|² - 2 x·y + |y|².
    left = np.column_stack([squared_norms, -2 * counts, ones])
    right = np.column_stack([ones, counts, squared_norms])
    block_offsets = np.append(find_run_starts(blocks), len(blocks))
    block_ends = np.repeat(block_offsets[1:], np.diff(block_offsets))
    rows = np.flatnonzero(is_long & (np.arange(len(blocks)) + 1 < block_ends))
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch = rows[start : start + _ROWS_PER_BATCH]
        distances = left[batch] @ right[batch[0] : block_ends[batch[-1]]].T
        a, b = np.divmod(np.flatnonzero(distances <= 2), distances.shape[1])
        a, b = batch[a], batch[0] + b
        if (is_valid := (a < b) & (b < block_ends[a])).any():
            yield a[is_valid], b[is_valid]


def _filter_single_edit_pairs(
    letters: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
) -> Pairs:
    """Keep pairs where ``b`` matches ``a`` except for one substituted or deleted letter."""
    sizes = lengths[b]
    length_diff = lengths[a] - lengths[b]
    offsets = sizes_to_offsets(sizes)[:-1]
    positions = expand_ranges(np.zeros_like(sizes), sizes)
    b_letters, a_prefix, a_suffix = (
        letters[np.repeat(start, sizes) + positions]
        for start in (starts[b], starts[a], starts[a] + length_diff)
    )
    first_mismatch = np.minimum.reduceat(
        np.where(b_letters != a_prefix, positions, len(letters)), offsets
    )
    first_mismatch = np.minimum(first_mismatch, sizes)
    last_mismatch = np.maximum.reduceat(
        np.where(b_letters != a_suffix, positions, -1), offsets
    )
    is_match = last_mismatch + length_diff <= first_mismatch
    return a[is_match], b[is_match], first_mismatch[is_match]

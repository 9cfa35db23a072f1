"""Locality-sensitive hashing for edit distance: the CGK embedding, then coordinate sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each step
emits the current symbol, and a random bit derived from the step and the symbol decides whether to
advance. Two walks misaligned by an edit soon realign, so a small edit distance becomes a small
Hamming distance. A hash key samples a few steps of one walk.

Symbols are pseudorandom unsigned 32-bit integers; 0 marks the end of a string.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import product

import numpy as np

_STEPS_PER_SYMBOL = 3
_SAMPLED_STEPS = 3
# Steps this far apart rarely read the same word, which would make many passages collide on one key.
_STEP_SPACING = 6
_CELLS_PER_BATCH = 2**20
_TRIALS = 400
_INITIAL_WALKS = 8
_EDIT_TYPES = ("delete", "insert", "replace")


class CGKWalks:
    """``n_walks`` independent walks, for passages of ``shortest`` to ``longest`` symbols.

    Steps are sampled uniformly from those the walk spends inside a passage, so a key covers a
    window of the passage's length. Sampling selects the steps with the lowest random priority, so
    passages of different lengths share a small set of step combinations, called tables. A single
    walk from a text position therefore covers windows of every length.
    """

    def __init__(self, n_walks: int, shortest: int, longest: int):
        self.n_walks, self._shortest = n_walks, shortest
        rng = np.random.default_rng(n_walks)
        n_steps = _STEPS_PER_SYMBOL * longest
        self._coins = (
            rng.integers(2**32, size=(n_steps, n_walks, 1), dtype=np.uint32) | 1
        )
        self._mixers = rng.integers(2**64, size=_SAMPLED_STEPS + 1, dtype=np.uint64) | 1
        self._at_once = max(1, _CELLS_PER_BATCH // self._coins.size)
        priorities = rng.random((n_walks, n_steps, _SAMPLED_STEPS))
        shifted_steps = np.arange(n_steps)[:, None] + _STEP_SPACING * np.arange(
            _SAMPLED_STEPS
        )
        phases = rng.integers(n_steps, size=(n_walks, 1, 1))
        priorities += (shifted_steps + phases) % (_STEP_SPACING * _SAMPLED_STEPS) > 0
        is_running_min = priorities == np.minimum.accumulate(priorities, axis=1)
        prefix_argmin = np.maximum.accumulate(
            is_running_min * np.arange(n_steps)[:, None], axis=1
        )
        coords = (
            prefix_argmin[:, shortest - 1 :] * n_walks
            + np.arange(n_walks)[:, None, None]
        )
        self._tables, table_ids = np.unique(
            np.vstack(coords), axis=0, return_inverse=True
        )
        self._table_by_steps = table_ids.reshape(n_walks, -1)

    def passage_keys(self, passages: Sequence[np.ndarray]) -> np.ndarray:
        """Return one hash key per passage and walk."""
        keys = []
        for _, embedded in self._embed(*self._laid_out(passages)):
            n_steps = np.count_nonzero(
                embedded.reshape(len(self._coins), self.n_walks, -1), axis=0
            )
            table_ids = np.take_along_axis(
                self._table_by_steps, n_steps - self._shortest, axis=1
            )
            symbols = [
                np.take_along_axis(embedded, coords[table_ids], 0)
                for coords in self._tables.T
            ]
            keys.append(self._key(table_ids, symbols).T)
        return np.concatenate(keys)

    def window_keys(
        self, text: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of start offsets with their window keys, indexed by table and start."""
        table_ids = np.arange(len(self._tables))[:, None]
        for batch_starts, embedded in self._embed(np.pad(text, (0, 1)), starts):
            yield batch_starts, self._key(
                table_ids, [embedded[coords] for coords in self._tables.T]
            )

    def recall(
        self, passages: Sequence[np.ndarray], copies: Sequence[np.ndarray]
    ) -> float:
        """Return the fraction of passages that share a key with the first window of their copy."""
        copy_keys = np.hstack(
            [keys for _, keys in self.window_keys(*self._laid_out(copies))]
        )
        pairs = zip(self.passage_keys(passages).tolist(), copy_keys.T.tolist())
        return np.mean(
            [not set(expected).isdisjoint(observed) for expected, observed in pairs]
        )

    def _laid_out(self, strings: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated strings and their offsets, padded so no walk spans two strings."""
        text = np.zeros((len(strings), len(self._coins)), np.uint32)
        sizes = np.array([len(string) for string in strings])
        text[np.arange(len(self._coins)) < sizes[:, None]] = np.concatenate(strings)
        return text.ravel(), np.arange(len(strings)) * len(self._coins)

    def _embed(
        self, text: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of start offsets with their embeddings: one symbol per step and walk."""
        for offset in range(0, len(starts), self._at_once):
            batch_starts = starts[offset : offset + self._at_once]
            positions = np.tile(batch_starts, (self.n_walks, 1))
            embedded = np.empty((len(self._coins), *positions.shape), np.uint32)
            for symbols, multiplier in zip(embedded, self._coins):
                text.take(positions, out=symbols, mode="clip")
                positions += symbols * multiplier >> np.uint32(31)
            yield batch_starts, embedded.reshape(-1, len(batch_starts))

    def _key(self, table_ids: np.ndarray, symbols: Sequence[np.ndarray]) -> np.ndarray:
        parts = [table_ids.astype(np.uint64), *symbols]
        return sum(part * multiplier for part, multiplier in zip(parts, self._mixers))


@cache
def walks_with_recall(
    sizes: range, max_edit_share: float, target_recall: float
) -> CGKWalks:
    """Add walks until passages of these sizes reach ``target_recall`` at the maximum edit count.

    Deletions, insertions and substitutions are simulated separately, at both random and evenly
    spaced positions, and the worst case must exceed the target by one standard error. Each trial
    checks only the window at the true start, whereas a real search also checks neighbouring ones.
    """
    rng = np.random.default_rng(0)
    size_by_edits = {
        max_allowed_edits(size, max_edit_share): size for size in reversed(sizes)
    }
    std_error = (target_recall * (1 - target_recall) / _TRIALS) ** 0.5
    walks = CGKWalks(_INITIAL_WALKS, sizes[0], sizes[-1])
    for (n_edits, size), edit_type, evenly_spaced in product(
        size_by_edits.items(), _EDIT_TYPES, (True, False)
    ):
        passages = rng.integers(1, 2**32, (_TRIALS, size), np.uint32)
        copies = _apply_edits(passages, n_edits, edit_type, evenly_spaced, rng)
        while walks.recall(passages, copies) < min(target_recall + std_error, 1):
            walks = CGKWalks(walks.n_walks + walks.n_walks // 4, sizes[0], sizes[-1])
    return walks


def max_allowed_edits(n_symbols: int, max_edit_share: float) -> int:
    """Return the maximum number of edits allowed for a string of this length."""
    return int(n_symbols * max_edit_share + 1e-9)


def _apply_edits(
    passages: np.ndarray,
    n_edits: int,
    edit_type: str,
    evenly_spaced: bool,
    rng: np.random.Generator,
) -> np.ndarray:
    n_passages, size = passages.shape
    phases = np.arange(size) * n_edits + rng.integers(size, size=(n_passages, 1))
    edit_mask = phases % size < n_edits
    if not evenly_spaced:
        edit_mask = rng.permuted(edit_mask, axis=1)
    random_symbols = rng.integers(1, 2**32, passages.shape, np.uint32)
    output_mask = np.dstack(
        [edit_mask & (edit_type != "delete"), ~edit_mask | (edit_type == "insert")]
    )
    return np.dstack([random_symbols, passages])[output_mask].reshape(n_passages, -1)

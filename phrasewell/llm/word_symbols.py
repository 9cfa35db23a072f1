"""Split texts into normalised, hashed words, supporting scripts with and without spaces."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phrasewell.llm.batches import expand_ranges, flatten_bytes, sizes_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Scripts written without spaces between words, and the punctuation they use as separators.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}"
    r"、。「」『』《》【】！（），：；？]"
)


class HashedWords:
    """Word hashes for a batch of texts: a flat ``symbols`` array with per-text ``offsets``.

    Each symbol is a non-zero 32-bit hash, so rare collisions between words are possible.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.utf8_split_whitespace(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
        encoded = word_lists.flatten().dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        self._distinct = pc.replace_substring_regex(
            lowercased, r"[^\p{L}\p{M}\p{N}]+", ""
        )
        is_word = (pc.binary_length(self._distinct).to_numpy() > 0).take(indices)
        self._numbers = indices[is_word]
        self.offsets = sizes_to_offsets(is_word)[
            sizes_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        self.symbols = _hash_words(self._distinct).take(self._numbers)

    def lists(self, text_idx: np.ndarray) -> pa.Array:
        """Return the list of normalised words for each text at the given indices."""
        sizes = np.diff(self.offsets)[text_idx]
        words = self._distinct.take(
            self._numbers[expand_ranges(self.offsets[text_idx], sizes)]
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), words)


def hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` symbols starting at each position."""
    padded = np.pad(symbols, (0, size))
    hashes = np.zeros(len(symbols), np.uint64)
    for shift in range(size):
        hashes += padded[shift : shift + len(symbols)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    byte_positions = expand_ranges(
        np.ones(len(words), np.int64), np.diff(offsets)
    ).view(np.uint64)
    mixed = (byte_positions << 8 | data) * _HASH_MULTIPLIER
    prefix_sums = np.cumsum(np.pad((mixed ^ mixed >> 29) * _HASH_MULTIPLIER, (1, 0)))
    return np.maximum(np.diff(prefix_sums[offsets]) >> 32, 1).astype(np.uint32)

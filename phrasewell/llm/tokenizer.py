"""Wrapper for a pretrained tokenizer, loaded once per Python worker, with a word-level cache."""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from phrasewell.llm.batches import expand_ranges, sizes_to_offsets
from phrasewell.llm.word_table import WordTable

# The cache is cleared when it is full, at about 100 MB.
_CACHED_WORDS = 2**21
_MAX_CACHED_IDS = 2**24
_TEXTS_PER_CALL = 256
_PROBE_TEXT = " One  word,\tor two?\r\nIt's 12\x0b3\x0c.\n\n' s "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Text encoder backed by a tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    No special tokens, padding or truncation are applied; special-token strings in the input get
    the library's default handling. ``by_words`` is true if the tokenizer discards whitespace, so
    words can be encoded independently. Otherwise, full texts are passed to the library.
    """

    def __init__(self, path: str):
        self._encode, self.n_ids = _load_tokenizer(path)
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        per_word_ids = list(chain.from_iterable(self._encode(_PROBE_TEXT.split())))
        self.by_words = [per_word_ids] == self._encode([_PROBE_TEXT])
        self._clear_cache()

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self.by_words:
            return self._encode_each(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        starts, sizes = self._look_up(words.flatten())
        word_offsets = sizes_to_offsets(words.value_lengths().to_numpy())
        return (
            self._ids[expand_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[word_offsets],
        )

    def word_lengths(self, words: pa.Array) -> np.ndarray:
        """Return the number of tokens in each word."""
        return self._look_up(words)[1]

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, encoding and caching any misses."""
        if not self._numbers.room or len(self._ids) > _MAX_CACHED_IDS:
            self._clear_cache()
        cache_idx = self._numbers.get(words)
        misses = np.flatnonzero(cache_idx < 0)
        new_words = words.take(misses).dictionary_encode()
        next_idx = len(self._offsets) - 1
        cache_idx[misses] = next_idx + new_words.indices.to_numpy()
        ids, offsets = self._encode_each(new_words.dictionary.to_pylist())
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        self._numbers.add(
            new_words.dictionary, next_idx + np.arange(len(new_words.dictionary))
        )
        starts = self._offsets[cache_idx]
        return starts, self._offsets[cache_idx + 1] - starts

    def _clear_cache(self) -> None:
        self._numbers = WordTable(_CACHED_WORDS)
        self._ids, self._offsets = self._encode_each([])

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, self.id_type)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encoded = self._encode(texts[start : start + _TEXTS_PER_CALL])
            ids.append(np.fromiter(chain.from_iterable(encoded), self.id_type))
            sizes += map(len, encoded)
        return np.concatenate(ids), sizes_to_offsets(sizes)


@lru_cache(maxsize=2)
def encoder_for(path: str) -> Encoder:
    """Return this process's cached encoder. The file must exist at ``path`` on every node."""
    return Encoder(path)


def _load_tokenizer(path: str) -> tuple[Callable[[list[str]], list[list[int]]], int]:
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return (
            lambda texts: processor.encode(texts, num_threads=1),
            processor.vocab_size(),
        )

    # Disable tokenizer parallelism by default: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode, max(tokenizer.get_vocab().values()) + 1

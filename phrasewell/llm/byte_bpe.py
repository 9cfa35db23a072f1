"""Byte-level BPE: encode texts to token ids and decode them, using a ranks file.

A regex pre-tokenizes each text into pieces, and `phrasewell.llm.merge_tree` merges each piece's
bytes. Encoding and decoding are each a single map over the rows. Each worker loads the ranks once
and caches encoded pieces, so only cache misses are merged.
"""

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from phrasewell.llm.batches import (
    make_batch_udf,
    flatten_bytes,
    sizes_to_offsets,
    find_run_starts,
    segment_sums,
    make_text_udf,
)
from phrasewell.llm.corpus import with_derived_columns, quoted_col, text_or_empty
from phrasewell.llm.merge_tree import ID_TYPE, BPEMerger

# Pre-tokenization pattern of the public byte-level vocabularies: contraction suffixes, then words,
# numbers and other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16. tiktoken treats them as other symbols.
_NEWER_UNICODE_PATTERN = (
    "[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢"
    "꟱꭬꭭\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

_CACHE_BYTES = 2**25
_BYTES_PER_ENTRY = 130
_PIECES_PER_BATCH = 2**17
_IDS_PER_BATCH = 2**18


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` in the text independently.

    ``ranks_file`` has one line per token, with its Base64-encoded bytes and its rank, and must be
    at the same path on every node. The lowest-ranked pair is merged first, with ties going to the
    leftmost. Special tokens are not supported; their strings are encoded as ordinary text. The
    pattern uses the Unicode 16 definitions of letters and numbers.

    Null and empty texts produce no ids, invalid UTF-8 is replaced with U+FFFD, and texts and pieces
    are never truncated. Rows are encoded independently. All rows and other columns are preserved,
    so empty input gives empty output.
    """
    encode_udf = make_text_udf(
        partial(_encode, ranks_file, pattern), "token_ids array<int>", 2**20
    )
    # Mark the UDF nondeterministic so the optimiser does not duplicate it for each use of the ids.
    return with_derived_columns(
        docs, encode_udf.asNondeterministic(), text_or_empty(text_col)
    )


def decode_ids(df: DataFrame, ranks_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the concatenated token bytes, which may contain partial characters.

    A null or empty list decodes to empty bytes, and a list with a null or unknown id decodes to
    null. All rows and other columns are preserved.
    """
    decode_udf = make_batch_udf(partial(_decode_batch, ranks_file), "decoded binary")
    return with_derived_columns(df, decode_udf, quoted_col(ids_col))


class _Vocabulary:
    """A per-worker vocabulary loaded from a ranks file, with a cache of encoded pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            entries = filter(None, map(bytes.split, lines))
            self._ranks = {
                base64.b64decode(token): int(rank) for token, rank in entries
            }
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @cached_property
    def tokens(self) -> pa.Array:
        """Tokens indexed by id, with nulls for unused ids and a trailing null sentinel."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
        )

    @cached_property
    def _merger(self) -> BPEMerger:
        return BPEMerger(self._ranks)

    def encode(self, chunks: list[list[str]]) -> list[bytes]:
        """Return the packed token ids for each chunk of pieces."""
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        uncached = list(set().union(*chunks).difference(self._known))
        encoded = self._merger.encode([piece.encode() for piece in uncached])
        self._known.update(zip(uncached, encoded))
        self._known_bytes += _BYTES_PER_ENTRY * len(uncached) + sum(
            map(len, [*uncached, *encoded])
        )
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in chunks]


_load_vocabulary = lru_cache(maxsize=2)(_Vocabulary)


def _encode(ranks_file: str, pattern: str, texts: pa.Array) -> pa.Array:
    packed = []
    n_bytes = np.zeros(len(texts), np.int64)
    for text_indices, chunks in _pretokenize_texts(texts, regex.compile(pattern)):
        encoded = _load_vocabulary(ranks_file).encode(chunks)
        np.add.at(n_bytes, text_indices, [len(ids) for ids in encoded])
        packed += encoded
    ids = np.frombuffer(b"".join(packed), ID_TYPE)
    id_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(n_bytes) // ID_TYPE.itemsize, ids
    )
    return pa.StructArray.from_arrays([id_lists], ["token_ids"])


def _pretokenize_texts(
    texts: pa.Array, pattern: regex.Pattern
) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Yield bounded batches of piece chunks, along with the index of each chunk's source text."""
    text_indices, chunks, n_pieces = [], [], 0
    has_newer_unicode = pc.match_substring_regex(
        texts, _NEWER_UNICODE_PATTERN
    ).to_pylist()
    for i, text in enumerate(texts.to_pylist()):
        masked_text = (
            regex.sub(_NEWER_UNICODE_PATTERN, "�", text)
            if has_newer_unicode[i]
            else text
        )
        for pieces in _iter_piece_chunks(text, masked_text, pattern):
            if n_pieces >= _PIECES_PER_BATCH:
                yield text_indices, chunks
                text_indices, chunks, n_pieces = [], [], 0
            text_indices.append(i)
            chunks.append(pieces)
            n_pieces += len(pieces)
    if chunks:
        yield text_indices, chunks


def _iter_piece_chunks(
    text: str, masked_text: str, pattern: regex.Pattern
) -> Iterator[list[str]]:
    """Split ``text`` using the match spans from ``masked_text``, which has the same length."""
    if masked_text is text and len(text) <= _PIECES_PER_BATCH and not pattern.groups:
        yield pattern.findall(text)
    else:
        spans = map(regex.Match.span, pattern.finditer(masked_text))
        while pieces := [
            text[start:end] for start, end in islice(spans, _PIECES_PER_BATCH)
        ]:
            yield pieces


def _decode_batch(ranks_file: str, lists: pa.Array) -> pa.Array:
    tokens = _load_vocabulary(ranks_file).tokens
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    boundaries = [
        *find_run_starts(sizes_to_offsets(sizes)[:-1] // _IDS_PER_BATCH),
        len(lists),
    ]
    decoded = []
    for chunk in map(slice, boundaries, boundaries[1:]):
        pa.default_memory_pool().release_unused()
        ids = lists[chunk].flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(sizes[chunk])
        chunk_tokens = tokens.take(
            np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
        )
        data, byte_offsets = flatten_bytes(chunk_tokens)
        has_unknown_id = (
            segment_sums(chunk_tokens.is_null().to_numpy(zero_copy_only=False), offsets)
            > 0
        )
        texts = map(np.ndarray.tobytes, np.split(data, byte_offsets[offsets[1:-1]]))
        decoded.append(pa.array(list(texts), pa.binary(), mask=has_unknown_id))
    return pa.StructArray.from_arrays([pa.concat_arrays(decoded)], ["decoded"])

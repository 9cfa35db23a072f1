"""Extract each document's distinct long phrases at given positions, in Arrow batches.

A phrase is identified by four polynomial hashes of its token hashes, computed in constant time for
any span using prefix sums. Long phrases and repetitive text therefore add no extra cost.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_HASH_PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
_HASH_BASE = 1_234_567_891
_MAX_WORK_PER_CHUNK = 2**20
_OCCURRENCE_SCHEMA = "phrase binary, n_words int, starts array<int>, before array<long>, after array<long>"


def find_phrase_occurrences(
    documents: DataFrame, shortest: int, longest: int
) -> DataFrame:
    """Return each document's distinct phrases at its ``starts``, of length ``(shortest, longest]``.

    Each row has the distinct token hashes ``before`` and ``after`` the phrase, with null marking a
    document boundary. The output ``starts`` are complete only for the longest phrases.
    """
    hashed = documents.withColumns(
        {
            "tokens": F.transform("tokens", lambda token: F.xxhash64(token)),
            "starts": F.sort_array("starts"),
        }
    )
    sentinel = F.array(F.lit(None).cast("long"))
    padded = hashed.withColumn("tokens", F.concat(sentinel, "tokens", sentinel))
    schema = StructType(
        [documents.schema["doc_id"], *StructType.fromDDL(_OCCURRENCE_SCHEMA)]
    )
    return padded.mapInArrow(
        partial(_extract_phrases_from_batches, shortest, longest), schema
    )


class _RollingHash:
    """Computes a 124-bit polynomial hash for any span of a token array."""

    def __init__(self, tokens: np.ndarray):
        self._primes = np.array(_HASH_PRIMES)
        self._lowering = self._powers(
            [pow(_HASH_BASE, -1, prime) for prime in _HASH_PRIMES], len(tokens)
        )
        hash_terms = (
            tokens[:, None] % self._primes * self._powers([_HASH_BASE] * 4, len(tokens))
        )
        self._sums = np.pad(
            np.cumsum(hash_terms % self._primes, axis=0), ((1, 0), (0, 0))
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hash of each span as two 64-bit integers."""
        span_sums = (self._sums[starts + lengths] - self._sums[starts]) % self._primes
        return (
            (span_sums * self._lowering[starts] % self._primes)
            .astype(np.int32)
            .view(np.int64)
        )

    def _powers(self, bases: list[int], n: int) -> np.ndarray:
        powers = np.ones((1, len(bases)), np.int64)
        while len(powers) < n:
            multiplier = powers[-1] * bases % self._primes
            powers = np.vstack([powers, powers * multiplier % self._primes])
        return powers[:n]


def _extract_phrases_from_batches(
    shortest: int, longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        n_tokens = batch["tokens"].value_lengths().to_numpy().astype(np.int64)
        n_phrases = batch["starts"].value_lengths().to_numpy() * np.minimum(
            n_tokens, longest
        )
        chunk_ids = np.cumsum(n_tokens + n_phrases) // _MAX_WORK_PER_CHUNK
        for row_indices in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            yield from _extract_phrases(
                batch.take(row_indices), shortest, longest
            ).to_batches()


def _extract_phrases(
    documents: pa.RecordBatch, shortest: int, longest: int
) -> pa.Table:
    tokens = documents["tokens"].flatten()
    offsets = documents["tokens"].offsets.to_numpy()
    row_indices = documents["starts"].value_parent_indices().to_numpy()
    starts = offsets[row_indices] + documents["starts"].flatten().to_numpy()
    max_lengths = np.minimum(offsets[row_indices + 1] - 1 - starts, longest)
    hasher = _RollingHash(tokens.fill_null(0).to_numpy())

    # Skip shorter phrases already covered by another start with the same neighbouring tokens.
    min_lengths = np.maximum(
        _shared_prefix_lengths(hasher, row_indices, starts, max_lengths, shortest),
        shortest + 1,
    )
    n_phrases = np.maximum(max_lengths - min_lengths + 1, 0)
    start_indices = np.repeat(np.arange(len(starts)), n_phrases)
    lengths = (
        np.arange(len(start_indices))
        - (np.cumsum(n_phrases) - n_phrases - min_lengths)[start_indices]
    )
    row_indices = row_indices[start_indices]
    starts = starts[start_indices]
    phrase_hashes = pa.py_buffer(hasher.of(starts, lengths))
    occurrences = pa.table(
        {
            "row": row_indices,
            "phrase": pa.Array.from_buffers(
                pa.binary(16), len(start_indices), [None, phrase_hashes]
            ),
            "n_words": lengths.astype(np.int32),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "before": tokens.take(starts - 1),
            "after": tokens.take(starts + lengths),
        }
    )
    neighbour_aggs = [
        (side, "distinct", pc.CountOptions("all")) for side in ("before", "after")
    ]
    by_phrase = occurrences.group_by(["row", "phrase", "n_words"], use_threads=False)
    aggregated = by_phrase.aggregate([("start", "list"), *neighbour_aggs])
    return pa.table(
        {
            "doc_id": pc.take(documents["doc_id"], aggregated["row"]),
            "phrase": aggregated["phrase"].cast(pa.binary()),
            "n_words": aggregated["n_words"],
            "starts": aggregated["start_list"],
            "before": aggregated["before_distinct"],
            "after": aggregated["after_distinct"],
        }
    )


def _shared_prefix_lengths(
    hasher: _RollingHash,
    row_indices: np.ndarray,
    starts: np.ndarray,
    max_lengths: np.ndarray,
    shortest: int,
) -> np.ndarray:
    """Return each start's longest common prefix (LCP) length with its predecessor in sort order.

    The length is 0 unless both starts are preceded by the same token. Sorting a document's starts
    by the hashes of prefixes of doubling length makes the most similar ones adjacent.
    """
    sort_keys, length = [row_indices], shortest
    while length <= max_lengths.max(initial=0):
        sort_keys.append(
            np.where(
                max_lengths >= length,
                hasher.of(starts - 1, max_lengths.clip(0, length) + 1)[:, 0],
                -1,
            )
        )
        length *= 2
    order = np.lexsort(sort_keys[::-1])
    previous, current = order[:-1], order[1:]
    max_lcp = np.where(
        row_indices[previous] == row_indices[current],
        np.minimum(max_lengths[previous], max_lengths[current]),
        0,
    )
    lcp = np.zeros(len(starts), np.int64)
    for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
        candidate_lcp = np.minimum(lcp[current] + (1 << bit), max_lcp)
        current_hashes, previous_hashes = (
            hasher.of(starts[indices] - 1, candidate_lcp + 1)
            for indices in (current, previous)
        )
        lcp[current] = np.where(
            (current_hashes == previous_hashes).all(axis=1), candidate_lcp, lcp[current]
        )
    return lcp

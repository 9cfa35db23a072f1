"""Index a benchmark of any size as Spark tables of items and CGK keys, plus a bounded prefilter.

Long items are split into passages, since at least one passage must have an edit rate no higher
than that of the whole item.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.llm.batches import make_batch_udf, sizes_to_offsets, make_text_udf
from phrasewell.llm.cgk import CGKWalks, max_allowed_edits, walks_with_recall
from phrasewell.llm.hash_filter import HashFilter
from phrasewell.llm.word_symbols import HashedWords, hash_ngrams
from phrasewell.scale.scratch import ScratchStore
from phrasewell.scale.snapshots import Snapshot, snapshot

PASSAGE_WORDS = 32


@dataclass(frozen=True)
class BenchmarkPrefilter:
    """Executor-side filter that prunes nearly all text windows without losing a matching key.

    Walks start only where the count of known word n-grams shows that a passage of one of the
    ``sizes`` could be within the edit limit. Only keys that may belong to a passage are emitted.
    """

    walks: CGKWalks
    sizes: list[int]
    max_edit_share: float
    grams: HashFilter
    keys: HashFilter

    def suspect_keys(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return window positions in ascending order, each with a candidate benchmark key."""
        candidates = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for starts, keys in self.walks.window_keys(
            symbols, self._viable_starts(symbols)
        ):
            hits = self.keys.admitted(keys.ravel())
            candidates.append((starts[hits % len(starts)], keys.ravel()[hits]))
        positions, keys = map(np.concatenate, zip(*candidates))
        order = np.argsort(positions)
        return positions[order], keys[order].view(np.int64)

    def _viable_starts(self, symbols: np.ndarray) -> np.ndarray:
        is_viable = np.zeros(len(symbols), bool)
        prefix_sums = {}
        for size in self.sizes:
            n_edits = max_allowed_edits(size, self.max_edit_share)
            ngram_size = _choose_ngram_size(size, self.max_edit_share)
            if ngram_size not in prefix_sums:
                is_known = np.zeros(len(symbols) + 2 * PASSAGE_WORDS, np.uint8)
                is_known[self.grams.admitted(hash_ngrams(symbols, ngram_size)) + 1] = 1
                # Windows have fewer than 256 words, so differences are exact despite uint8 overflow.
                prefix_sums[ngram_size] = np.cumsum(is_known, dtype=np.uint8)
            # Each edit invalidates at most ngram_size of a passage's n-grams.
            ngram_count = size - ngram_size + 1
            n_known = (
                prefix_sums[ngram_size][ngram_count + n_edits :][: len(symbols)]
                - prefix_sums[ngram_size][: len(symbols)]
            )
            is_viable |= n_known >= ngram_count - ngram_size * n_edits
        return np.flatnonzero(is_viable)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Lookup tables and prefilter for a benchmark.

    ``items`` maps each surrogate key ``item`` to its ``item_id`` and ``item_words``. ``keys`` maps
    each passage ``key`` to its ``item``, that item's ``n_words``, and the passage's ``start``
    offset within the item.
    """

    items: DataFrame
    keys: Snapshot
    screen: BenchmarkPrefilter


def build_benchmark_index(
    texts: DataFrame,
    max_edit_share: float,
    target_recall: float,
    filter_bytes: int,
    store: ScratchStore,
) -> BenchmarkIndex | None:
    """Index ``(item_id, text)`` rows on the executors. Return None if no text contains a word."""
    tokenize_udf = make_text_udf(
        _tokenize_items, "item_words array<string>, symbols array<long>"
    )
    numbered_df = texts.distinct().withColumn("item", F.monotonically_increasing_id())
    tokenized_df = numbered_df.select(
        "item", "item_id", tokenize_udf("text").alias("split")
    )
    items_df = store(tokenized_df.select("item", "item_id", "split.*"))
    passages_df = (
        items_df.selectExpr("item", "symbols", "bigint(size(symbols)) AS n_words")
        .filter("n_words > 0")
        .selectExpr("*", f"ceil(n_words / {PASSAGE_WORDS}) AS n_parts")
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        .selectExpr("*", "part * n_words DIV n_parts AS start")
        .selectExpr("*", "(part + 1) * n_words DIV n_parts - start AS size")
    )
    sizes = sorted(size for size, in passages_df.select("size").distinct().collect())
    if not sizes:
        return None

    walks = walks_with_recall(
        range(sizes[0], sizes[-1] + 1), max_edit_share, target_recall
    )
    hash_udf = make_batch_udf(
        partial(_hash_passages, walks, max_edit_share),
        "grams array<long>, keys array<long>",
    )
    passage_hashes = hash_udf(
        F.expr("slice(symbols, int(start + 1), int(size))")
    ).alias("hashes")
    hashed_df = store(passages_df.select("item", "n_words", "start", passage_hashes))
    filters = (
        HashFilter(
            hashed_df.select(F.explode(f"hashes.{name}").alias("hash")), filter_bytes
        )
        for name in ("grams", "keys")
    )
    keys = snapshot(
        hashed_df.withColumn("key", F.explode("hashes.keys")).drop("hashes")
    )
    prefilter = BenchmarkPrefilter(walks, sizes, max_edit_share, *filters)
    return BenchmarkIndex(items_df.drop("symbols"), keys, prefilter)


def _choose_ngram_size(passage_size: int, max_edit_share: float) -> int:
    """Return the n-gram size: 3, or less if the edits could invalidate all of a passage's trigrams."""
    return min(3, passage_size // (max_allowed_edits(passage_size, max_edit_share) + 1))


def _tokenize_items(texts: pa.Array) -> pa.Array:
    words = HashedWords(texts)
    symbols = pa.ListArray.from_arrays(words.offsets, words.symbols.astype(np.int64))
    columns = [words.lists(np.arange(len(texts))), symbols]
    return pa.StructArray.from_arrays(columns, ["item_words", "symbols"])


def _hash_passages(walks: CGKWalks, max_edit_share: float, lists: pa.Array) -> pa.Array:
    boundaries = sizes_to_offsets(lists.value_lengths().to_numpy())[1:-1]
    passages = np.split(lists.flatten().to_numpy().astype(np.uint32), boundaries)
    columns = [
        _to_signed_arrays(_grams(passages, max_edit_share)),
        _to_signed_arrays(walks.passage_keys(passages)),
    ]
    return pa.StructArray.from_arrays(columns, ["grams", "keys"])


def _grams(
    passages: Iterable[np.ndarray], max_edit_share: float
) -> Iterator[np.ndarray]:
    for passage in passages:
        ngram_size = _choose_ngram_size(len(passage), max_edit_share)
        yield hash_ngrams(passage, ngram_size)[: len(passage) - ngram_size + 1]


def _to_signed_arrays(lists: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([hashes.astype(np.int64) for hashes in lists], pa.list_(pa.int64()))

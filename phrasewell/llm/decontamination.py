"""Detect benchmark contamination in documents, including items with some words edited.

Texts are treated as word sequences. Windows that share a CGK hash key with an item are candidates,
and each is verified by its exact edit distance to the whole item.

The corpus is scanned once, regardless of benchmark size. Two bounded-size filters prune windows
map-side. Only keys that pass are joined with the benchmark key table, and only texts with such
keys are materialised and shuffled.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.llm.batches import make_batch_udf, slice_by_bytes, find_run_starts
from phrasewell.llm.benchmark_index import (
    PASSAGE_WORDS,
    BenchmarkIndex,
    build_benchmark_index,
)
from phrasewell.llm.corpus import (
    KEY_COLUMNS,
    select_with_key,
    quoted_col,
    text_or_empty,
    unpack_row_struct,
    row_struct,
)
from phrasewell.llm.word_symbols import HashedWords
from phrasewell.scale.scratch import ScratchStore, scratch_tables
from phrasewell.scale.snapshots import with_merge_hint, snapshot
from phrasewell.sources.tables import read_table

_SLICE_BYTES = 2**22
_LEAK_COLUMNS = ["item_id", "n_edits", "end_word"]
_LEAKS_SCHEMA = "doc long, variant long, item_id long, n_edits long, end_word long"
_CANDIDATES_SCHEMA = (
    "doc long, variant long, words array<string>, place array<long>, key array<long>"
)


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    max_edit_share: float = 0.2,
    target_recall: float = 0.95,
    filter_bytes: int = 2**25,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``: the items found in each text, sorted by item id.

    Words are split on whitespace, lower-cased, and stripped of all but letters, marks and numbers;
    in scripts without spaces, such as Chinese or Thai, each character is a word. A text contains
    an item if inserting, deleting or replacing at most ``max_edit_share`` of the item's words
    gives a contiguous span of the text. Each leak has the ``item_id``, the lowest ``n_edits``
    found, and ``end_word``, the exclusive end offset of that span in words.

    There are no false positives. Exact matches are always found, and items with the maximum number
    of edits of any single type are found with probability at least ``target_recall``.
    ``filter_bytes`` limits the size of each of the two broadcast filters; smaller filters make the
    join more expensive but do not reduce recall.

    Items without words never match, items sharing an id count as one, and null and empty texts are
    never contaminated. Each text is searched independently and in full, so null ids and duplicate
    rows do not affect the result. All rows and other columns are preserved, so empty input gives
    empty output.
    """
    if not (0 <= max_edit_share < 0.5 and 0 < target_recall < 1):
        raise ValueError(
            "max_edit_share must be below 0.5, and target_recall between 0 and 1"
        )
    spark = docs.sparkSession
    texts = select_with_key(docs, id_col, text_col, text=text_or_empty(text_col))
    items = benchmark.select(
        quoted_col(item_id_col).cast("long"), text_or_empty(item_text_col)
    )
    with scratch_tables(spark) as store:
        settings = max_edit_share, target_recall, filter_bytes
        index = build_benchmark_index(items.toDF("item_id", "text"), *settings, store)
        matches = (
            _find_verified_leaks(texts, index, store)
            if index
            else read_table(spark, _LEAKS_SCHEMA)
        )
        best_matches = matches.groupBy(*KEY_COLUMNS, "item_id").agg(
            F.min(F.struct(*_LEAK_COLUMNS)).alias("leak")
        )
        leaks = F.sort_array(F.collect_list("leak")).alias("leaks")
        doc_leaks = snapshot(best_matches.groupBy(*KEY_COLUMNS).agg(leaks))
    joined = select_with_key(docs, id_col, text_col, row=row_struct()).join(
        doc_leaks.lookup, KEY_COLUMNS, "left"
    )
    return unpack_row_struct(
        joined, contaminated=F.isnotnull("leaks"), leaks=F.coalesce("leaks", F.array())
    )


def closest_run(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the span of ``text`` closest to ``pattern``.

    Ties go to the earliest end. Each column of the distance matrix is stored as bit vectors of its
    vertical deltas (Myers, 1999).
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = row_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & row_mask
        vert_neg = horiz_pos << 1 & diag_zero & row_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _find_verified_leaks(
    texts: DataFrame, index: BenchmarkIndex, store: ScratchStore
) -> DataFrame:
    """Return leaks verified by edit distance, possibly several per text and item."""
    prefilter = texts.sparkSession.sparkContext.broadcast(index.screen)
    filtered = texts.mapInArrow(
        partial(_find_candidates, prefilter), _CANDIDATES_SCHEMA
    )
    candidates = store(filtered.withColumn("suspect", F.monotonically_increasing_id()))
    prefilter.unpersist()

    windows = candidates.select("suspect", F.inline(F.arrays_zip("place", "key")))
    key_matches = windows.join(index.keys.lookup, "key").withColumn(
        "at", F.expr("place - start")
    )
    max_edits = F.floor(F.col("n_words") * index.screen.max_edit_share + 1e-9)
    padding = max_edits + F.least("n_words", F.lit(PASSAGE_WORDS))
    # Merge a text's neighbouring candidates for an item into one region to verify, padded for edits.
    regions = key_matches.groupBy(
        "suspect", "item", "n_words", F.expr("at DIV n_words")
    ).agg(
        F.greatest(F.min("at") - padding, F.lit(0)).cast("int").alias("first"),
        (F.max("at") + F.col("n_words") + padding).cast("int").alias("end"),
    )
    spans = regions.join(with_merge_hint(candidates), "suspect").selectExpr(
        *KEY_COLUMNS,
        "item",
        "n_words",
        "first",
        "slice(words, first + 1, end - first) AS run"
    )
    match_udf = make_batch_udf(
        _find_closest_matches, "n_edits long, end long"
    ).asNondeterministic()
    return (
        spans.join(with_merge_hint(index.items), "item")
        .withColumn("closest", match_udf("item_words", "run"))
        .filter(F.col("closest.n_edits") <= max_edits)
        .selectExpr(
            *KEY_COLUMNS,
            "item_id",
            "closest.n_edits",
            "first + closest.end AS end_word"
        )
    )


def _find_candidates(
    screen: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the words, passing keys and key positions of texts that pass the broadcast prefilter."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
            words = HashedWords(batch["text"][chunk])
            positions, keys = screen.value.suspect_keys(words.symbols)
            rows = np.searchsorted(words.offsets, positions, "right") - 1
            row_starts = find_run_starts(rows)
            columns = {
                name: batch[name][chunk].take(rows[row_starts]) for name in KEY_COLUMNS
            }
            columns["words"] = words.lists(rows[row_starts])
            for name, values in (
                ("place", positions - words.offsets[rows]),
                ("key", keys),
            ):
                columns[name] = pa.ListArray.from_arrays(
                    np.append(row_starts, len(rows)), values
                )
            yield pa.record_batch(columns)


def _find_closest_matches(patterns: pa.Array, texts: pa.Array) -> pa.Array:
    def to_list(words: pa.ListScalar) -> list[str]:
        return words.values.to_numpy(zero_copy_only=False).tolist()

    matches = np.array(
        list(map(closest_run, map(to_list, patterns), map(to_list, texts)))
    )
    return pa.StructArray.from_arrays(list(matches.T), ["n_edits", "end"])

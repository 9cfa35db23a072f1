"""Exact token counts using a two-tier map-side lookup.

A pre-token is a whitespace-delimited word; no token spans two of them. The first tier is a
compact broadcast hash table of token counts for frequent pre-tokens, which looks up a whole batch
in a few array operations. The second is a per-worker cache in front of the tokenizer. Rows are
never shuffled by pre-token: to find the frequent ones, each task builds a bounded frequency
summary, and the summaries are merged by tree reduction.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from phrasewell import session
from phrasewell.llm.batches import (
    slice_by_bytes,
    sizes_to_offsets,
    segment_sums,
    make_text_udf,
)
from phrasewell.llm.corpus import with_derived_columns, text_or_empty
from phrasewell.llm.tokenizer import Encoder, encoder_for
from phrasewell.llm.word_table import KEY_BYTES, WordTable
from phrasewell.scale.snapshots import snapshot

_SUMMARY_SCHEMA = "words array<string>, counts array<long>"
_SUMMARIES_PER_MERGE = 8
_CAPACITY_FACTOR = 4
_SLICE_BYTES = 2**20


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    table_size: int = 65_536,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizer library produces for each full text.

    No special tokens are added. At most ``table_size`` pre-tokens are broadcast, which affects
    only performance. Null and empty texts have a count of 0. Rows are processed independently,
    regardless of ids or duplicates. All rows are returned, so empty input gives empty output.
    """
    encoder = encoder_for(tokenizer_path)
    frequent_words = pa.array([], pa.string())
    if encoder.by_words:
        frequent_words = find_frequent_pretokens(docs, text_col, table_size)
    lookup_table = WordTable(len(frequent_words))
    lookup_table.add(frequent_words, encoder.word_lengths(frequent_words))
    broadcast_table = docs.sparkSession.sparkContext.broadcast(lookup_table)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts = _count(texts, broadcast_table.value, encoder_for(tokenizer_path))
        return pa.StructArray.from_arrays([counts], ["n_tokens"])

    return with_derived_columns(
        docs,
        make_text_udf(count_batch_tokens, "n_tokens long", _SLICE_BYTES),
        text_or_empty(text_col),
    )


def find_frequent_pretokens(docs: DataFrame, text_col: str, size: int) -> pa.Array:
    """Return up to ``size`` of the most frequent pre-tokens, based on approximate counts."""
    session.prepare(docs.sparkSession)
    texts = docs.select(text_or_empty(text_col).alias("text"))
    task_summaries = snapshot(
        texts.mapInArrow(partial(_summarise_texts, size), _SUMMARY_SCHEMA), bulk=True
    )
    summaries = task_summaries.rows
    n_summaries = task_summaries.n_rows
    while n_summaries > 1:
        n_summaries = -(-n_summaries // _SUMMARIES_PER_MERGE)
        summaries = summaries.repartition(n_summaries).mapInArrow(
            partial(_merge, size), _SUMMARY_SCHEMA
        )
    return summaries.toArrow()["words"].combine_chunks().flatten()


def _summarise_texts(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = (batch["text"] for batch in batches)
    slices = (
        texts[chunk] for texts in columns for chunk in slice_by_bytes(texts, 2**22)
    )
    word_counts = (
        pc.ascii_split_whitespace(texts).flatten().value_counts() for texts in slices
    )
    return _merge_word_counts(size, (counts.flatten() for counts in word_counts))


def _merge(size: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    return _merge_word_counts(
        size, ([column.flatten() for column in row.columns] for row in rows)
    )


def _merge_word_counts(
    size: int, partial_counts: Iterable[list[pa.Array]]
) -> Iterator[pa.RecordBatch]:
    """Sum word counts into one summary row, evicting the rarest words when the buffer fills."""
    buffer = []
    for words, counts in partial_counts:
        fits_key = pc.less_equal(pc.binary_length(words), KEY_BYTES)
        buffer.append(pa.table({"words": words, "counts": counts}).filter(fits_key))
        if sum(map(len, buffer)) > 2 * _CAPACITY_FACTOR * size:
            buffer = [_top_word_counts(buffer, _CAPACITY_FACTOR * size)]
    if buffer:
        top_words = _top_word_counts(buffer, size)
        offsets = pa.array([0, len(top_words)], pa.int32())
        lists = [
            pa.ListArray.from_arrays(offsets, column.combine_chunks())
            for column in top_words.columns
        ]
        yield pa.record_batch(lists, top_words.column_names)


def _top_word_counts(tables: list[pa.Table], size: int) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by("words", use_threads=False)
    totals = grouped.aggregate([("counts", "sum")])
    counts = pa.table({"words": totals["words"], "counts": totals["counts_sum"]})
    return counts.take(np.argsort(-counts["counts"].to_numpy())[:size])


def _count(texts: pa.Array, lookup_table: WordTable, encoder: Encoder) -> np.ndarray:
    if not encoder.by_words:
        return np.diff(encoder.encode_texts(texts)[1])
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    token_counts = lookup_table.get(words)
    misses = np.flatnonzero(token_counts < 0)
    token_counts[misses] = encoder.word_lengths(words.take(misses))
    return segment_sums(
        token_counts, sizes_to_offsets(word_lists.value_lengths().to_numpy())
    )

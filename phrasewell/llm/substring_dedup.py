"""Exact deduplication of long byte substrings using a sparse suffix array.

A *window* is any substring of ``min_length`` bytes. Its *anchor* is its minimizer: the short
substring inside it with the smallest hash. Equal windows have the same anchor at the same offset,
and a *run* of consecutive windows shares one anchor. Only runs whose anchor occurs more than once
are extracted and shuffled. Their suffixes are then sorted forwards and backwards from the anchor;
two windows are equal if the common prefixes are long enough in both directions.

Periodic text produces a run for every period, so runs that duplicate an earlier run in the same
chunk are resolved map-side. Consecutive duplicates collapse into one span, and only the first
occurrence is shuffled.

Anchors with too many runs are salted to limit skew. Each salt bucket finds its own duplicates and
forwards one copy of each window to another pass, in which the whole window is the anchor.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.llm.batches import (
    slice_by_bytes,
    expand_ranges,
    flatten_bytes,
    find_run_starts,
    rebatch_by_key,
)
from phrasewell.llm.corpus import (
    KEY_COLUMNS,
    bytes_or_empty,
    select_with_key,
    quoted_col,
    unpack_row_struct,
    row_struct,
)
from phrasewell.llm.suffix_sort import sort_suffixes
from phrasewell.scale.scratch import ScratchStore, scratch_tables
from phrasewell.scale.snapshots import checkpoint, with_merge_hint, snapshot

_ANCHOR_BYTES = 32
_PIECE_BYTES = 2**16
_PIECE_KEY_COLUMNS = [*KEY_COLUMNS, "start"]
_RUNS_SCHEMA = "doc long, variant long, start long, anchor long, first long, n_windows long, lead long"
_OUTCOMES_SCHEMA = "doc long, variant long, start long, end long, data binary"
_REMOVAL_SCHEMA = "kept binary, removed_spans array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 200,
    group_rows: int = 1000,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Adds ``kept``, the remaining bytes, which may split a multi-byte character, and
    ``removed_spans``, the sorted maximal removed byte ranges ``[start, end)``. All occurrences are
    removed, including overlapping ones and repeats within a document; matches never cross document
    boundaries. ``group_rows`` is the approximate number of suffixes of one anchor sorted together
    and does not affect the result.

    Null text is treated as empty, and long texts are searched in overlapping chunks. Duplicate rows
    count as repeats of each other; null and non-unique ids do not affect the result. Every row is
    returned with its other columns, and empty input produces empty output.
    """
    if min_length < 1 or group_rows < 2:
        raise ValueError("min_length must be positive and group_rows at least 2")
    texts = select_with_key(docs, id_col, text_col, data=bytes_or_empty(text_col))
    search = _RepeatSearch(
        min_length, min(_ANCHOR_BYTES, (min_length + 1) // 2), group_rows
    )
    spans = _find_repeated_spans(texts, search)
    with_spans = select_with_key(docs, id_col, text_col, row=row_struct()).join(
        with_merge_hint(spans), KEY_COLUMNS, "left"
    )
    text_bytes = quoted_col("row")[text_col].cast("binary")
    deduplicated = with_spans.select(
        "row",
        F.arrow_udf(_remove_spans, _REMOVAL_SCHEMA)(text_bytes, "spans").alias("cut"),
    )
    return unpack_row_struct(
        deduplicated, kept=F.col("cut.kept"), removed_spans=F.col("cut.removed_spans")
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """One search pass over text chunks, each holding the ``data`` at document offset ``start``."""

    window: int
    anchor: int
    group_rows: int
    seed: int = 0

    def outcomes(self, chunks: DataFrame, store: ScratchStore) -> DataFrame:
        """Return repeated spans (null ``data``) and chunks for the next pass (non-null ``data``)."""
        runs = store(chunks.mapInArrow(self._find_runs, _RUNS_SCHEMA))
        anchor_counts = (
            runs.filter(F.isnotnull("anchor"))
            .groupBy("anchor")
            .count()
            .filter("count > 1")
        )
        n_salt_buckets = F.ceil(F.col("count") / self.group_rows).alias("n_parts")
        repeated_anchors = store(anchor_counts.select("anchor", n_salt_buckets))
        run_struct = F.struct("anchor", "n_parts", "first", "n_windows", "lead")
        candidates = runs.join(with_merge_hint(repeated_anchors), "anchor")
        candidates_by_chunk = store(
            candidates.groupBy(*_PIECE_KEY_COLUMNS).agg(
                F.collect_set(run_struct).alias("runs")
            )
        )

        start = F.col("start") + F.col("first")
        salt = F.pmod(
            F.xxhash64(*KEY_COLUMNS, start, F.lit(self.seed)), F.col("n_parts")
        )
        length = F.col("n_windows") + (self.window - 1)
        excerpts = (
            chunks.join(with_merge_hint(candidates_by_chunk), _PIECE_KEY_COLUMNS)
            .select(*_PIECE_KEY_COLUMNS, "data", F.inline("runs"))
            .select(
                *KEY_COLUMNS,
                start.alias("start"),
                F.substring("data", F.col("first") + 1, length).alias("data"),
                "lead",
                F.xxhash64("anchor", salt).alias("group"),
                (F.col("n_parts") > 1).alias("salted"),
            )
        )
        grouped = excerpts.repartition("group").sortWithinPartitions("group")
        local_repeats = runs.filter(F.isnull("anchor")).select(
            *KEY_COLUMNS, start, start + length, F.lit(None)
        )
        return grouped.mapInArrow(self._settle, _OUTCOMES_SCHEMA).union(local_repeats)

    def _find_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield runs of ``n_windows`` windows starting at ``first``, anchored at ``first + lead``.

        A row with a null anchor marks a span of windows repeated within their own chunk.
        """
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["data"], _PIECE_BYTES):
                chunks = batch[batch_slice]
                text, offsets = flatten_bytes(chunks["data"])
                hashed_text = _HashedText(text, self.seed)
                hashes = hashed_text.between(
                    np.s_[: len(text) - self.anchor + 1], np.s_[self.anchor :]
                )
                anchors = _sliding_argmin(hashes, self.window - self.anchor + 1)
                n_boundary_windows = np.full(len(chunks) - 1, self.window - 1)
                anchors[
                    expand_ranges(
                        offsets[1:-1] - n_boundary_windows, n_boundary_windows
                    )
                ] = -1
                run_starts = find_run_starts(anchors)
                in_chunk = anchors[run_starts] >= 0
                run_starts, run_lengths = (
                    run_starts[in_chunk],
                    np.diff(run_starts, append=len(anchors))[in_chunk],
                )
                chunk_indices = np.searchsorted(offsets, run_starts, "right") - 1
                is_new, spans = _find_local_repeats(
                    hashed_text,
                    run_starts,
                    run_starts + run_lengths + self.window - 1,
                    chunk_indices,
                )
                run_starts = np.append(run_starts[is_new], spans[:, 0])
                run_lengths = np.append(
                    run_lengths[is_new], spans[:, 1] - spans[:, 0] - self.window + 1
                )
                chunk_indices = np.searchsorted(offsets, run_starts, "right") - 1
                is_span = np.arange(len(run_starts)) >= is_new.sum()
                run_columns = {
                    "anchor": pa.array(
                        hashes[anchors[run_starts]].view(np.int64), mask=is_span
                    ),
                    "first": run_starts - offsets[chunk_indices],
                    "n_windows": run_lengths,
                    "lead": anchors[run_starts] - run_starts,
                }
                yield pa.record_batch(
                    {
                        name: chunks[name].take(chunk_indices)
                        for name in _PIECE_KEY_COLUMNS
                    }
                    | run_columns
                )

    def _settle(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for excerpts in rebatch_by_key(batches, "group"):
            text, offsets = flatten_bytes(excerpts["data"])
            prefix_lengths = excerpts["lead"].to_numpy()
            groups = excerpts["group"].to_numpy()
            is_salted = excerpts["salted"].to_numpy(zero_copy_only=False)
            anchors = offsets[:-1] + prefix_lengths
            suffix_lengths = offsets[1:] - anchors
            forward = sort_suffixes(text, anchors, suffix_lengths, groups)
            backward = sort_suffixes(
                text[::-1], len(text) - anchors, prefix_lengths, groups
            )

            repeated = _WindowSpans(len(prefix_lengths), self.window)
            pending = _WindowSpans(len(prefix_lengths), self.window)
            for n_before in range(self.window - self.anchor + 1):
                n_after = self.window - n_before
                rows = np.flatnonzero(
                    (prefix_lengths >= n_before) & (suffix_lengths >= n_after)
                )
                window_keys = forward.classes(n_after, rows) << 32 | backward.classes(
                    n_before, rows
                )
                order = np.argsort(window_keys, kind="stable")
                rows = rows[order]
                key_starts = find_run_starts(window_keys[order])
                key_counts = np.diff(key_starts, append=len(rows))
                repeated.cover(
                    rows[np.repeat(key_counts > 1, key_counts)],
                    prefix_lengths - n_before,
                )
                pending.cover(
                    rows[key_starts][is_salted[rows[key_starts]]],
                    prefix_lengths - n_before,
                )
            yield repeated.outcomes(excerpts, with_data=False)
            yield pending.outcomes(excerpts, with_data=True)


class _WindowSpans:
    """Tracks the byte range covered by the selected windows of each excerpt.

    Every window in an excerpt contains its anchor, so the windows overlap and the range has no gaps.
    """

    def __init__(self, n_excerpts: int, window: int):
        self._window = window
        self._start = np.full(n_excerpts, window)
        self._end = np.zeros(n_excerpts, np.int64)

    def cover(self, rows: np.ndarray, window_starts: np.ndarray) -> None:
        starts = window_starts[rows]
        self._start[rows] = np.minimum(self._start[rows], starts)
        self._end[rows] = np.maximum(self._end[rows], starts + self._window)

    def outcomes(self, excerpts: pa.RecordBatch, with_data: bool) -> pa.RecordBatch:
        rows = np.flatnonzero(self._end)
        selected = excerpts.take(rows)
        starts = self._start[rows]
        ends = self._end[rows]
        data = [None] * len(rows)
        if with_data:
            data = [
                excerpt[start:end]
                for excerpt, start, end in zip(
                    selected["data"].to_pylist(), starts, ends
                )
            ]
        base_offsets = selected["start"].to_numpy()
        span_columns = {
            "start": base_offsets + starts,
            "end": base_offsets + ends,
            "data": pa.array(data, pa.binary()),
        }
        return pa.record_batch(
            {name: selected[name] for name in KEY_COLUMNS} | span_columns
        )


def _find_repeated_spans(texts: DataFrame, search: _RepeatSearch) -> DataFrame:
    """Return possibly overlapping ``spans`` covering all repeats, for each text that has any."""
    spark = texts.sparkSession
    last_window_start = (F.length("data") - search.window).cast("long")
    chunk_starts = F.when(
        last_window_start >= 0,
        F.sequence(F.lit(0), last_window_start, F.lit(_PIECE_BYTES)),
    )
    chunk = F.substring("data", F.col("start") + 1, _PIECE_BYTES + search.window - 1)
    chunks = texts.withColumn("start", F.explode(chunk_starts)).select(
        *_PIECE_KEY_COLUMNS, chunk.alias("data")
    )
    span_dfs = []
    while True:
        with scratch_tables(spark) as store:
            result = snapshot(
                search.outcomes(chunks, store), bulk=True, n_open=F.count("data")
            )
        span_dfs.append(result.rows.filter(F.isnull("data")))
        if not result.totals["n_open"]:
            break
        chunks = result.rows.filter(F.isnotnull("data")).select(
            *_PIECE_KEY_COLUMNS, "data"
        )
        search = replace(search, anchor=search.window, seed=search.seed + 1)
    spans = F.collect_set(F.array("start", "end")).alias("spans")
    return checkpoint(
        reduce(DataFrame.union, span_dfs).groupBy(*KEY_COLUMNS).agg(spans)
    )


class _HashedText:
    """Computes 64-bit polynomial hashes of arbitrary substrings of ``text``."""

    def __init__(self, text: np.ndarray, seed: int):
        powers, self._inverses = _modular_powers(seed, 1 << len(text).bit_length())
        self.text = text
        self._prefixes = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * powers[: len(text)], out=self._prefixes[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]


def _find_local_repeats(
    hashed_text: _HashedText,
    starts: np.ndarray,
    ends: np.ndarray,
    chunk_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of runs new to their chunk, and spans covering duplicates and their originals.

    Consecutive runs that repeat at the same distance form one segment, verified byte for byte.
    """
    hashes = hashed_text.between(starts, ends)
    order = np.argsort(hashes, kind="stable")
    earlier, later = order[:-1], order[1:]
    is_match = (hashes[earlier] == hashes[later]) & (
        chunk_indices[earlier] == chunk_indices[later]
    )
    distances = np.zeros(len(starts), np.int64)
    distances[later[is_match]] = (starts[later] - starts[earlier])[is_match]

    boundaries = np.append(find_run_starts(distances), len(starts))
    is_new, spans = np.ones(len(starts), bool), []
    for segment in np.flatnonzero(distances[boundaries[:-1]]):
        first, stop = boundaries[segment : segment + 2]
        start, end, distance = starts[first], ends[stop - 1], distances[first]
        if np.array_equal(
            hashed_text.text[start:end],
            hashed_text.text[start - distance : end - distance],
        ):
            is_new[first:stop] = False
            spans += [(start - distance, end - distance), (start, end)]
    # Adjacent spans may be in different chunks; drop each last byte so only overlapping ones merge.
    merged = _merge_spans((start, end - 1) for start, end in spans)
    return is_new, np.array(merged, np.int64).reshape(-1, 2) + [0, 1]


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


@lru_cache(maxsize=8)
def _modular_powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(np.random.default_rng(seed).integers(2**63)) * 2 + 1
    powers = np.cumprod(np.full(size + 1, base, np.uint64))[1:]
    return powers, np.cumprod(np.full(size, pow(base, -1, 2**64), np.uint64))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    position_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & position_mask).view(np.int64)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, removed_spans = [], []
    for text, text_spans in zip(texts.fill_null(b""), spans):
        data, merged = text.as_py(), _merge_spans(text_spans.as_py() or [])
        boundaries = [0, *(offset for span in merged for offset in span), len(data)]
        cleaned_texts.append(
            b"".join(
                data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
        removed_spans.append(merged)
    columns = [
        pa.array(cleaned_texts, pa.binary()),
        pa.array(removed_spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["kept", "removed_spans"])

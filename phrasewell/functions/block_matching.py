"""Vectorized matching of many searches against one task's block of postings, using Arrow."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phrasewell.functions.ranges import each_in_ranges

_POSTINGS_PER_BATCH = 500_000
# Positions use 31 bits, so one shifted out of range cannot collide with another posting's.
_POSITION_SPAN = 2**32
_HIT_COLUMNS = ["doc_id", "word_tfs"]


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize postings to ``(block, packed)``: compressed columns, much smaller than rows."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _POSTINGS_PER_BATCH:
            yield from _pack_postings(pa.Table.from_batches(buffered))
            buffered, n_buffered = [], 0
    if n_buffered:
        yield from _pack_postings(pa.Table.from_batches(buffered))


def _pack_postings(postings: pa.Table) -> Iterator[pa.RecordBatch]:
    sorted_postings = postings.sort_by("block").combine_chunks()
    blocks, starts, sizes = np.unique(
        sorted_postings["block"], return_index=True, return_counts=True
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block, start, size in zip(blocks, starts, sizes):
        block_postings = sorted_postings.slice(start, size)
        terms, doc_ids, positions = (
            block_postings[name].combine_chunks()
            for name in ("term", "doc_id", "positions")
        )
        # Store list lengths instead of offsets, which compress poorly.
        columns = {
            "term": terms.dictionary_encode(),
            "doc_id": doc_ids.dictionary_encode(),
            "tf": positions.value_lengths().fill_null(0),
            "positions": positions.flatten(),
        }
        row = pa.table(
            {n: pa.ListArray.from_arrays([0, len(c)], c) for n, c in columns.items()}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
            writer.write_table(row)
        packed = [sink.getvalue().to_pybytes()]
        yield pa.record_batch(
            {"block": pa.array([block], pa.int32()), "packed": packed}
        )


class _PostingsBlock:
    """All postings of the query terms for a block of documents, sorted for binary search."""

    def __init__(self, payloads: list[pa.BinaryScalar]):
        rows = [
            pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
            for payload in payloads
        ]
        terms, doc_ids, tfs, positions = (
            pa.chunked_array([row[name].flatten() for row in rows]).combine_chunks()
            for name in ("term", "doc_id", "tf", "positions")
        )
        self.terms = terms.dictionary
        self.doc_ids = doc_ids.dictionary
        self._n_docs = len(self.doc_ids)
        tfs = tfs.to_numpy().astype(np.int64)
        posting_keys = terms.indices.to_numpy().astype(np.int64) * self._n_docs
        posting_keys += doc_ids.indices.to_numpy()
        order = np.argsort(posting_keys)
        position_keys = (
            np.repeat(np.argsort(order) * _POSITION_SPAN, tfs) + positions.to_numpy()
        )
        # Append a sentinel posting with no positions to represent lookup misses.
        self._cells = np.append(posting_keys[order], np.iinfo(np.int64).max)
        self._places = np.append(np.sort(position_keys), np.iinfo(np.int64).max)
        self.tfs = np.append(tfs[order], 0)
        self._first_places = np.cumsum(self.tfs) - self.tfs
        self._starts = np.searchsorted(
            self._cells, np.arange(len(self.terms) + 2) * self._n_docs
        )
        self.dfs = np.diff(self._starts)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Map words to term ids. Unknown words map to a sentinel term with no postings."""
        return (
            pc.index_in(words, self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
            .astype(np.int64)
        )

    def holders(self, term_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (index into ``term_ids``, document containing that term) pairs."""
        for term_idx, posting_idx in each_in_ranges(
            self._starts[term_ids], self.dfs[term_ids]
        ):
            yield term_idx, self._cells[posting_idx] % self._n_docs

    def postings(self, term_ids: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        """Return the posting index of each (term, document) pair, or the sentinel's if missing."""
        posting_keys = term_ids * self._n_docs + doc_idx
        posting_idx = np.searchsorted(self._cells, posting_keys)
        return np.where(
            self._cells[posting_idx] == posting_keys, posting_idx, len(self._cells) - 1
        )

    def positions(
        self, posting_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (index into ``posting_idx``, token position) pairs."""
        for parent_idx, position_idx in each_in_ranges(
            self._first_places[posting_idx], self.tfs[posting_idx]
        ):
            yield parent_idx, self._places[position_idx] % _POSITION_SPAN

    def stand_at(
        self, term_ids: np.ndarray, doc_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Check whether each term occurs at the given position in its document."""
        position_keys = self.postings(term_ids, doc_idx) * _POSITION_SPAN + positions
        return (
            self._places[np.searchsorted(self._places, position_keys)] == position_keys
        )


class _Phrases:
    """One nullable phrase per search, encoded as the block's term ids with the rarest first."""

    def __init__(self, block: _PostingsBlock, phrases: pa.ChunkedArray):
        word_lists = pc.split_pattern(phrases.combine_chunks(), " ")
        term_ids = block.numbers(word_lists.flatten())
        phrase_idx = word_lists.value_parent_indices().to_numpy()
        order = np.lexsort((block.dfs[term_ids], phrase_idx))
        self._block = block
        self._bounds = np.searchsorted(phrase_idx, np.arange(len(word_lists) + 1))
        self._terms, self._offsets = term_ids[order], order - self._bounds[phrase_idx]
        self.given = np.diff(self._bounds) > 0

    def occur(self, search_idx: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        """Check whether each document contains its search's phrase, anchored on the rarest term."""
        found = np.zeros(len(doc_idx), bool)
        anchors = self._bounds[search_idx]
        ends = self._bounds[search_idx + 1]
        for pair_idx, position in self._block.positions(
            self._block.postings(self._terms[anchors], doc_idx)
        ):
            start, term_idx = (
                position - self._offsets[anchors[pair_idx]],
                anchors[pair_idx] + 1,
            )
            while len(pair_idx):
                is_complete = term_idx == ends[pair_idx]
                found[pair_idx[is_complete]] = True
                pair_idx, start, term_idx = (
                    values[~is_complete] for values in (pair_idx, start, term_idx)
                )
                position = start + self._offsets[term_idx]
                is_match = self._block.stand_at(
                    self._terms[term_idx], doc_idx[pair_idx], position
                )
                pair_idx, start, term_idx = (
                    pair_idx[is_match],
                    start[is_match],
                    term_idx[is_match] + 1,
                )
        return found


def match_in_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(search, hits)`` with one ``(doc_id, word_tfs)`` per match. A search may span rows.

    The input holds all `pack_blocks` output for one block, plus search rows of ``(search,
    rarest_word, first_phrase, second_phrase, negated, terms)``, where ``terms`` lists the terms
    whose frequencies are returned.
    """
    payloads, search_batches = [], []
    for batch in batches:
        payloads += batch["packed"].drop_null()
        search_batches.append(batch.filter(batch["search"].is_valid()))
    if not sum(map(len, search_batches)):
        return
    block = _PostingsBlock(payloads)
    searches = pa.Table.from_batches(search_batches)
    first_phrases, second_phrases = (
        _Phrases(block, searches[f"{n}_phrase"]) for n in ("first", "second")
    )
    negated = searches["negated"].to_numpy()
    search_keys = searches["search"].combine_chunks()
    term_lists = searches["terms"].combine_chunks()
    term_ids = block.numbers(term_lists.flatten())
    n_terms = term_lists.value_lengths().to_numpy()
    term_offsets = np.cumsum(n_terms) - n_terms
    for search_idx, doc_idx in block.holders(
        block.numbers(searches["rarest_word"].combine_chunks())
    ):
        is_match = first_phrases.occur(search_idx, doc_idx)
        second_idx = np.flatnonzero(is_match & second_phrases.given[search_idx])
        is_match[second_idx] = (
            second_phrases.occur(search_idx[second_idx], doc_idx[second_idx])
            != negated[search_idx[second_idx]]
        )
        search_idx = search_idx[is_match]
        doc_idx = doc_idx[is_match]
        for hit_idx, term_idx in each_in_ranges(
            term_offsets[search_idx], n_terms[search_idx]
        ):
            tfs = block.tfs[
                block.postings(term_ids[term_idx], doc_idx[hit_idx])
            ].astype(np.int32)
            hit_idx, word_tfs = _group_by_key(hit_idx, pa.array(tfs))
            fields = [block.doc_ids.take(doc_idx[hit_idx]), word_tfs]
            matched_search_idx, hits = _group_by_key(
                search_idx[hit_idx], pa.StructArray.from_arrays(fields, _HIT_COLUMNS)
            )
            yield pa.record_batch(
                {"search": search_keys.take(matched_search_idx), "hits": hits}
            )


def _group_by_key(keys: np.ndarray, values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and the list of values for each. Keys must be sorted ascending."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    offsets = np.append(starts, len(keys)).astype(np.int32)
    return keys[starts], pa.ListArray.from_arrays(offsets, values)

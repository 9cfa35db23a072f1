"""Map rare spelling variants to frequent words at edit distance one.

A single edit changes a word's letter-count vector by a squared distance of at most two, and its
length by at most one. Each *block* therefore holds words of one length plus those one character
shorter. Gram matrices of the letter counts give all pairwise distances in a block, and only
candidate pairs within a squared distance of two are verified.

Oversized blocks are split to bound the work per task. A pair's edit falls in one half of the
remaining position range, and both words match outside that half, so the text outside it becomes
the new blocking key. No pairs are lost, and each is counted only in the block containing its edit.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.llm.batches import rebatch_by_key
from phrasewell.llm.corpus import text_or_empty
from phrasewell.llm.letter_counts import find_neighbour_pairs
from phrasewell.scale.scratch import ScratchStore, scratch_tables
from phrasewell.scale.snapshots import checkpoint, with_merge_hint, snapshot

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_FREQUENCY_SORT_KEYS = [("n", "descending"), ("word", "ascending")]
_NEIGHBOURS_SCHEMA = "word string, n_near long, form string, form_n long"


def letter_runs(
    text: Column, min_length: int = 1, letters: str = LATIN_LETTERS
) -> Column:
    """Extract the maximal runs of at least ``min_length`` letters from a text."""
    return F.regexp_extract_all(text, F.lit(f"[{letters}]{{{min_length},}}+"), 0)


def ascii_lower(word: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    lowercased = F.translate(word, ascii_uppercase, ascii_lowercase)
    return F.when(word.rlike("[A-Z]"), lowercased).otherwise(word)


def group_spellings(
    occurrences: DataFrame,
    word_col: str = "word",
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    block_words: int = 2048,
) -> DataFrame:
    """Return one row per distinct ``word`` with its frequency and canonical spelling.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    ``n`` is the word's frequency and ``n_near`` its number of neighbours: words that differ by one
    inserted, deleted or substituted code point. ``form`` is the most frequent neighbour and
    ``form_n`` its frequency, provided that is at least ``dominance`` times ``n``; otherwise both
    are null. Ties are broken by code-point order. ``root`` is the end of the ``form`` chain, which
    may be the word itself. ``block_words`` limits the block size and does not affect the result.

    Null and empty words are ignored, words are never truncated, and duplicate rows count as
    separate occurrences. Other columns are not read, and empty input produces empty output.
    """
    if min_length < 1 or dominance <= 1 or block_words < 1:
        raise ValueError(
            "min_length and block_words must be positive, and dominance above 1"
        )
    words = occurrences.select(text_or_empty(word_col).alias("word"))
    word_counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .count()
        .toDF("word", "n")
    )
    with scratch_tables(occurrences.sparkSession) as store:
        vocabulary = store(word_counts.filter(F.col("n") >= min_count))
        block_members = _assign_blocks(vocabulary, block_words, store)
        sorted_members = block_members.repartition("block").sortWithinPartitions(
            "block", "shortfall"
        )
        block_stats = sorted_members.mapInArrow(
            partial(_summarise_neighbours, dominance), _NEIGHBOURS_SCHEMA
        )
        form_sort_key = F.when(F.isnotnull("form"), F.struct(-F.col("form_n"), "form"))
        totals = block_stats.groupBy("word").agg(
            F.sum("n_near"), F.min(form_sort_key)["form"], F.max("form_n")
        )
        neighbour_stats = store(totals.toDF(*block_stats.columns))
        roots = _resolve_roots(
            neighbour_stats.filter(F.isnotnull("form")).selectExpr(
                "word", "form AS root"
            )
        )
        with_neighbours = vocabulary.join(
            with_merge_hint(neighbour_stats), "word", "left"
        )
        return checkpoint(
            with_neighbours.join(with_merge_hint(roots), "word", "left").selectExpr(
                "word",
                "form",
                "nvl(root, word) AS root",
                "n",
                "nvl(n_near, 0) AS n_near",
                "form_n",
            )
        )


def _assign_blocks(
    vocabulary: DataFrame, max_block_size: int, store: ScratchStore
) -> DataFrame:
    """Assign each word to every ``block`` in which it may have a neighbour.

    Words in a block have length ``size - shortfall`` and match outside positions ``[first, end)``.
    Once a single position remains, the alphabet size bounds the block size.
    """
    rows = vocabulary.withColumn("shortfall", F.explode(F.lit([0, 1])))
    rows = rows.selectExpr(
        "*", "length(word) + shortfall AS size", "0 AS first", "size AS end"
    )
    block_key = F.expr(
        "xxhash64(size, first, end, left(word, first), right(word, size - end))"
    )
    split_expr = "stack(2, first, middle, middle, end) AS (first, end)"
    assigned_dfs = []
    while True:
        rows = rows.withColumn("block", block_key)
        block_sizes = rows.filter("end - first > 1").groupBy("block").count()
        oversized_blocks = snapshot(
            block_sizes.filter(F.col("count") > max_block_size).select("block")
        )
        if not oversized_blocks.n_rows:
            return reduce(DataFrame.unionByName, assigned_dfs, rows)
        assigned_dfs.append(rows.join(oversized_blocks.lookup, "block", "left_anti"))
        rows = store(
            rows.join(oversized_blocks.lookup, "block", "left_semi").drop("block")
        )
        rows = rows.selectExpr("*", "(first + end) >> 1 AS middle")
        rows = rows.selectExpr("word", "n", "shortfall", "size", split_expr)


def _summarise_neighbours(
    dominance: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and dominant spelling of each word with neighbours in its block."""
    for batch in rebatch_by_key(batches, "block"):
        blocks, shortfall, first, end, n = (
            batch[name].to_numpy()
            for name in ("block", "shortfall", "first", "end", "n")
        )
        frequency_order = pc.sort_indices(batch, _FREQUENCY_SORT_KEYS).to_numpy()
        ranks = np.argsort(frequency_order)
        n_neighbours = np.zeros(len(n), np.int64)
        best_ranks = np.full(len(n), len(n))
        for a, b, edit_positions in find_neighbour_pairs(
            batch["word"], blocks, shortfall == 0
        ):
            in_range = (first[a] <= edit_positions) & (edit_positions < end[a])
            for word_rows, neighbour_rows in (
                (a[in_range], b[in_range]),
                (b[in_range], a[in_range]),
            ):
                np.add.at(n_neighbours, word_rows, 1)
                np.minimum.at(best_ranks, word_rows, ranks[neighbour_rows])
        rows = np.flatnonzero(n_neighbours)
        form_rows = frequency_order[best_ranks[rows]]
        form_rows = pa.array(form_rows, mask=n[form_rows] < dominance * n[rows])
        word_columns = {"word": batch["word"].take(rows), "n_near": n_neighbours[rows]}
        form_columns = {
            "form": batch["word"].take(form_rows),
            "form_n": batch["n"].take(form_rows),
        }
        yield pa.record_batch(word_columns | form_columns)


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``root`` by pointer jumping. Counts increase along a chain, ruling out cycles."""
    while True:
        next_hops = edges.selectExpr("word AS root", "root AS further")
        joined = edges.join(with_merge_hint(next_hops), "root", "left")
        result = snapshot(
            joined, bulk=True, n_moved=F.count("further")
        ).for_next_iteration()
        edges = result.rows.selectExpr("word", "nvl(further, root) AS root")
        if not result.totals["n_moved"]:
            return edges

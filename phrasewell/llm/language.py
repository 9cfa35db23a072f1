"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed. Each longer context emits an escape, whose count is the number of
distinct bytes seen there (method C), and those bytes are excluded from shorter contexts. The model
is static, so a byte's cost depends only on the few preceding bytes. A text is assigned to the
language that encodes it in the fewest bits (Teahan and Harper, 2003).

A *gram* packs a byte and its context into one integer. Each byte is stored as its value plus one in
nine bits, with the last byte least significant. Grams near the start of a text are shorter. A
gram's *branch* is its second-to-last symbol, or 0 for the root. Encoding a gram needs only its
branch and the root, so trees too large to broadcast are applied a few branches at a time and the
code lengths are summed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell import session
from phrasewell.llm.batches import (
    slice_by_bytes,
    flatten_bytes,
    find_run_starts,
    segment_sums,
    make_text_udf,
)
from phrasewell.llm.corpus import (
    with_derived_columns,
    quoted_col,
    text_or_empty,
    unpack_row_struct,
    row_struct,
)
from phrasewell.scale.snapshots import checkpoint, with_merge_hint, snapshot

UNDETERMINED = "und"

_BITS_PER_SYMBOL = 9
_SLICE_BYTES = 2**21
_NGRAMS_SCHEMA = "lang string, gram long, count long"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

# Maps each language in a block to a contiguous range of its branches.
ModelBlock = dict[str, range]


class ContextTree:
    """N-gram counts of all orders for one language. Every gram's suffixes must be included."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        self._grams = grams[order]
        self._counts = counts[order]
        starts = find_run_starts(self._grams >> _BITS_PER_SYMBOL)
        self._contexts = self._grams[starts] >> _BITS_PER_SYMBOL
        self._totals = np.add.reduceat(self._counts, starts)
        self._n_symbols = np.diff(starts, append=len(grams))
        # For exclusion, sum the counts that each context's bytes have in the next shorter context.
        masks = (1 << _BITS_PER_SYMBOL * np.arange(7)) - 1
        suffixes = self._grams & masks[np.searchsorted(masks, self._grams) - 1]
        self._totals_below = np.add.reduceat(self._count(suffixes), starts)

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each gram."""
        bits = np.zeros(len(grams))
        is_pending = np.ones(len(grams), bool)
        excluded_total, n_excluded = np.zeros((2, len(grams)), np.int64)
        for depth in range(order, -1, -1):
            rows = np.flatnonzero(is_pending & (grams >> _BITS_PER_SYMBOL * depth > 0))
            suffixes = grams[rows] & _symbol_mask(depth + 1)
            nodes, found = _lookup_sorted(self._contexts, suffixes >> _BITS_PER_SYMBOL)
            rows = rows[found]
            nodes = nodes[found]
            counts = self._count(suffixes[found])
            escape_count = self._n_symbols[nodes] - n_excluded[rows]
            total = self._totals[nodes] - excluded_total[rows] + escape_count
            frequency = np.where(counts > 0, counts, escape_count)
            bits[rows] += np.log2(np.maximum(total, 1) / np.maximum(frequency, 1))
            is_pending[rows] = counts == 0
            excluded_total[rows] = self._totals_below[nodes]
            n_excluded[rows] = self._n_symbols[nodes]
        bits[is_pending] += np.log2(256 - n_excluded[is_pending])
        return bits

    def _count(self, grams: np.ndarray) -> np.ndarray:
        indices, found = _lookup_sorted(self._grams, grams)
        return np.where(found, self._counts[indices], 0)


@dataclass(frozen=True)
class LanguageModels:
    """One tree per language, in alphabetical order, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(
        self, texts: pa.Array, block: ModelBlock | None = None
    ) -> np.ndarray:
        """Return bits per text (rows) and language (columns), limited to ``block`` if given."""
        grams, offsets = _grams(texts, self.order)
        encoded = pa.array(grams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        bits = np.empty((len(texts), len(self.trees)))
        for column, (lang, tree) in enumerate(self.trees.items()):
            gram_bits = tree.code_lengths(distinct, self.order)
            if block:
                gram_bits *= np.isin(
                    distinct >> _BITS_PER_SYMBOL & _symbol_mask(1), block[lang]
                )
            bits[:, column] = segment_sums(gram_bits.take(indices), offsets)
        return bits


@dataclass(frozen=True)
class StoredLanguageModels:
    """Context trees with ``nodes`` on shared storage and branches partitioned into ``blocks``."""

    order: int
    nodes: DataFrame
    blocks: list[ModelBlock]

    def load(self, block: ModelBlock) -> LanguageModels:
        """Load a block's branches along with the root of each of its languages."""
        ranges = [
            (lang, branches.start, branches.stop) for lang, branches in block.items()
        ]
        ranges_df = self.nodes.sparkSession.createDataFrame(
            ranges, "lang string, start int, stop int"
        )
        nodes = self.nodes.join(F.broadcast(ranges_df), "lang")
        return _load_models(
            nodes.where("branch = 0 OR branch >= start AND branch < stop"), self.order
        )


def train_language_models(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 3,
    max_nodes: int = 2_000_000,
) -> LanguageModels | StoredLanguageModels:
    """Train PPM models by counting byte n-grams in every row with both a text and a language.

    No counts are pruned. ``max_nodes`` limits how many are broadcast at once, unless a single
    branch exceeds it. It does not affect the result, but scoring takes one pass over the texts per
    block. Duplicate rows are counted each time.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    session.prepare(docs.sparkSession)
    df = docs.select(quoted_col(lang_col).cast("string"), text_or_empty(text_col)).toDF(
        "lang", "text"
    )
    max_order_df = df.dropna().mapInArrow(partial(_count_ngrams, order), _NGRAMS_SCHEMA)
    suffixes = [
        F.col("gram").bitwiseAND(_symbol_mask(length)) for length in range(1, order + 2)
    ]
    all_orders_df = max_order_df.withColumn(
        "gram", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    counts = all_orders_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    nodes = snapshot(counts, bulk=True)
    if nodes.n_rows <= max_nodes:
        return _load_models(nodes.rows, order)
    nodes_df = nodes.rows.withColumn(
        "branch", F.shiftright("gram", _BITS_PER_SYMBOL).bitwiseAND(_symbol_mask(1))
    )
    return StoredLanguageModels(
        order, nodes_df, _assign_branches_to_blocks(nodes_df, max_nodes)
    )


def identify_languages(
    docs: DataFrame,
    models: LanguageModels | StoredLanguageModels,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and its ``bits_per_byte``.

    Predictions use every byte of the text and no other column. Ties are broken alphabetically.
    If a text is null or has no letters, or no language was trained, the result is ``und`` with a
    score of 0 and null ``bits_per_byte``. All rows are preserved, including duplicates; empty
    input produces empty output.
    """
    if isinstance(models, StoredLanguageModels):
        return _identify_in_blocks(docs, models, text_col)
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    predict_udf = make_text_udf(
        lambda texts: _predict(models_bc.value, texts), _PREDICTION_SCHEMA, _SLICE_BYTES
    )
    return with_derived_columns(docs, predict_udf, text_or_empty(text_col))


def _predict(models: LanguageModels, texts: pa.Array) -> pa.Array:
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.full(len(texts), np.nan)
    rows = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
    if models.trees and len(rows):
        valid_texts = texts.take(rows)
        bits = models.code_lengths(valid_texts)
        min_bits = bits.min(axis=1)
        langs[rows] = np.array(list(models.trees), object)[bits.argmin(axis=1)]
        scores[rows] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[rows] = min_bits / pc.binary_length(valid_texts).to_numpy()
    columns = [
        pa.array(langs, pa.string()),
        scores,
        pa.array(bits_per_byte, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])


def _identify_in_blocks(
    docs: DataFrame, models: StoredLanguageModels, text_col: str
) -> DataFrame:
    """Compute the same prediction as `_predict` by summing code lengths across blocks."""
    text = text_or_empty(text_col)
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    texts = docs.select(digest, text.alias("text"))
    partials_df = reduce(
        DataFrame.union, (_score_block(texts, models, block) for block in models.blocks)
    )
    # Sum in a deterministic order so floating-point rounding does not break ties.
    total = F.aggregate(
        F.sort_array(F.collect_list("bits")), F.lit(0.0), lambda acc, x: acc + x
    )
    totals_df = partials_df.groupBy("digest", "lang").agg(total.alias("bits"))
    ranking = F.sort_array(F.collect_list(F.struct("bits", "lang"))).alias("ranking")
    df = docs.select(
        row_struct().alias("row"), digest, F.octet_length(text).alias("n_bytes")
    )
    ranked_df = df.join(
        with_merge_hint(totals_df.groupBy("digest").agg(ranking)), "digest", "left"
    )
    best = F.col("ranking")[0]
    normalizer = F.aggregate(
        "ranking", F.lit(0.0), lambda acc, x: acc + 2 ** (best.bits - x.bits)
    )
    return unpack_row_struct(
        ranked_df,
        lang_pred=F.coalesce(best.lang, F.lit(UNDETERMINED)),
        score=F.coalesce(1 / normalizer, F.lit(0.0)),
        bits_per_byte=F.try_divide(best.bits, "n_bytes"),
    )


def _score_block(
    texts: DataFrame, models: StoredLanguageModels, block: ModelBlock
) -> DataFrame:
    """Return a block's partial code lengths as ``(digest, lang, bits)`` for texts with letters."""
    models_bc = texts.sparkSession.sparkContext.broadcast(models.load(block))

    def score_batch(batch: pa.Array) -> pa.Array:
        bits = models_bc.value.code_lengths(batch, block)
        langs = pa.array(list(models_bc.value.trees) * len(batch), pa.string())
        entries = pa.StructArray.from_arrays([langs, bits.ravel()], ["lang", "bits"])
        offsets = pa.array(np.arange(len(batch) + 1) * len(block), pa.int32())
        has_no_letters = pc.invert(pc.match_substring_regex(batch, r"\p{L}"))
        return pa.ListArray.from_arrays(offsets, entries, mask=has_no_letters)

    score_udf = make_text_udf(
        score_batch, "array<struct<lang: string, bits: double>>", _SLICE_BYTES
    )
    scores_df = texts.select("digest", F.inline(score_udf("text"))).dropDuplicates(
        ["digest", "lang"]
    )
    checkpointed_df = checkpoint(scores_df)
    models_bc.destroy()
    return checkpointed_df


def _load_models(nodes: DataFrame, order: int) -> LanguageModels:
    nodes_pdf = nodes.select("lang", "gram", "count").toArrow().to_pandas()
    trees = {
        lang: ContextTree(group["gram"].to_numpy(), group["count"].to_numpy())
        for lang, group in nodes_pdf.groupby("lang")
    }
    return LanguageModels(order, trees)


def _assign_branches_to_blocks(nodes: DataFrame, max_nodes: int) -> list[ModelBlock]:
    """Bin-pack every language's branches into blocks, so small languages share a block."""
    sizes = F.map_from_entries(F.collect_list(F.struct("branch", "count")))
    languages = (
        nodes.groupBy("lang", "branch").count().groupBy("lang").agg(sizes).collect()
    )
    blocks, remaining_capacity = [], 0
    for lang, branch_sizes in sorted(languages):
        for branches, size in _split_branch_ranges(branch_sizes, max_nodes):
            if size > remaining_capacity:
                blocks.append({})
                remaining_capacity = max_nodes
            blocks[-1][lang] = branches
            remaining_capacity -= size
    return blocks


def _split_branch_ranges(
    sizes: dict[int, int], max_nodes: int
) -> Iterator[tuple[range, int]]:
    """Yield the longest branch ranges that fit in ``max_nodes``, with sizes including the root."""
    start, size = 0, sizes[0]
    for branch in sorted(sizes)[1:]:
        if size > sizes[0] and size + sizes[branch] > max_nodes:
            yield range(start, branch), size
            start, size = branch, sizes[0]
        size += sizes[branch]
    yield range(start, 1 << _BITS_PER_SYMBOL), size


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slice_by_bytes(texts, _SLICE_BYTES):
                grams, counts = (
                    pa.array(_grams(texts[chunk], order)[0]).value_counts().flatten()
                )
                langs = pa.repeat(lang, len(grams))
                yield pa.record_batch({"lang": langs, "gram": grams, "count": counts})


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram ending at each byte, and the offsets of the text boundaries."""
    data, offsets = flatten_bytes(texts)
    symbols = np.pad(data.astype(np.uint16) + 1, (order, 0))
    grams = np.zeros(len(data), np.int64)
    for shift in range(order + 1):
        grams <<= _BITS_PER_SYMBOL
        grams |= symbols[shift : shift + len(data)]
    for position in range(order):
        grams[offsets[:-1][np.diff(offsets) > position] + position] &= _symbol_mask(
            position + 1
        )
    return grams, offsets


def _symbol_mask(n_symbols: int) -> int:
    return (1 << _BITS_PER_SYMBOL * n_symbols) - 1


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values

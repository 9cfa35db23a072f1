"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. Pieces are placed longest
first, each into the open sequence that it fits most tightly. If none has room, a new sequence is
opened at the length with the lowest cost per expected token. Finally, every sequence is
downsized to the cheapest length that holds its contents (Friesen and Langston, "Variable Sized
Bin Packing", 1986).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.llm.corpus import quoted_col
from phrasewell.scale.ranking import number_rows
from phrasewell.scale.snapshots import snapshot

_PLACEMENTS_SCHEMA = "sequence_id long, capacity long, position long, doc_id long, doc_offset long, n_tokens long"


class Slot(NamedTuple):
    """The placement of a piece: its ``position`` in a ``sequence`` of ``capacity`` tokens."""

    sequence: int
    capacity: int
    position: int


def compute_sequence_costs(
    lengths: Iterable[int], overhead: float = 64, attention_parity: float = 24_576
) -> dict[int, float]:
    """Return the cost of each length: its tokens, a fixed overhead and a quadratic attention term.

    At ``attention_parity`` tokens, attention costs as much as the rest of the computation; for a
    transformer that is about six times its hidden size.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float],
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Pack all document tokens into sequences; ``costs`` maps each allowed length to its cost.

    Returns one row per piece: the ``n_tokens`` from ``doc_offset`` of ``doc_id`` are placed at
    ``position`` in the sequence ``sequence_id``, whose length is ``capacity``. Pieces are sorted
    by length and assigned round-robin to shards of at most ``shard_pieces``, so that shards have
    similar length distributions. Each shard is packed independently. Sequence ids are unique but
    not consecutive.

    A null or non-positive length produces no piece. Ties are broken by id and offset, so the
    result does not depend on partitioning. Null ids and duplicate rows are packed like any others.
    Other columns are not read, and empty input gives empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "costs must price at least one length, and lengths must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    doc_lengths = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        quoted_col(length_col).cast("long").alias("length"),
    )
    length = F.col("length")
    offsets = F.when(length > 0, F.sequence(F.lit(0), length - 1, F.lit(max_length)))
    split_docs = doc_lengths.withColumn("doc_offset", F.explode(offsets))
    n_tokens = F.least(length - F.col("doc_offset"), F.lit(max_length)).alias(
        "n_tokens"
    )
    pieces = snapshot(split_docs.select("doc_id", "doc_offset", n_tokens), bulk=True)
    n_shards = max(1, -(-pieces.n_rows // shard_pieces))
    ranked = number_rows(
        pieces.rows, [F.desc("n_tokens"), "doc_id", "doc_offset"], "rank"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        sequences, capacities, positions = zip(
            *best_fit_decreasing(shard["n_tokens"].to_pylist(), costs)
        )
        first_id = shard["shard"][0].as_py() * shard_pieces
        ids = [first_id + sequence for sequence in sequences]
        placement_columns = {
            "sequence_id": ids,
            "capacity": capacities,
            "position": positions,
        }
        piece_columns = {
            name: shard[name] for name in ("doc_id", "doc_offset", "n_tokens")
        }
        return pa.table(placement_columns | piece_columns)

    sharded = ranked.withColumn("shard", F.col("rank") % n_shards)
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENTS_SCHEMA)


def best_fit_decreasing(sizes: Sequence[int], costs: Mapping[int, float]) -> list[Slot]:
    """Assign a slot to each of ``sizes``, which must be descending and fit the maximum length."""
    ascending_sizes = sizes[::-1]
    prefix_sums = list(accumulate(ascending_sizes, initial=0))
    gaps: list[tuple[int, int]] = []
    used_tokens, placements, free_space = [], [], 0

    def estimate_cost_per_token(capacity: int, size: int, n_remaining: int) -> float:
        # The next pieces are about as long as this one. The space they leave is filled only if
        # there are more small pieces than the open sequences have room for.
        remainder = capacity % size
        surplus = prefix_sums[bisect_right(ascending_sizes, remainder)] - free_space
        expected_tokens = capacity - remainder + min(remainder, max(surplus, 0))
        return costs[capacity] / min(expected_tokens, prefix_sums[n_remaining])

    for n_remaining, size in zip(range(len(sizes), 0, -1), sizes):
        best_fit_index = bisect_left(gaps, (size, 0))
        if best_fit_index < len(gaps):
            gap, sequence = gaps.pop(best_fit_index)
        else:
            candidates = (
                (estimate_cost_per_token(c, size, n_remaining), c)
                for c in costs
                if c >= size
            )
            gap, sequence = min(candidates)[1], len(used_tokens)
            used_tokens.append(0)
            free_space += gap
        placements.append((sequence, used_tokens[sequence]))
        used_tokens[sequence] += size
        free_space -= size
        if gap > size:
            insort(gaps, (gap - size, sequence))

    capacities = [
        min((costs[c], c) for c in costs if c >= used)[1] for used in used_tokens
    ]
    return [
        Slot(sequence, capacities[sequence], position)
        for sequence, position in placements
    ]

"""Bucket 64-bit fingerprints into size-bounded cells for Hamming distance search."""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.scale.scratch import ScratchStore
from phrasewell.scale.snapshots import snapshot


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def assign_pigeonhole_cells(
    fingerprints: DataFrame, max_distance: int, capacity: int, store: ScratchStore
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows where any pair within ``max_distance`` shares a cell.

    By the pigeonhole principle, such a pair matches on at least one of ``max_distance + 1`` bit
    blocks, so a cell is keyed by a block and its value. The same applies to a cell's remaining
    bits, so cells larger than ``capacity`` are repeatedly split on those bits until all fit.
    ``fingerprints`` must be distinct and should be materialized, since it is read more than once.
    """
    if not 0 <= max_distance < 64 or capacity < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and 2 ** max_distance must fit a cell"
        )
    df = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, assigned_dfs = [0], []
    while True:
        masks_json = json.dumps(
            {mask: _extend_mask_by_block(mask, max_distance + 1) for mask in masks}
        )
        next_masks = F.from_json(F.lit(masks_json), "map<string, array<long>>")[
            F.expr("string(mask)")
        ]
        cell = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        df = df.select("fingerprint", F.explode(next_masks).alias("mask")).withColumn(
            "cell", cell
        )
        sizes = df.groupBy("cell", "mask").count()
        oversized = snapshot(
            sizes.filter(F.col("count") > capacity), masks=F.collect_set("mask")
        )
        if not oversized.n_rows:
            return reduce(DataFrame.unionByName, assigned_dfs, df).select(
                "cell", "fingerprint"
            )
        assigned_dfs.append(df.join(oversized.lookup, "cell", "left_anti"))
        df = store(
            df.join(oversized.lookup, "cell", "left_semi").drop("cell").distinct()
        )
        masks = oversized.totals["masks"]


def _extend_mask_by_block(mask: int, n_blocks: int) -> list[int]:
    """Return ``mask`` extended by each block of its unset bits, as signed 64-bit integers."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = (
        sum(1 << bit for bit in unset_bits[block::n_blocks])
        for block in range(n_blocks)
    )
    return [((mask | block) + 2**63) % 2**64 - 2**63 for block in blocks]

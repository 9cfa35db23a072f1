"""Similarity join of lines on SimHash blocks that avoids all-pairs comparison in hot cells."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.llm.hamming import hamming_distance
from phrasewell.llm.line_blocks import Blocks, size_blocks
from phrasewell.llm.line_simhash import compute_simhashes
from phrasewell.scale.scratch import ScratchStore
from phrasewell.scale.snapshots import Snapshot, with_merge_hint, snapshot
from phrasewell.scale.tiles import tiled_join
from phrasewell.session import default_settings

PAIR_COLUMNS = ["form", "other_form"]

_MASKS_PER_PASS = 60
# Lets Spark collect sorted cells in one step, without serialising each cell in between.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}
_FULL_CELL_SAMPLE_SIZE = 64
# Widening a block by this many bits makes chance collisions between lines negligible.
_LEADER_BITS = 15


class SimilarLineSearch:
    """Finds the pairs of ``forms`` whose SimHashes are close in Hamming distance.

    ``forms`` is a materialised table of distinct ``normalised`` lines, each with its ``length``
    and an opaque numeric id, ``form``. A cell (hash bucket) is *hot*, or crowded, if it has more
    than about ``capacity`` members.
    """

    def __init__(
        self,
        forms: DataFrame,
        similarity: float,
        recall: float,
        capacity: int,
        store: ScratchStore,
    ):
        length_bucket_counts = forms.groupBy(F.floor(F.log(1.5, "length"))).count()
        n_forms, max_bucket_size = (
            length_bucket_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        self._kinds = size_blocks(similarity, recall, max_bucket_size)
        self._store = store
        self._prints = store(compute_simhashes(forms, n_forms))
        self._crowded = snapshot(self._crowded_cells(capacity))

    def with_leaders(self) -> DataFrame:
        """Pair each form with a few cell leaders (lowest form ids) to pre-cluster hot cells."""
        pairs = [self._in_wide_blocks(blocks) for blocks in self._kinds]
        if self._crowded.n_rows:
            leaders = self._crowded.rows.join(
                with_merge_hint(rename_as_other(self._prints)), "other_form"
            )
            hot_cells = snapshot(leaders)
            pairs += [
                self._in_crowded_cells(blocks, hot_cells) for blocks in self._kinds
            ]
        return self._store(reduce(DataFrame.union, pairs).distinct())

    def across_groups(self, groups: DataFrame) -> DataFrame:
        """Return every close pair that spans two ``groups``, with its normalised Hamming distance.

        The search cannot be reused after this call. Each pass joins a subset of the blocks and
        releases its disk space before the next one starts.
        """
        grouped_hashes = self._store(self._prints.join(with_merge_hint(groups), "form"))
        self._store.release(self._prints)
        hot_cells = self._crowded
        if hot_cells.n_rows:
            leader_groups = hot_cells.rows.join(
                with_merge_hint(rename_as_other(groups)), "other_form"
            )
            hot_cells = snapshot(
                leader_groups.select(
                    "cell", F.col("other_group").alias("leading_group")
                )
            )
        pass_results = [
            self._join(members, hot_cells, blocks)
            for blocks in self._kinds
            for members in _iter_block_passes(grouped_hashes, blocks)
        ]
        by_pair = reduce(DataFrame.union, pass_results).groupBy(
            *PAIR_COLUMNS, "group", "other_group"
        )
        pairs = self._store(by_pair.agg(F.min("distance").alias("distance")))
        self._store.release(grouped_hashes, *pass_results)
        return pairs

    def _crowded_cells(self, capacity: int) -> DataFrame:
        """Find each hot ``cell`` and its leader. Sampling is safe: this only affects the plan."""
        sample_modulus = max(capacity // _FULL_CELL_SAMPLE_SIZE, 1)
        sample = self._prints.filter(
            F.pmod(F.xxhash64("form"), F.lit(sample_modulus)) == 0
        )
        members = (
            blocks.members(sample, blocks.numbers, blocks.masks)
            for blocks in self._kinds
        )
        return _leaders(reduce(DataFrame.union, members), capacity // sample_modulus)

    def _in_wide_blocks(self, blocks: Blocks) -> DataFrame:
        lines = self._prints.select("form", "length", *blocks.bits)
        mask = (1 << blocks.width + _LEADER_BITS) - 1
        cell_exprs = (
            f"xxhash64({n}, bits_{n} & {mask}, int(ln(length)))"
            for n in blocks.numbers[:2]
        )
        members = lines.selectExpr(
            "form", f"explode(array({', '.join(cell_exprs)})) AS cell"
        )
        pairs = members.join(with_merge_hint(_leaders(members, 1)), "cell").filter(
            "form != other_form"
        )
        candidates = pairs.join(with_merge_hint(lines), "form").join(
            with_merge_hint(rename_as_other(lines)), "other_form"
        )
        return candidates.filter(blocks.close()).select(*PAIR_COLUMNS)

    def _in_crowded_cells(self, blocks: Blocks, hot_cells: Snapshot) -> DataFrame:
        members = blocks.members(self._prints, blocks.numbers, blocks.masks)
        leader_pairs = (
            members.join(hot_cells.lookup, "cell")
            .filter(blocks.close())
            .filter("form != other_form")
        )
        return leader_pairs.groupBy("form").agg(
            F.min_by("other_form", blocks.distance())
        )

    def _join(
        self, members: DataFrame, hot_cells: Snapshot, blocks: Blocks
    ) -> DataFrame:
        """Run one pass. Hot cells use a tiled join that skips pairs within the leader's group."""
        candidate_dfs, hot_member_dfs = [], []
        if hot_cells.n_rows:
            hot_member_dfs.append(self._store(members.join(hot_cells.lookup, "cell")))
            non_leading_members = hot_member_dfs[0].filter("group != leading_group")
            all_hot_members = rename_as_other(hot_member_dfs[0]).withColumnRenamed(
                "other_cell", "cell"
            )
            candidate_dfs.append(
                tiled_join(non_leading_members, all_hot_members, "cell")
            )
            members = members.join(hot_cells.lookup, "cell", "left_anti")
        candidate_dfs.append(_find_small_cell_candidates(members, blocks))
        pairs = reduce(
            DataFrame.union, (_filter_close_pairs(df, blocks) for df in candidate_dfs)
        )
        with default_settings(pairs.sparkSession, _SORT_AGGREGATE_CONF):
            stored_pairs = self._store(pairs.distinct())
        self._store.release(*hot_member_dfs)
        return stored_pairs


def rename_as_other(df: DataFrame) -> DataFrame:
    """Prefix every column with ``other_``, for use as the right side of a pair."""
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _leaders(members: DataFrame, size_threshold: int) -> DataFrame:
    """Return each ``cell`` above ``size_threshold``, with its lowest form id as ``other_form``."""
    leader = F.min("form").alias("other_form")
    cell_sizes = members.groupBy("cell").agg(leader, F.count("*").alias("size"))
    return cell_sizes.filter(F.col("size") > size_threshold).drop("size")


def _iter_block_passes(
    grouped_hashes: DataFrame, blocks: Blocks
) -> Iterator[DataFrame]:
    """Yield cell members for each batch of blocks, with the blocking SimHash rotated to the end."""
    base_columns = ["cell", "form", "group", "length"]
    for rotation, hash_id in enumerate(blocks.numbers, 1):
        rotated_columns = blocks.bits[rotation:] + blocks.bits[:rotation]
        for start in range(0, len(blocks.masks), _MASKS_PER_PASS):
            members = blocks.members(
                grouped_hashes, [hash_id], blocks.masks[start:][:_MASKS_PER_PASS]
            )
            yield members.select(*base_columns, *rotated_columns).toDF(
                *base_columns, *blocks.bits
            )


def _find_small_cell_candidates(members: DataFrame, blocks: Blocks) -> DataFrame:
    """Return the pairs within each cell whose first two SimHashes are close.

    Scanning an array with one hash per member is much cheaper per pair than a join.
    """
    line_columns, (first_hash, second_hash) = (
        members.drop("cell").columns,
        blocks.bits[:2],
    )
    by_cell = members.repartition("cell").sortWithinPartitions("cell").groupBy("cell")
    preceding_hashes = F.posexplode(F.slice("firsts", 1, F.col("seat"))).alias(
        "other_seat", "other_first"
    )
    first_distance = hamming_distance("first", "other_first")
    combined_distance = first_distance + F.expr(
        "bit_count(seconds[seat] ^ seconds[other_seat])"
    )
    return (
        by_cell.agg(F.collect_list(F.struct(*line_columns)).alias("lines"))
        .selectExpr(
            "lines", f"lines.{first_hash} AS firsts", f"lines.{second_hash} AS seconds"
        )
        .select("*", F.posexplode("firsts").alias("seat", "first"))
        .select("*", preceding_hashes)
        .filter(
            (first_distance <= blocks.max_distance(1, 2))
            & (combined_distance <= blocks.max_distance(2, 3))
        )
        .select(
            *(F.expr(f"lines[seat].{name} AS {name}") for name in line_columns),
            *(
                F.expr(f"lines[other_seat].{name} AS other_{name}")
                for name in line_columns
            ),
        )
    )


def _filter_close_pairs(candidates: DataFrame, blocks: Blocks) -> DataFrame:
    """Keep the close pairs that span two groups, ordered with the higher group id first."""
    sides = F.struct("group", "form"), F.expr(
        "struct(other_group AS group, other_form AS form)"
    )
    higher = F.greatest(*sides)
    lower = F.least(*sides)
    return candidates.filter(
        (F.col("group") != F.col("other_group")) & blocks.close()
    ).select(
        *(higher[name].alias(name) for name in ("form", "group")),
        *(lower[name].alias(f"other_{name}") for name in ("form", "group")),
        (blocks.distance() / (64 * len(blocks.bits))).alias("distance"),
    )

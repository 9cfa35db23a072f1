"""Number and rank rows without shuffling a whole table or a skewed group to a single task."""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasewell.functions import ColumnOrName
from phrasewell.scale.snapshots import checkpoint, snapshot

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def number_rows(
    rows: DataFrame, order: list[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given total order. Output partitions are ordered.

    Rows are range-partitioned and sorted, and each partition's numbering is offset by the row
    counts of the preceding partitions.
    """
    sorted_df = _range_sort(rows, order)
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_number = {}, 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_number - first_row_id
        next_number += n_rows
    return sorted_df.select(
        *rows.columns,
        (F.col("_place") + _lookup_by_partition(offsets)).alias(output_col)
    )


def with_running_totals(
    rows: DataFrame, order: list[ColumnOrName], **amounts: Column
) -> DataFrame:
    """Add inclusive running totals of the integer ``amounts`` columns, in the given total order."""
    sorted_df = _range_sort(rows.withColumns(amounts), order)
    partition_sums = sorted_df.groupBy("_partition").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    partitions = sorted(partition_sums.collect())
    window = Window.partitionBy("_partition").orderBy("_place")
    totals = {}
    for name in amounts:
        prefix_sums = accumulate(
            (partition[name] for partition in partitions), initial=0
        )
        offsets = {
            partition[0]: total for partition, total in zip(partitions, prefix_sums)
        }
        totals[name] = _lookup_by_partition(offsets) + F.sum(name).over(window)
    return sorted_df.withColumns(totals).drop("_partition", "_place")


def _range_sort(rows: DataFrame, order: list[ColumnOrName]) -> DataFrame:
    """Sort rows, add partition and row IDs, and checkpoint because the IDs are nondeterministic."""
    id_cols = {
        "_partition": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*order).withColumns(id_cols))


def _lookup_by_partition(values: dict[int, int]) -> Column:
    """Look up the value for the row's partition. JSON encoding keeps all values in one literal."""
    dense_values = [
        values.get(partition_id, 0)
        for partition_id in range(max(values, default=0) + 1)
    ]
    return F.get(
        F.from_json(F.lit(json.dumps(dense_values)), "array<bigint>"),
        F.col("_partition"),
    )


def rank_within_groups(
    rows: DataFrame,
    group_cols: list[str],
    order: list[ColumnOrName],
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within groups of any size. Group keys must not be null.

    Uses a window function if the table's measured size is small. Otherwise a group may span many
    range partitions, and rank is derived from a row's offset from the first row in its group.
    """
    materialized = snapshot(rows)
    if materialized.is_small:
        return materialized.rows.withColumn(
            output_col, _row_number(group_cols, order).cast("long")
        )
    numbered = number_rows(materialized.rows, [*group_cols, *order], "_row_no")
    group_starts = snapshot(
        numbered.groupBy(*group_cols).agg(F.min("_row_no").alias("_first_row_no"))
    )
    return (
        numbered.join(group_starts.lookup, group_cols)
        .withColumn(output_col, F.col("_row_no") - F.col("_first_row_no") + 1)
        .drop("_row_no", "_first_row_no")
    )


def top_k(
    rows: DataFrame,
    group_cols: list[str],
    order: list[ColumnOrName],
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, with their ranks.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle, so
    each task emits at most ``k`` rows of a skewed group. For larger ``k``, groups are fully ranked.
    """
    if k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return rank_within_groups(rows, group_cols, order, output_col).filter(
            F.col(output_col) <= k
        )
    top_rows = rows.withColumn(output_col, _row_number(group_cols, order)).filter(
        F.col(output_col) <= k
    )
    return top_rows.withColumn(output_col, F.col(output_col).cast("long"))


def _row_number(group_cols: list[str], order: list[ColumnOrName]) -> Column:
    return F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))

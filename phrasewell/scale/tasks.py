"""Size-based repartitioning that bounds the work per task, regardless of input splits."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.scale.snapshots import checkpoint, snapshot


def repartition_by_size(
    df: DataFrame, key: str, row_size: Column, max_partition_size: int
) -> DataFrame:
    """Checkpoint ``df``, capping each partition's total ``row_size`` near ``max_partition_size``.

    An aggregation task holds a group for nearly every word it reads, and a split of compressed
    text contains tens of millions. Rows are repartitioned by ``key`` only when necessary.
    """
    checkpointed = snapshot(df, bulk=True, size=F.zeroifnull(F.sum(row_size)))
    if checkpointed.totals["size"] <= max_partition_size:
        return checkpointed.rows
    sizes_df = checkpointed.rows.groupBy(F.spark_partition_id()).agg(
        F.sum(row_size).alias("size")
    )
    if sizes_df.agg(F.max("size")).first()[0] <= max_partition_size:
        return checkpointed.rows
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores, math.ceil(checkpointed.totals["size"] / max_partition_size)
    )
    return checkpoint(checkpointed.rows.repartition(n_partitions, key))

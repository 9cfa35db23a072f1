"""Compute exact counts of a column's frequent values without shuffling its long tail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.scale.snapshots import snapshot

# Hash buckets per potentially frequent value. Keeps the average bucket count well below min_count.
_BUCKETS_PER_FREQUENT_VALUE = 8


def find_frequent_values(
    df: DataFrame,
    column: str,
    min_count: int,
    n_rows: int,
    distinct_col: str | None = None,
) -> DataFrame:
    """Return ``(column, count)`` for each value that occurs at least ``min_count`` times.

    ``n_rows`` is the approximate input row count. If ``distinct_col`` is set, its distinct values
    are counted instead of rows.

    Uses the two-pass PCY algorithm (Park, Chen and Yu, 1995). The first pass counts rows per hash
    bucket, with a fixed number of buckets per task. A value can only be frequent if its bucket is,
    so the second pass counts only the values in frequent buckets.
    """
    n_buckets = 1 + _BUCKETS_PER_FREQUENT_VALUE * n_rows // min_count
    hashed = df.withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(n_buckets)))
    is_frequent = F.col("count") >= min_count
    frequent_buckets = snapshot(
        hashed.groupBy("_bucket").count().filter(is_frequent).select("_bucket")
    )
    count_expr = F.count_distinct(distinct_col) if distinct_col else F.count("*")
    candidates = hashed.join(frequent_buckets.lookup, "_bucket", "left_semi")
    return candidates.groupBy(column).agg(count_expr.alias("count")).filter(is_frequent)

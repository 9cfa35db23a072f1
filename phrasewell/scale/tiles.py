"""Many-to-many joins that split hot keys into tiles by salting both sides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.scale.snapshots import with_merge_hint, snapshot

TILE_ROWS = 1000
_TILES_PER_TASK = 32


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    rows_per_tile: int = TILE_ROWS,
) -> DataFrame:
    """Inner join, salting hot keys into tiles of about ``rows_per_tile`` rows from each side.

    Spark detects join skew by input bytes, so it misses keys that are modest on both sides but
    produce a huge cross product. Both inputs are read twice, so they should be checkpointed.
    """
    keys_df = left_df.select(join_key, F.lit(True).alias("is_left")).union(
        right_df.select(join_key, F.lit(False))
    )
    tile_counts_df = keys_df.groupBy(join_key).agg(
        F.ceil(F.count_if("is_left") / rows_per_tile).alias("_left_tiles"),
        F.ceil(F.count_if(~F.col("is_left")) / rows_per_tile).alias("_right_tiles"),
    )
    n_tiles = F.col("_left_tiles") * F.col("_right_tiles")
    hot_keys = snapshot(tile_counts_df.filter(n_tiles > 1), n_tiles=F.sum(n_tiles))
    if not hot_keys.n_rows:
        return left_df.join(with_merge_hint(right_df), join_key)

    # Tiles have small inputs but large join outputs, so AQE must not coalesce them by input size.
    n_partitions = max(
        int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        hot_keys.totals["n_tiles"] // _TILES_PER_TASK,
    )
    salt_cols = ["_left_tile", "_right_tile"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (salt_col, other_salt_col)
        )
        salted_df = df.join(hot_keys.lookup, join_key, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), n_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(other_salt_col),
        )
        return salted_df.repartition(n_partitions, join_key, *salt_cols)

    joined_df = salt_and_replicate(left_df, *salt_cols).join(
        with_merge_hint(salt_and_replicate(right_df, *reversed(salt_cols))),
        [join_key, *salt_cols],
    )
    return joined_df.drop(*salt_cols)

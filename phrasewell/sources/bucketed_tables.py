"""Parquet tables hash-partitioned by key, so that lookups scan only a few files.

The partition layout is ``n_buckets=<n>/bucket=<i>``, where n is a power of two based on the table
size. Lookups filter on ``bucket`` and rely on Spark's partition pruning. A table that needs only
one bucket is written as unpartitioned Parquet.
"""

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from phrasewell.scale.snapshots import Snapshot
from phrasewell.sources.filesystem import Folder
from phrasewell.sources.tables import read_table

MAX_BUCKETS = 2**16

_PARTITION_COLUMNS = ["n_buckets", "bucket"]


def write_bucketed(
    df: DataFrame, path: str, sort_cols: list[str], estimated_rows: int, file_rows: int
) -> None:
    """Write ``df`` bucketed by ``sort_cols[0]``, overwriting any previous attempt.

    Each file is sorted and has at most ``file_rows`` rows. ``estimated_rows`` only determines the
    bucket count, chosen so that the average bucket fills at most half a file. The rebalance hint
    splits a hot key's bucket across as many tasks as needed.
    """
    min_buckets = max(1, math.ceil(2 * estimated_rows / file_rows))
    n_buckets = min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)
    if n_buckets == 1:
        writer = (
            df.hint("rebalance", sort_cols[0]).sortWithinPartitions(*sort_cols).write
        )
    else:
        partition_exprs = {
            "n_buckets": F.lit(n_buckets),
            "bucket": _bucket_id(F.col(sort_cols[0]), n_buckets),
        }
        rebalanced_df = df.withColumns(partition_exprs).hint("rebalance", "bucket")
        writer = rebalanced_df.sortWithinPartitions(
            *_PARTITION_COLUMNS, *sort_cols
        ).write.partitionBy(_PARTITION_COLUMNS)
    writer = writer.options(
        maxRecordsPerFile=file_rows, partitionOverwriteMode="static"
    )
    writer.parquet(path, mode="overwrite")


class BucketedTable:
    """A union of tables that share a schema, each with its own bucket count."""

    def __init__(self, spark: SparkSession, schema: str, *paths: str):
        bucket_counts = {path: _bucket_count(Folder(spark, path)) for path in paths}
        self._plain = read_table(
            spark, schema, *(path for path in paths if bucket_counts[path] == 1)
        )
        self._bucketed = [
            (n_buckets, read_table(spark, f"{schema}, n_buckets int, bucket int", path))
            for path, n_buckets in bucket_counts.items()
            if n_buckets > 1
        ]

    @property
    def rows(self) -> DataFrame:
        """All rows, without partition pruning."""
        return self._with_plain([df for _, df in self._bucketed])

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, which must have only the key column.

        Only the bucket IDs and the min and max key are collected to the driver, regardless of the
        number of keys. The key range enables Parquet data skipping within the sorted files.
        """
        if not self._bucketed:
            return self._plain
        (key_name,) = keys_df.columns
        key_type = self._plain.schema[key_name].dataType
        key = F.col(key_name).cast(key_type)
        finest_bucket_id = _bucket_id(
            key, max(n_buckets for n_buckets, _ in self._bucketed)
        )
        bucket_ids, *key_bounds = keys_df.agg(
            F.collect_set(finest_bucket_id), F.min(key), F.max(key)
        ).first()
        pruned_dfs = [
            df.filter(
                _bucket_filter({bucket_id % n_buckets for bucket_id in bucket_ids})
            )
            for n_buckets, df in self._bucketed
        ]
        candidates_df = self._with_plain(pruned_dfs)
        if isinstance(key_type, (StringType, IntegralType)):
            return candidates_df.filter(key.between(*map(F.lit, key_bounds)))
        return candidates_df

    def _with_plain(self, bucketed_dfs: list[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (df.drop(*_PARTITION_COLUMNS) for df in bucketed_dfs),
            self._plain,
        )


@dataclass(frozen=True)
class BucketedSnapshot(Snapshot):
    """A snapshot backed by a bucketed table."""

    table: BucketedTable = field(kw_only=True)

    def around(self, keys_df: DataFrame) -> Snapshot:
        return self if self.is_small else self.with_rows(self.table.around(keys_df))


def _bucket_id(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _bucket_count(folder: Folder) -> int:
    partition = folder.last_name("n_buckets=*")
    return int(partition.split("=")[1]) if partition else 1


def _bucket_filter(bucket_ids: set[int]) -> Column:
    in_list = ", ".join(map(str, sorted(bucket_ids)))
    return F.expr(f"bucket IN ({in_list})") if bucket_ids else F.lit(False)

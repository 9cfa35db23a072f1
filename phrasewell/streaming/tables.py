"""Parquet tables with idempotent micro-batch writes.

Every batch writes a subfolder. Compaction is tiered: every ``fold_every`` subfolders at one
level are compacted into one at the next, so a read needs only a few of them and can derive their
names without listing the table. The source subfolders may be deleted once the batch that
compacted them has been committed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasewell.scale.ranking import top_k
from phrasewell.scale.snapshots import Snapshot
from phrasewell.sources.bucketed_tables import BucketedTable, write_bucketed
from phrasewell.sources.filesystem import Folder
from phrasewell.sources.tables import read_table


class AppendTable:
    """An append-only table. Every batch must write to it, even if the batch has no rows.

    The first column is the lookup key. Compaction buckets rows by that column into files of up to
    ``file_rows`` rows, so a lookup reads only the uncompacted batches and the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold_every: int = 16,
        file_rows: int = 250_000,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._schema = f"{schema}, batch_id bigint"
        self._fold_every = fold_every
        self._file_rows = file_rows

    def write(self, df: DataFrame | None, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt. Pass ``None`` for an empty batch."""
        df = read_table(self._spark, self._schema) if df is None else df
        batch = df.select(
            *self._columns, F.lit(batch_id).cast("long").alias("batch_id")
        )
        path = self._path(batch_id)
        n_batches = self._span(batch_id)
        if n_batches == 1:
            batch.write.parquet(path, mode="overwrite")
        else:
            existing = self._stored(batch_id, batch_id + 1 - n_batches).rows
            compacted = self._current(existing.union(batch))
            write_bucketed(
                compacted, path, self._columns[:1], existing.count(), self._file_rows
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of the last completed batch, or as it was ``before`` a given batch."""
        return self._current(self._stored(before).rows).select(*self._columns)

    def read_matching(self, keys: Snapshot, before: int) -> DataFrame:
        """Return the rows of `read` whose first column matches one of ``keys``."""
        join_key = self._columns[0]
        candidates = self._stored(before).around(keys.rows.select(join_key))
        matching = candidates.join(keys.lookup.select(join_key), join_key, "left_semi")
        return self._current(matching).select(*self._columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows added by one batch."""
        df = BucketedTable(self._spark, self._schema, self._path(batch_id)).rows
        return df.filter(F.col("batch_id") == batch_id).select(*self._columns)

    def _current(self, df: DataFrame) -> DataFrame:
        return df

    def _span(self, batch_id: int) -> int:
        """Return how many batches, ending with this one, are stored in its subfolder."""
        n_batches = 1
        while (batch_id + 1) % (n_batches * self._fold_every) == 0:
            n_batches *= self._fold_every
        return n_batches

    def _path(self, batch_id: int) -> str:
        return f"{self._folder.path}/{batch_id:010d}-of-{self._span(batch_id)}"

    def _stored(self, before: int | None, first_batch_id: int = 0) -> BucketedTable:
        if before is None:
            completed = self._folder.finished_tables()
            before = int(completed[-1].split("-")[0]) + 1 if completed else 0
        paths = []
        while before > first_batch_id:
            paths.append(self._path(before - 1))
            before -= self._span(before - 1)
        return BucketedTable(self._spark, self._schema, *paths)


class KeyedTable(AppendTable):
    """A table with upsert semantics: reads return the latest row for each key.

    A batch may contain at most one row per key, and the key must begin with the first column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: list[str],
        **kwargs: int,
    ):
        super().__init__(spark, folder, schema, **kwargs)
        if key[0] != self._columns[0]:
            raise ValueError(f"The key must begin with {self._columns[0]}")
        self._key = key

    def _current(self, df: DataFrame) -> DataFrame:
        return top_k(df, self._key, [F.desc("batch_id")], 1, "_age").drop("_age")

"""Temporary Parquet tables that are deleted when a step finishes, to free disk space."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from phrasewell.session import default_settings, new_shared_folder
from phrasewell.sources.tables import read_table

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class ScratchStore:
    """Writes DataFrames to a dedicated scratch directory on shared storage and reads them back."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_shared_folder(spark, "scratch")
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __call__(self, rows: DataFrame) -> DataFrame:
        path = f"{self._folder}/{next(self._numbers)}"
        rows.write.parquet(path, compression="zstd")
        table = read_table(self._spark, rows.schema, path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by this store. They must not be read afterwards."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def release_all(self) -> None:
        """Delete the store's scratch directory."""
        self._remove(self._folder)

    def _remove(self, path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a job's shuffle files once its result is stored."""
    return default_settings(spark, _RELEASE_SHUFFLES)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchStore]:
    """Yield a `ScratchStore` and delete its tables on exit.

    Any DataFrame used after the context exits must be checkpointed first. Within the context,
    Spark deletes each job's shuffle files as soon as the job's result is stored.
    """
    store = ScratchStore(spark)
    try:
        with shuffle_cleanup(spark):
            yield store
    finally:
        store.release_all()

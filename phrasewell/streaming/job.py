"""Base class that manages output tables, checkpointing and triggers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from phrasewell.session import default_settings
from phrasewell.sources.tables import read_table, write_table
from phrasewell.streaming.tables import AppendTable, KeyedTable

# The streams accept arbitrarily late data, so their state must be able to outgrow the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains tables and resumes from its checkpoint on restart.

    Late data is always accepted, so there are no watermarks. Batches are idempotent: each reads
    only what earlier batches stored and overwrites only its own output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is the trigger interval, such as "1 minute". By default, the query processes all
        available data and stops. State is kept in RocksDB unless the session configures another
        state store.
        """
        prepared = self.prepare(*streams)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with default_settings(prepared.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return (
                prepared.writeStream.outputMode("update")
                .foreachBatch(self._hand_over)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def _hand_over(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize the micro-batch and process it in the job's own session.

        The stream's session has adaptive query execution disabled, so it would not split skewed
        partitions. Materializing also runs the stateful operators exactly once, over all their rows.
        """
        path = f"{self.folder}/latest_batch"
        write_table(batch, path)
        self.process(read_table(self.spark, batch.schema, path), batch_id)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(*streams).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table in the job's folder."""
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def keyed_table(self, name: str, schema: str, key: list[str]) -> KeyedTable:
        """Return a table in the job's folder that upserts rows by ``key``."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state Spark manages."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables from a materialized micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current results from its tables."""

"""Streaming jobs that incrementally update an index and its term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.functions import weights
from phrasewell.operators import documents
from phrasewell.operators.changes import get_unknown_changes
from phrasewell.sources.index_store import IndexStore
from phrasewell.sources.tables import FILE_CHANGES
from phrasewell.streaming.job import StreamJob


class UpdateIndex(StreamJob):
    """Merges a stream of puts and deletes into a saved index and quarantines other changes.

    Weights depend on every document, so they are not rewritten for each batch. Call
    `IndexStore.refresh` between runs, or let `IndexStore.open` compute them.
    """

    def __init__(self, spark: SparkSession, folder: str, store: IndexStore):
        super().__init__(spark, folder)
        self._store = store
        self._quarantine = self.keyed_table(
            "quarantine", FILE_CHANGES.schema, ["change_id"]
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        # The index tracks each file's latest change, so the stream can be stateless.
        return changes

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._quarantine.write(get_unknown_changes(batch), batch_id)
        self._store.merge(batch)

    def result(self) -> DataFrame:
        """Return the current postings from `IndexStore.postings`."""
        return self._store.postings()

    def quarantined(self) -> DataFrame:
        """Return the changes that were neither puts nor deletes."""
        return self._quarantine.read()


class TrackTerms(StreamJob):
    """Maintains term statistics over a stream of new files, assuming each file arrives once.

    A batch upserts only the terms it contains. Every new document changes the IDF of all terms,
    so IDF is computed from the stored counts at read time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._terms = self.keyed_table(
            "terms",
            "term string, df bigint, n_occurrences bigint, first_seen_at timestamp",
            ["term"],
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        tokenized = documents.tokenize_files(files, keep=["modified_at"])
        return (
            documents.explode_term_counts(
                documents.with_term_counts(documents.with_sentinel_token(tokenized))
            )
            .groupBy("term")
            .agg(
                F.count("*").alias("df"),
                F.sum("tf").alias("n_occurrences"),
                F.min("modified_at").alias("first_seen_at"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._terms.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the term statistics as ``(term, df, n_occurrences, idf, first_seen_at)``."""
        terms = self._terms.read()
        is_sentinel = F.col("term") == documents.SENTINEL_TOKEN
        sentinel_row = terms.filter(is_sentinel).first()
        idf = weights.idf("df", sentinel_row.df if sentinel_row else 0).alias("idf")
        return terms.filter(~is_sentinel).select(
            "term", "df", "n_occurrences", idf, "first_seen_at"
        )

"""Streaming job that runs incoming queries against a saved index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.operators.index import Index
from phrasewell.operators.search import search_table
from phrasewell.operators.searches import parse_queries
from phrasewell.scale.snapshots import snapshot
from phrasewell.streaming.job import StreamJob


class AnswerQueries(StreamJob):
    """Stores the full ranked results for each query text, and a record of every query.

    Each distinct text is searched only once. To detect new texts, a batch reads only the matching
    buckets of the stored texts. Invalid queries are recorded with their status.
    """

    def __init__(self, spark: SparkSession, folder: str, index: Index):
        super().__init__(spark, folder)
        self._index = index
        id_type = index.counts().schema["doc_id"].dataType.simpleString()
        self._answers = self.table(
            "answers", f"query_text string, doc_id {id_type}, score double, rank bigint"
        )
        self._texts = self.table("texts", "query_text string, n_matches bigint")
        self._queries = self.table(
            "queries",
            "query_id bigint, query_text string, status string, n_matches bigint",
        )

    def prepare(self, query_log: DataFrame) -> DataFrame:
        return query_log.select("query_id", "query_text").dropDuplicates(["query_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        texts = snapshot(batch.select("query_text").dropna().distinct())
        cached = snapshot(self._texts.read_matching(texts, batch_id))
        new_texts = texts.rows.join(cached.lookup, "query_text", "left_anti")
        results = (
            search_table(self._index, new_texts)
            if cached.n_rows < texts.n_rows
            else None
        )
        self._answers.write(results, batch_id)

        ranks = new_texts.unionByName(
            self._answers.read_batch(batch_id), allowMissingColumns=True
        )
        new_counts = ranks.groupBy("query_text").agg(F.count("rank").alias("n_matches"))
        self._texts.write(new_counts, batch_id)
        match_counts = snapshot(cached.rows.union(self._texts.read_batch(batch_id)))
        records = parse_queries(batch).join(match_counts.lookup, "query_text", "left")
        self._queries.write(records.fillna(0, ["n_matches"]), batch_id)

    def result(self) -> DataFrame:
        """Return the ranked results as ``(query_text, doc_id, score, rank)``."""
        return self._answers.read()

    def queries(self) -> DataFrame:
        """Return one ``(query_id, query_text, status, n_matches)`` row per query."""
        return self._queries.read()

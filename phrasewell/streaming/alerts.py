"""Streaming jobs that match incoming file versions against saved searches and past queries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.functions import text, times
from phrasewell.operators.changes import filter_indexable_puts, build_version_documents
from phrasewell.operators.index import Index
from phrasewell.operators.matching import find_anchored_candidates, filter_matches
from phrasewell.operators.searches import (
    snapshot_searchable_queries,
    prepare_standing_searches,
    filter_searchable,
)
from phrasewell.scale.as_of import find_next_events
from phrasewell.scale.columns import with_computed
from phrasewell.scale.ranking import top_k
from phrasewell.scale.snapshots import checkpoint, snapshot
from phrasewell.streaming.job import StreamJob
from phrasewell.streaming.outcomes import SearchResultCache


class SearchAlerts(StreamJob):
    """Emits one alert for each matching pair of saved search and incoming file version."""

    def __init__(self, spark: SparkSession, folder: str, saved_searches: DataFrame):
        super().__init__(spark, folder)
        self._asked = snapshot_searchable_queries(
            saved_searches.select("search_id", "query_text")
        )
        self._searches = prepare_standing_searches(self._asked.rows)
        self._alerts = self.table(
            "alerts",
            "search_id bigint, change_id bigint, file_name string, changed_at timestamp,"
            " position int",
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        return filter_indexable_puts(changes).dropDuplicates(["change_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        versions = with_computed(
            build_version_documents(batch), body=text.join_padded_tokens("tokens")
        )
        matches = (
            filter_matches(find_anchored_candidates(versions, self._searches))
            .withColumnRenamed("doc_id", "change_id")
            .withColumn("position", text.first_position("body", "first_phrase"))
        )
        self._alerts.write(matches.join(self._asked.lookup, "search"), batch_id)

    def result(self) -> DataFrame:
        """Return the alerts as ``(search_id, change_id, file_name, changed_at, position)``."""
        return self._alerts.read()


class LateAnswers(StreamJob):
    """Finds the first matching file version for each query that has no results in the index.

    The version must follow the query by at most ``max_wait``. Events can arrive out of order, so
    both sides are stored: new queries are joined to all versions in their time range, and new
    versions to previously stored queries in theirs. Pass the query log as the first stream and
    the file changes as the second.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: Index,
        max_wait: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, folder)
        self._outcomes = SearchResultCache(self, index)
        self._patience = max_wait
        self._waiting = self.table(
            "waiting",
            "query_id bigint, user_id bigint, search string, asked_at timestamp",
        )
        self._versions = self.table(
            "versions",
            "doc_id bigint, file_name string, changed_at timestamp, tokens array<string>",
        )
        self._answers = self.keyed_table(
            "answers",
            "query_id bigint, user_id bigint, change_id bigint, file_name string,"
            " changed_at timestamp",
            ["query_id"],
        )

    def prepare(self, query_log: DataFrame, changes: DataFrame) -> DataFrame:
        queries = filter_searchable(query_log.dropna(subset="asked_at")).select(
            "query_id", "user_id", "search", "asked_at"
        )
        puts = filter_indexable_puts(changes).select(
            "change_id", "file_name", "file_text", "changed_at"
        )
        events = queries.unionByName(puts, allowMissingColumns=True)
        return events.dropDuplicates(["query_id", "change_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        max_wait_us = times.to_micros(self._patience)
        asked_us = F.unix_micros("asked_at")
        changed_us = F.unix_micros("changed_at")
        time_ranges = batch.agg(
            F.array(F.min(asked_us), F.max(asked_us) + max_wait_us).alias("answering"),
            F.array(F.min(changed_us) - max_wait_us, F.max(changed_us)).alias(
                "answerable"
            ),
        ).first()
        queries = batch.dropna(subset="query_id")
        matched_searches = self._outcomes.answered(queries, batch_id)
        self._waiting.write(
            queries.join(matched_searches.lookup, "search", "left_anti"), batch_id
        )
        self._versions.write(
            build_version_documents(batch.dropna(subset="change_id")), batch_id
        )

        new_queries = self._waiting.read_batch(batch_id)
        old_queries = self._waiting.read(batch_id).filter(
            _in_time_range("asked_at", *time_ranges.answerable)
        )
        versions = self._versions.read(batch_id + 1).filter(
            _in_time_range("changed_at", *time_ranges.answering)
        )
        matches = _match_versions(new_queries, versions).union(
            _match_versions(old_queries, self._versions.read_batch(batch_id))
        )
        new_answers = snapshot(
            self._first_answers(new_queries.union(old_queries), matches)
        )
        existing = self._answers.read_matching(new_answers, batch_id)
        earliest = top_k(
            new_answers.rows.unionByName(existing),
            ["query_id"],
            ["changed_at", "change_id"],
            1,
        )
        self._answers.write(earliest, batch_id)

    def _first_answers(self, queries: DataFrame, matches: DataFrame) -> DataFrame:
        query_events = queries.withColumnRenamed("asked_at", "at")
        next_matches = find_next_events(query_events, checkpoint(matches), "search")
        within_max_wait = snapshot(
            next_matches.filter(
                ~times.exceeds_duration("at", "event.at", self._patience)
            )
        )
        return query_events.join(within_max_wait.lookup, ["search", "at"]).select(
            "query_id",
            "user_id",
            "event.change_id",
            "event.file_name",
            F.col("event.at").alias("changed_at"),
        )

    def result(self) -> DataFrame:
        """Return the first matches as ``(query_id, user_id, change_id, file_name, changed_at)``."""
        return self._answers.read()


def _in_time_range(column: str, start_us: int | None, end_us: int | None) -> Column:
    if start_us is None:
        return F.lit(False)
    start, end = (F.timestamp_micros(F.lit(micros)) for micros in (start_us, end_us))
    return F.col(column).between(start, end)


def _match_versions(queries: DataFrame, versions: DataFrame) -> DataFrame:
    return filter_matches(
        find_anchored_candidates(versions, prepare_standing_searches(queries))
    ).select(
        "search",
        F.col("changed_at").alias("at"),
        F.col("doc_id").alias("change_id"),
        "file_name",
    )

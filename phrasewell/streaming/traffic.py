"""Streaming jobs that monitor the query log: trending phrases, health metrics and sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasewell.functions import times
from phrasewell.functions.queries import OK
from phrasewell.operators.index import Index
from phrasewell.operators.searches import parse_queries, filter_searchable
from phrasewell.scale.ranking import top_k
from phrasewell.scale.snapshots import checkpoint, snapshot
from phrasewell.streaming.job import StreamJob
from phrasewell.streaming.outcomes import SearchResultCache


def _deduplicate_queries(query_log: DataFrame) -> DataFrame:
    return query_log.dropDuplicates(["query_id"])


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


class TrendingPhrases(StreamJob):
    """Maintains the top ``k`` phrases by distinct users in each sliding window.

    Only the first phrase of each query is counted. Counts never decrease, so a window's top
    phrases come from its previous top ``k`` and the phrases updated by the batch. No other phrase
    is reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 5,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self._k = k
        self._length = length
        self._slide = slide
        self._leaders = self.keyed_table(
            "leaders",
            "window_start timestamp, rank bigint, phrase string, n_users bigint, n_queries bigint",
            ["window_start", "rank"],
        )

    def prepare(self, query_log: DataFrame) -> DataFrame:
        queries = filter_searchable(query_log.dropna(subset="asked_at")).select(
            "query_id", "user_id", "asked_at", F.col("first_phrase").alias("phrase")
        )

        def assign_windows(df: DataFrame) -> DataFrame:
            window = F.window("asked_at", self._length, self._slide)
            return df.select(window["start"].alias("window_start"), "phrase", "user_id")

        users = assign_windows(queries.dropna(subset="user_id")).dropDuplicates()
        return (
            users.withColumn("is_user", F.lit(True))
            .union(
                assign_windows(_deduplicate_queries(queries)).withColumn(
                    "is_user", F.lit(False)
                )
            )
            .groupBy("window_start", "phrase")
            .agg(
                F.count_if("is_user").alias("n_users"),
                F.count_if(~F.col("is_user")).alias("n_queries"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        windows = snapshot(batch.select("window_start").distinct())
        previous_top_k = self._leaders.read_matching(windows, batch_id).drop("rank")
        candidates = (
            batch.unionByName(previous_top_k)
            .groupBy("window_start", "phrase")
            .agg(
                F.max("n_users").alias("n_users"), F.max("n_queries").alias("n_queries")
            )
        )
        order = [F.desc("n_users"), F.desc("n_queries"), "phrase"]
        self._leaders.write(
            top_k(candidates, ["window_start"], order, self._k), batch_id
        )

    def result(self) -> DataFrame:
        """Return the top phrases as ``(window_start, rank, phrase, n_users, n_queries)``."""
        return self._leaders.read()


class QueryHealth(StreamJob):
    """Maintains hourly counts of invalid, zero-result, answered and late-logged queries."""

    _COUNTS = ("n_queries", "n_bad", "n_no_result", "n_answered", "n_late")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: Index,
        late_threshold: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self._outcomes = SearchResultCache(self, index)
        self._late_after = late_threshold
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self._hours = self.keyed_table(
            "hours", f"hour_start timestamp, {counts_ddl}", ["hour_start"]
        )

    def prepare(self, query_log: DataFrame) -> DataFrame:
        return _deduplicate_queries(query_log)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hour = times.period_start(F.coalesce("asked_at", "logged_at"), times.HOUR)
        is_late = times.exceeds_duration("asked_at", "logged_at", self._late_after)
        queries = checkpoint(
            parse_queries(batch).select(
                hour.alias("hour_start"), "search", is_late.alias("is_late")
            )
        )
        matched_searches = self._outcomes.answered(queries, batch_id)
        batch_counts = snapshot(
            queries.join(matched_searches.lookup, "search", "left")
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("n_queries"),
                F.count_if(F.isnull("search")).alias("n_bad"),
                (F.count("search") - F.count("has_match")).alias("n_no_result"),
                F.count("has_match").alias("n_answered"),
                F.count_if("is_late").alias("n_late"),
            )
        )
        existing = self._hours.read_matching(batch_counts, batch_id)
        totals = (
            batch_counts.rows.unionByName(existing)
            .groupBy("hour_start")
            .agg(*_sums(*self._COUNTS))
        )
        self._hours.write(totals, batch_id)

    def result(self) -> DataFrame:
        """Return one row of counts per UTC hour of ``asked_at``, falling back to ``logged_at``."""
        return self._hours.read()


class QuerySessions(StreamJob):
    """Sessionizes each user's queries, splitting on inactivity longer than ``gap``.

    A late query may extend or merge stored sessions. Queries are pre-aggregated into periods of
    length ``gap``, within which a user's queries always share a session. The input to the window
    function that merges sessions is therefore bounded by elapsed time, however active the user.
    """

    _KEY = ["user_id", "started_at", "ended_at"]

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self._sessions = self.keyed_table(
            "sessions",
            "user_id bigint, started_at timestamp, ended_at timestamp,"
            " n_queries bigint, n_bad bigint",
            self._KEY,
        )

    def prepare(self, query_log: DataFrame) -> DataFrame:
        return _deduplicate_queries(query_log.dropna(subset=["user_id", "asked_at"]))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        partial_sessions = snapshot(
            parse_queries(batch)
            .groupBy(
                "user_id", times.period_start("asked_at", self._gap).alias("period")
            )
            .agg(
                F.min("asked_at").alias("started_at"),
                F.max("asked_at").alias("ended_at"),
                F.count("*").alias("n_queries"),
                F.count_if(F.col("status") != OK).alias("n_bad"),
            )
            .drop("period"),
            reach=F.min(F.unix_micros("started_at")) - times.to_micros(self._gap),
        )
        lookback_start = F.timestamp_micros(
            F.lit(partial_sessions.totals["reach"] or 0)
        )
        existing = self._sessions.read_matching(partial_sessions, batch_id).filter(
            (F.col("ended_at") >= lookback_start) & (F.col("n_queries") > 0)
        )
        self._sessions.write(
            self._merge(partial_sessions.rows, checkpoint(existing)), batch_id
        )

    def _merge(self, partial_sessions: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the merged sessions, plus zero-count tombstones for the sessions they replace."""
        window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged = (
            partial_sessions.unionByName(existing)
            .withColumn(
                "after_pause",
                times.exceeds_duration(previous_end, "started_at", self._gap),
            )
            .withColumn("session_no", F.count_if("after_pause").over(window))
            .groupBy("user_id", "session_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *_sums("n_queries", "n_bad"),
            )
            .drop("session_no")
        )
        tombstones = existing.withColumns({"n_queries": F.lit(0), "n_bad": F.lit(0)})
        return (
            merged.unionByName(tombstones)
            .groupBy(*self._KEY)
            .agg(*_sums("n_queries", "n_bad"))
        )

    def result(self) -> DataFrame:
        """Return ``(user_id, started_at, ended_at, n_queries, n_bad)``, including open sessions."""
        return self._sessions.read().filter(F.col("n_queries") > 0)

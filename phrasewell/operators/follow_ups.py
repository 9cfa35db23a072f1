"""Mine follow-up search suggestions from the query log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasewell.functions import times
from phrasewell.functions.queries import build_query_text
from phrasewell.operators.index import Index
from phrasewell.operators.pages import count_matches
from phrasewell.operators.searches import filter_searchable
from phrasewell.scale.ranking import top_k
from phrasewell.scale.snapshots import checkpoint, snapshot

MAX_TRANSITION_GAP = timedelta(minutes=30)


def suggest_follow_ups(
    index: Index,
    query_log: DataFrame,
    k: int = 5,
    max_gap: timedelta = MAX_TRANSITION_GAP,
) -> DataFrame:
    """Return the top ``k`` follow-ups for each search, ranked by distinct user count.

    Only suggestions that match a document are ranked. Ties are broken in code point order.
    Output columns: ``(search, rank, suggestion, n_users, n_matches)``.
    """
    by_transition = find_search_transitions(query_log, max_gap).groupBy(
        "search", "suggestion"
    )
    user_counts = checkpoint(
        by_transition.agg(F.count_distinct("user_id").alias("n_users"))
    )
    match_counts = count_matches(index, user_counts.selectExpr("suggestion AS search"))
    suggestions = snapshot(match_counts.withColumnRenamed("search", "suggestion"))
    sort_keys = [F.desc("n_users"), "suggestion"]
    ranked = top_k(
        user_counts.join(suggestions.lookup, "suggestion"), ["search"], sort_keys, k
    )
    return ranked.select("search", "rank", "suggestion", "n_users", "n_matches")


def find_search_transitions(
    query_log: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Find each user's consecutive searches that differ and are at most ``max_gap`` apart.

    A search is the canonical form of a query's filter phrases. Queries that are not searchable or
    have a null user or timestamp are skipped. To limit skew from high-volume users such as bots,
    the window is partitioned by user and by time bucket of length ``max_gap``. Each bucket also
    gets the first query of the next one, so transitions across a boundary are preserved.

    Output columns: ``(user_id, search, suggestion)``.
    """
    first, second = (
        build_query_text(F.array(phrase))
        for phrase in ("first_phrase", "second_phrase")
    )
    combined = F.when(
        F.isnotnull("second_phrase"), F.concat_ws(" ", first, "operator", second)
    )
    query = F.struct(
        "asked_at", "query_id", F.coalesce(combined, first).alias("search")
    )
    period = F.unix_micros(times.period_start("asked_at", max_gap))
    searchable = filter_searchable(query_log.dropna(subset=["user_id", "asked_at"]))
    bucketed = checkpoint(
        searchable.select("user_id", period.alias("period"), query.alias("query"))
    )

    first_queries = bucketed.groupBy("user_id", "period").agg(
        F.min("query").alias("query")
    )
    boundary_rows = first_queries.withColumn(
        "period", F.col("period") - times.to_micros(max_gap)
    )
    window = Window.partitionBy("user_id", "period").orderBy(
        "query.asked_at", "query.query_id"
    )
    return (
        bucketed.union(boundary_rows)
        .withColumn("next", F.lead("query").over(window))
        .filter(~times.exceeds_duration("query.asked_at", "next.asked_at", max_gap))
        .selectExpr("user_id", "query.search", "next.search AS suggestion")
        .filter("search != suggestion")
    )

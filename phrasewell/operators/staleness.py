"""Measure how stale an index becomes as its source folder changes after the build.

Rather than running each query against a point-in-time view of the folder, each search is matched
once against all versions of the changed files. Each match contributes to a count over its
version's validity interval, and a running total over time gives the counts at each query timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions.queries import AND_NOT, build_query_text
from phrasewell.operators.changes import build_file_history
from phrasewell.operators.documents import tokenize
from phrasewell.operators.index import TextIndex
from phrasewell.operators.pages import count_matches
from phrasewell.operators.searches import prepare_searches, filter_searchable
from phrasewell.scale.ranking import with_running_totals
from phrasewell.scale.snapshots import Snapshot, checkpoint, snapshot

_COUNTS = ("n_missed", "n_stale")


def compute_staleness(
    index: TextIndex, changes: DataFrame, query_log: DataFrame
) -> DataFrame:
    """Return ``(query_id, n_indexed, n_live, n_missed, n_stale)`` per timestamped searchable query.

    ``n_indexed`` counts matching files in the index and ``n_live`` those in the folder at query
    time. ``n_missed`` files match only in the folder, and ``n_stale`` only in the index.
    """
    timestamped = (
        query_log.select("query_id", "query_text", "asked_at").dropna().distinct()
    )
    # Many AND NOT searches exclude a rare phrase from the same common one. They share the common
    # phrase's history (``basis``) and apply a correction for files that ever contained ``both``.
    is_negated = F.col("operator").eqNullSafe(AND_NOT) & F.isnotnull("second_phrase")
    base_search = F.when(
        is_negated, build_query_text(F.array("first_phrase"))
    ).otherwise(F.col("search"))
    conjunction = F.when(
        is_negated, build_query_text(F.array("first_phrase", "second_phrase"))
    )
    parsed = filter_searchable(timestamped).withColumns(
        {"basis": base_search, "both": conjunction}
    )
    queries = checkpoint(
        parsed.select("query_id", "asked_at", "search", "basis", "both")
    )

    subqueries = queries.select(F.explode(F.array("basis", "both")).alias("search"))
    matches = _match_versions(index, changes, subqueries)
    deltas = _compute_count_deltas(_signed_matches(matches, queries))
    search_keys = F.explode(F.array_distinct(F.array("search", "basis"))).alias(
        "search"
    )
    query_events = queries.select(
        search_keys, F.col("asked_at").alias("at"), "query_id"
    )
    timeline = checkpoint(deltas.unionByName(query_events, allowMissingColumns=True))
    # Each search's deltas sum to zero, so a single running total can span all searches.
    sort_keys = ["search", F.asc_nulls_last("at"), F.asc_nulls_first("query_id")]
    totals = with_running_totals(
        timeline, sort_keys, **{name: F.zeroifnull(name) for name in _COUNTS}
    )

    indexed_counts = snapshot(count_matches(index, queries))
    n_indexed = F.zeroifnull(F.sum("n_matches"))
    n_live = n_indexed + F.sum("n_missed") - F.sum("n_stale")
    return (
        totals.filter(F.isnotnull("query_id"))
        .unionByName(
            queries.join(indexed_counts.lookup, "search"), allowMissingColumns=True
        )
        .groupBy("query_id")
        .agg(n_indexed.alias("n_indexed"), n_live.alias("n_live"), *_sums())
    )


def _match_versions(
    index: TextIndex, changes: DataFrame, searches: DataFrame
) -> Snapshot:
    """Return ``(search, file_name, is_indexed, since, until)`` for matching changed-file versions.

    A newer version is valid from ``since`` to ``until``. For the indexed version, the interval is
    instead the period in which it is outdated. A null ``until`` means the interval is open-ended.
    """
    history = checkpoint(build_file_history(changes))
    newer_versions = tokenize(
        history, "file_name", "file_text", keep=["since", "until"]
    )
    by_file = history.groupBy(F.col("file_name").alias("doc_id"))
    first_changes = snapshot(by_file.agg(F.min("since").alias("since")))
    indexed_versions = index.texts.join(first_changes.lookup, "doc_id")
    versions = newer_versions.withColumn("is_indexed", F.lit(False)).unionByName(
        indexed_versions.select(
            "doc_id", "since", "tokens", F.lit(True).alias("is_indexed")
        ),
        allowMissingColumns=True,
    )
    version_key = F.struct(
        F.col("doc_id").alias("file_name"), "is_indexed", "since", "until"
    )
    version_index = TextIndex(versions.select(version_key.alias("doc_id"), "tokens"))
    matches = version_index.match(prepare_searches(searches, version_index.vocabulary))
    return snapshot(matches.select("search", "doc_id.*"))


def _signed_matches(matches: Snapshot, queries: DataFrame) -> DataFrame:
    """Return the matches plus signed corrections for each AND NOT search.

    For affected files, the base search's matches are retracted (-1) and those that are not
    excluded are added back (+1).
    """
    negated_searches = snapshot(
        queries.select("search", "basis", "both").dropna().distinct()
    )
    conjunction_matches = matches.rows.withColumnRenamed("search", "both")
    excluded = snapshot(conjunction_matches.join(negated_searches.lookup, "both"))
    affected_files = excluded.with_rows(
        excluded.rows.select("search", "basis", "file_name").distinct()
    )
    base_matches = matches.rows.withColumnRenamed("search", "basis")
    retractions = checkpoint(
        base_matches.join(affected_files.lookup, ["basis", "file_name"]).drop("basis")
    )
    replacements = retractions.join(
        excluded.lookup, ["search", "file_name", "is_indexed", "since"], "left_anti"
    )
    additions = matches.rows.unionByName(replacements).withColumn("sign", F.lit(1))
    return checkpoint(additions.unionByName(retractions.withColumn("sign", F.lit(-1))))


def _compute_count_deltas(matches: DataFrame) -> DataFrame:
    """Return the count deltas at each timestamp as ``(search, at, n_missed, n_stale)``."""
    join_keys = ["search", "sign", "file_name"]
    indexed_matches = snapshot(
        matches.filter("is_indexed").select(*join_keys, F.lit(1).alias("was_found"))
    )
    found_in_index = F.zeroifnull("was_found")
    sign = F.col("sign") * F.col("direction")
    stale_delta = F.when(F.col("is_indexed"), 1).otherwise(-found_in_index)
    return (
        matches.join(indexed_matches.lookup, join_keys, "left")
        .selectExpr("*", "stack(2, since, 1, until, -1) AS (at, direction)")
        .withColumns(
            {"n_missed": sign * (1 - found_in_index), "n_stale": sign * stale_delta}
        )
        .groupBy("search", "at")
        .agg(*_sums())
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTS]

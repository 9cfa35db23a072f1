"""Query log analysis: query terms, Boolean match counts and zero-result queries."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions.queries import AND, build_query_text
from phrasewell.operators.index import Index
from phrasewell.operators.matching import filter_postings_by_terms
from phrasewell.operators.pages import count_matches
from phrasewell.operators.searches import get_query_phrases, filter_searchable
from phrasewell.scale.snapshots import checkpoint, snapshot


def get_single_word_terms(queries: DataFrame) -> DataFrame:
    """Return the distinct ``term`` values used as single-word phrases in searchable queries."""
    phrases = get_query_phrases(queries)
    return phrases.filter(~F.col("phrase").contains(" ")).withColumnRenamed(
        "phrase", "term"
    )


def get_query_terms(queries: DataFrame) -> DataFrame:
    """Return the distinct ``term`` values across all phrases in searchable queries."""
    return (
        get_query_phrases(queries)
        .select(F.explode(F.split("phrase", " ")).alias("term"))
        .distinct()
    )


def look_up_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(term, doc_id, tf)`` for each given term and each document containing it."""
    tokens = documents.select("doc_id", F.explode("tokens").alias("term"))
    return (
        filter_postings_by_terms(tokens, terms)
        .groupBy("term", "doc_id")
        .agg(F.count("*").alias("tf"))
    )


def count_boolean_matches(index: Index, queries: DataFrame) -> DataFrame:
    """Count the documents matching A, B, A AND B, and A AND NOT B for each queried phrase pair.

    AND NOT is derived by subtraction, so a shared first phrase is matched once for all its pairs.
    """
    pairs = checkpoint(
        filter_searchable(queries.select("query_text").distinct())
        .filter(F.isnotnull("second_phrase"))
        .select("first_phrase", "second_phrase")
        .distinct()
    )
    subqueries = {
        "n_first": build_query_text(F.array("first_phrase")),
        "n_second": build_query_text(F.array("second_phrase")),
        "n_and": build_query_text(
            F.sort_array(F.array("first_phrase", "second_phrase"))
        ),
    }
    searches = pairs.withColumns(subqueries).unpivot(
        pairs.columns, list(subqueries), "part", "search"
    )
    counts = snapshot(count_matches(index, searches))

    def pivot_count(name: str) -> Column:
        return F.zeroifnull(
            F.max(F.when(F.col("part") == name, F.col("n_matches")))
        ).alias(name)

    return (
        searches.join(counts.lookup, "search", "left")
        .groupBy(*pairs.columns)
        .agg(*map(pivot_count, subqueries))
        .withColumn("n_and_not", F.col("n_first") - F.col("n_and"))
    )


def find_zero_result_queries(index: Index, query_log: DataFrame) -> DataFrame:
    """Return searchable query texts that have no matches, with a ``reason`` and query volume.

    The reason is the first that applies: ``unknown_word`` if a required phrase has an
    out-of-vocabulary word, ``phrase_not_found`` if a required phrase appears in no document,
    and ``removed_by_operator`` otherwise.
    """
    required_second = F.when(F.col("operator") == AND, F.col("second_phrase"))
    required = F.array_compact(F.array("first_phrase", required_second)).alias(
        "required"
    )
    report_cols = ["query_text", "n_queries", "n_users", "last_asked_at"]
    queries = checkpoint(
        filter_searchable(_aggregate_query_volume(query_log)).select(
            *report_cols, "search", required
        )
    )
    phrase_searches = F.transform(
        "required", lambda phrase: build_query_text(F.array(phrase))
    )
    searches = queries.select(
        F.explode(F.array_append(phrase_searches, F.col("search"))).alias("search")
    )
    matched = snapshot(count_matches(index, searches).select("search"))

    unmatched = queries.join(matched.lookup, "search", "left_anti")
    words = unmatched.withColumn(
        "term", F.explode(F.split(F.array_join("required", " "), " "))
    )
    phrases = unmatched.withColumn("search", F.explode(phrase_searches))
    rows_by_reason = {
        "unknown_word": words.join(index.vocabulary.lookup, "term", "left_anti"),
        "phrase_not_found": phrases.join(matched.lookup, "search", "left_anti"),
        "removed_by_operator": unmatched,
    }
    candidate_reasons = reduce(
        DataFrame.union,
        (
            rows.select(*report_cols, F.lit(i).alias("priority"))
            for i, rows in enumerate(rows_by_reason.values())
        ),
    )
    reason = F.get(F.lit(list(rows_by_reason)), F.min("priority")).alias("reason")
    return (
        candidate_reasons.groupBy(*report_cols)
        .agg(reason)
        .select("query_text", "reason", *report_cols[1:])
    )


def _aggregate_query_volume(query_log: DataFrame) -> DataFrame:
    return (
        query_log.select("query_id", "query_text", "user_id", "asked_at")
        .distinct()
        .groupBy("query_text")
        .agg(
            F.count("*").alias("n_queries"),
            F.count_distinct("user_id").alias("n_users"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )

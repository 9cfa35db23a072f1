"""Phrase search ranked by cosine similarity, for a single query or a table of queries.

Functions that take ``queries`` require a ``query_text`` column and preserve all input columns in
their result. Those that take ``searches`` require the ``search`` column from `parse_queries`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import weights
from phrasewell.functions.queries import OK
from phrasewell.operators.documents import tokenize
from phrasewell.operators.index import Index, TextIndex
from phrasewell.operators.searches import (
    snapshot_searchable_queries,
    parse_queries,
    prepare_searches,
)
from phrasewell.scale.concurrency import run_concurrently
from phrasewell.scale.ranking import rank_within_groups, top_k
from phrasewell.scale.snapshots import Snapshot

PAGE_SIZE = 10


class BadQuery(ValueError):
    """Raised when a query cannot be searched; ``status`` gives the reason."""

    def __init__(self, query_text: str | None, status: str):
        super().__init__(f"Cannot search {query_text!r}: {status}")
        self.status = status


def search_texts(
    texts: DataFrame, query_text: str, id_column: str, text_column: str
) -> DataFrame:
    """Search any table of unique IDs and texts, returning ``(id_column, score, rank)``."""
    index = TextIndex(tokenize(texts, id_column, text_column))
    return search_one(index, query_text).withColumnRenamed("doc_id", id_column)


def search_one(index: Index, query_text: str) -> DataFrame:
    """Rank all matches of one query as ``(doc_id, score, rank)``, or raise `BadQuery`."""
    query_column = F.lit(query_text).cast("string").alias("query_text")
    query = parse_queries(index.spark.range(1, numPartitions=1).select(query_column))
    status = query.select("status").first().status
    if status != OK:
        raise BadQuery(query_text, status)
    return rank_matches(index, query).select("doc_id", "score", "rank")


def search_table(index: Index, queries: DataFrame) -> DataFrame:
    """Join each searchable query to the ``doc_id``, ``score`` and ``rank`` of its matches."""
    searchable = snapshot_searchable_queries(queries)
    results = rank_matches(index, searchable.rows).join(searchable.lookup, "search")
    return results.select(*queries.columns, "doc_id", "score", "rank")


def find_invalid_queries(queries: DataFrame) -> DataFrame:
    """Return the queries that cannot be searched, with their ``status``."""
    return (
        parse_queries(queries)
        .filter(F.col("status") != OK)
        .select(*queries.columns, "status")
    )


def explain_scores(index: Index, queries: DataFrame) -> DataFrame:
    """Return each in-vocabulary scoring term's contribution (``product``) per query and match."""
    searchable = snapshot_searchable_queries(queries)
    matched_terms = (
        score_matches(index, searchable.rows)
        .join(searchable.lookup, "search")
        .select("*", F.posexplode("words").alias("word_no", "word"))
    )
    query_unit_weight = weights.safe_divide("word.query_weight", "query_length")
    doc_weight = F.get("word_tfs", F.col("word_no")) * F.col("word.idf")
    return matched_terms.select(
        *queries.columns,
        "doc_id",
        "word.term",
        "word.qtf",
        weights.log_count("word.qtf").alias("log_tf"),
        "word.idf",
        "word.query_weight",
        "query_length",
        query_unit_weight.alias("query_unit"),
        (query_unit_weight * weights.safe_divide(doc_weight, "doc_length")).alias(
            "product"
        ),
        "score",
    )


def score_matches(index: Index, searches: DataFrame) -> DataFrame:
    """Return the `Index.match` rows with the `Index.lengths` columns and the cosine ``score``."""
    return score_prepared(index, prepare_scoring(index, searches))


def prepare_scoring(index: Index, searches: DataFrame) -> Snapshot:
    """Prepare the searches while concurrently computing the document norms needed for scoring."""
    vocabulary = index.vocabulary
    prepared, _ = run_concurrently(
        index.spark,
        lambda: prepare_searches(searches, vocabulary),
        lambda: index.lengths,
    )
    return prepared


def score_prepared(index: Index, prepared: Snapshot) -> DataFrame:
    """Score already prepared searches, returning the same output as `score_matches`."""
    dot_product = sum_over_words(
        lambda word, tf: word["query_weight"] * word["idf"] * tf
    )
    matches = index.match(prepared).withColumn(
        "score", weights.safe_divide(dot_product, "query_length")
    )
    return index.with_lengths(matches).withColumn(
        "score", weights.safe_divide("score", "doc_length")
    )


def sum_over_words(score_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``score_fn(word, tf)`` over a match's scoring terms and their counts in the document."""
    return weights.array_sum(F.zip_with("words", "word_tfs", score_fn))


def rank_matches(index: Index, searches: DataFrame) -> DataFrame:
    """Return ``(search, doc_id, doc_no, score, rank)`` for all matches."""
    scores = score_matches(index, searches).select(
        "search", "doc_id", "doc_no", "score"
    )
    return rank_within_groups(scores, ["search"], weights.ranking_sort_keys())


def get_top_matches(index: Index, searches: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return the top ``k`` rows of `score_matches` per search, with their ``rank``."""
    return top_k(
        score_matches(index, searches), ["search"], weights.ranking_sort_keys(), k
    )

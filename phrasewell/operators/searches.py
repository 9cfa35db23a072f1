"""Parse raw queries into deduplicated, weighted searches.

Many queries are equivalent. Each searchable query is rewritten to a canonical form, its
``search``, so matching and scoring run once per search regardless of how often it was submitted.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import queries, weights
from phrasewell.functions.queries import AND, AND_NOT, OK
from phrasewell.operators import documents, matching
from phrasewell.scale.columns import with_computed
from phrasewell.scale.snapshots import Snapshot, join_snapshots, snapshot


def parse_queries(queries_df: DataFrame, text_column: str = "query_text") -> DataFrame:
    """Add each query's parsed components, its ``status`` and, if valid, its canonical ``search``.

    ``phrases`` are raw and ``clean_phrases`` are normalised. Documents are filtered by
    ``first_phrase`` and, if there is an ``operator``, by ``second_phrase``. Later phrases never
    filter documents, but under AND their terms still contribute to the score.
    """
    for columns in _parsing_steps(text_column):
        queries_df = with_computed(queries_df, **columns)
    return queries_df


@cache
def _parsing_steps(text_column: str) -> list[dict[str, Column]]:
    """Build the parsing expressions in dependency order. Cached, as this takes many JVM calls."""
    first_phrase = F.get("clean_phrases", 0)
    second_phrase = F.when(F.isnotnull("operator"), F.get("clean_phrases", 1))
    status = queries.status(text_column, first_phrase, second_phrase)
    canonical_query = F.when(
        F.col("operator") == AND_NOT,
        queries.build_query_text(F.slice("clean_phrases", 1, 2), AND_NOT),
    ).otherwise(queries.build_query_text(_scoring_phrases()))
    phrases = queries.extract_phrases(text_column)
    return [
        {
            "phrases": phrases,
            "clean_phrases": F.transform(phrases, queries.normalized),
            "operator": queries.extract_operator(text_column),
        },
        {
            "first_phrase": first_phrase,
            "second_phrase": second_phrase,
            "status": status,
            "search": F.when(status == OK, canonical_query),
        },
    ]


def filter_searchable(queries_df: DataFrame) -> DataFrame:
    """Parse queries and keep those that can be searched."""
    return parse_queries(queries_df).filter(F.col("status") == OK)


def snapshot_searchable_queries(queries_df: DataFrame) -> Snapshot:
    """Snapshot the searchable queries with ``search``, the join key for per-search results."""
    return snapshot(filter_searchable(queries_df).select(*queries_df.columns, "search"))


def get_query_phrases(queries_df: DataFrame) -> DataFrame:
    """Return the distinct normalised ``phrase`` values at any position in a searchable query."""
    searchable = filter_searchable(queries_df.select("query_text").distinct())
    return searchable.select(
        F.explode(F.array_remove("clean_phrases", "")).alias("phrase")
    ).distinct()


def get_first_phrases(queries_df: DataFrame) -> DataFrame:
    """Return the distinct normalised ``phrase`` values that searchable queries start with."""
    searchable = filter_searchable(queries_df.select("query_text").distinct())
    return searchable.select(F.col("first_phrase").alias("phrase")).distinct()


def _scoring_phrases() -> Column:
    non_empty_phrases = F.array_remove("clean_phrases", "")
    return F.when(F.col("operator") == AND, non_empty_phrases).otherwise(
        F.slice("clean_phrases", 1, 1)
    )


def compute_query_weights(
    tokenized: DataFrame, key: str, vocabulary: Snapshot
) -> DataFrame:
    """Convert distinct ``(key, tokens)`` rows into query vectors ``(key, words, query_length)``.

    ``words`` holds ``(term, qtf, df, idf, query_weight)`` for each in-vocabulary term, where the
    weight is ``(1 + log10 qtf) * idf``. Keys with no in-vocabulary terms are dropped.
    """
    term_counts = documents.explode_term_counts(documents.with_term_counts(tokenized))
    query_terms = snapshot(term_counts.withColumnRenamed("tf", "qtf"))
    query_weight = (weights.log_count("qtf") * F.col("idf")).alias("query_weight")
    word = F.struct("term", "qtf", "df", "idf", query_weight)
    squared_weights = F.transform(
        F.col("words.query_weight"), lambda weight: weight * weight
    )
    return (
        join_snapshots(
            query_terms, vocabulary.around(query_terms.rows.select("term")), "term"
        )
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(word)).alias("words"))
        .withColumn("query_length", F.sqrt(weights.array_sum(squared_weights)))
    )


def build_search_vectors(searches: DataFrame, vocabulary: Snapshot) -> DataFrame:
    """Build the query vector for each distinct ``search``."""
    scoring_terms = F.split(F.array_join(_scoring_phrases(), " "), " ")
    tokenized = parse_queries(_distinct(searches), "search").select(
        "search", scoring_terms.alias("tokens")
    )
    return compute_query_weights(tokenized, "search", vocabulary)


def prepare_searches(searches: DataFrame, vocabulary: Snapshot) -> Snapshot:
    """Prepare each distinct ``search`` for matching and scoring against one index."""
    anchored = _with_filters(
        build_search_vectors(searches, vocabulary), document_frequency
    )
    negated_candidate_count = F.when(F.col("negated"), F.col("commonness"))
    return matching.snapshot_with_anchors(
        anchored, n_negated_candidates=F.zeroifnull(F.sum(negated_candidate_count))
    )


def prepare_standing_searches(searches: DataFrame) -> Snapshot:
    """Prepare searches for matching future documents, assuming that longer words are rarer."""
    return snapshot(_with_filters(_distinct(searches), lambda word: -F.length(word)))


def document_frequency(word: Column) -> Column:
    """Return a term's document frequency from the row's ``words``, or 0 if out of vocabulary."""
    position = F.array_position(F.col("words.term"), word).cast("int")
    return F.coalesce(F.get("words", position - 1)["df"], F.lit(0))


def _distinct(searches: DataFrame) -> DataFrame:
    return searches.select("search").filter(F.isnotnull("search")).distinct()


def _with_filters(
    searches: DataFrame, frequency_fn: Callable[[Column], Column]
) -> DataFrame:
    is_negated = F.col("operator").eqNullSafe(AND_NOT)
    required_phrases = F.array_compact(
        F.array("first_phrase", F.when(~is_negated, F.col("second_phrase")))
    )
    parsed = parse_queries(searches, "search").select(
        *searches.columns,
        "first_phrase",
        "second_phrase",
        is_negated.alias("negated"),
        required_phrases.alias("required"),
    )
    return matching.with_anchor(parsed, "required", frequency_fn).drop("required")


def build_query_vectors(queries_df: DataFrame, vocabulary: Snapshot) -> DataFrame:
    """Return raw, log and unit weights per searchable query and in-vocabulary scoring term."""
    searchable = snapshot_searchable_queries(queries_df)
    vectors = snapshot(build_search_vectors(searchable.rows, vocabulary))
    return (
        join_snapshots(searchable, vectors, "search")
        .select(*queries_df.columns, "query_length", F.inline("words"))
        .select(
            *queries_df.columns,
            "term",
            "qtf",
            "idf",
            (F.col("qtf") * F.col("idf")).alias("raw_weight"),
            F.col("query_weight").alias("log_weight"),
            "query_length",
            weights.safe_divide("query_weight", "query_length").alias("query_unit"),
        )
    )

"""Evaluation of rankings against relevance judgments.

``topics`` has ``topic_id`` and ``query_text``; ``judgments`` has ``topic_id``, ``doc_id`` and a
``grade`` from 0 to 3. A document is relevant if its highest grade is 1 or more.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import weights
from phrasewell.functions.weights import COUNT_SCHEMES
from phrasewell.operators.documents import with_document_number
from phrasewell.operators.index import Index
from phrasewell.operators.search import rank_matches, sum_over_words
from phrasewell.operators.searches import parse_queries, prepare_searches
from phrasewell.scale.ranking import rank_within_groups
from phrasewell.scale.snapshots import Snapshot, checkpoint, with_merge_hint, snapshot

CUTOFF = 10
TOP_GRADE = 3
QUERY_SCHEMES = ("raw", "log")


def get_relevant_documents(judgments: DataFrame, indexed_docs: Snapshot) -> DataFrame:
    """Return relevant ``(topic_id, doc_id, grade)``, ignoring invalid grades and unindexed documents."""
    return (
        judgments.filter(F.col("grade").between(1, TOP_GRADE))
        .groupBy("topic_id", "doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(indexed_docs.lookup.select("doc_id"), "doc_id")
    )


def evaluate(index: Index, topics: DataFrame, judgments: DataFrame) -> DataFrame:
    """Compute precision@10, recall, average precision and nDCG@10 for every topic.

    The last three are null for a topic without relevant documents.
    """
    queries = _parse_topic_searches(topics)
    relevant_docs = _relevant_by_search(judgments, index.lengths, queries)
    rankings = checkpoint(rank_matches(index, queries.rows))
    match_counts = snapshot(
        rankings.groupBy("search").agg(F.count("*").alias("n_matches"))
    )
    return (
        queries.rows.join(match_counts.lookup, "search", "left")
        .join(
            with_merge_hint(_compute_ideal_metrics(relevant_docs)), "topic_id", "left"
        )
        .join(
            with_merge_hint(
                _aggregate_relevant_hits(rankings, relevant_docs, ["topic_id"])
            ),
            "topic_id",
            "left",
        )
        .fillna(0)
        .select(
            "topic_id",
            "n_matches",
            "n_relevant",
            (F.col("n_found_early") / CUTOFF).alias("precision_at_10"),
            F.try_divide("n_found", "n_relevant").alias("recall"),
            F.try_divide("precision_sum", "n_relevant").alias("average_precision"),
            F.try_divide("gain", "ideal_gain").alias("ndcg_at_10"),
        )
    )


def compare_weightings(
    index: Index, topics: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Compute mean average precision and mean nDCG for each pair of document and query TF schemes.

    Matches do not depend on the weights, so they are found once and scored under every pair.
    """
    lengths = _lengths_by_scheme(index)
    queries = _parse_topic_searches(topics)
    relevant_docs = _relevant_by_search(judgments, lengths, queries)
    ideal_metrics = snapshot(_compute_ideal_metrics(relevant_docs))

    scheme_pairs = list(itertools.product(COUNT_SCHEMES, QUERY_SCHEMES))
    exploded_scores = F.posexplode(
        F.array(*(_cosine_similarity(*pair) for pair in scheme_pairs))
    )
    scores = (
        index.match(prepare_searches(queries.rows, index.vocabulary))
        .join(lengths.lookup, "doc_id")
        .select("search", "doc_id", "doc_no", exploded_scores.alias("pair_no", "score"))
    )
    rankings = rank_within_groups(
        scores, ["search", "pair_no"], weights.ranking_sort_keys()
    )
    topic_metrics = (
        _aggregate_relevant_hits(rankings, relevant_docs, ["topic_id", "pair_no"])
        .join(ideal_metrics.lookup, "topic_id")
        .select(
            "pair_no",
            (F.col("precision_sum") / F.col("n_relevant")).alias("average_precision"),
            (F.col("gain") / F.col("ideal_gain")).alias("ndcg"),
        )
    )

    zero_metrics = index.spark.range(len(scheme_pairs), numPartitions=1).select(
        "id", F.lit(0), F.lit(0)
    )
    n_topics = F.lit(ideal_metrics.n_rows).cast("long")
    doc_schemes, query_schemes = (F.lit(list(names)) for names in zip(*scheme_pairs))
    pair_no = F.col("pair_no").cast("int")
    return (
        topic_metrics.union(zero_metrics)
        .groupBy(
            F.get(doc_schemes, pair_no).alias("doc_scheme"),
            F.get(query_schemes, pair_no).alias("query_scheme"),
        )
        .agg(
            n_topics.alias("n_topics"),
            F.try_divide(F.sum("average_precision"), n_topics).alias(
                "mean_average_precision"
            ),
            F.try_divide(F.sum("ndcg"), n_topics).alias("mean_ndcg_at_10"),
        )
    )


def _parse_topic_searches(topics: DataFrame) -> Snapshot:
    return snapshot(parse_queries(topics).select("topic_id", "search"))


def _relevant_by_search(
    judgments: DataFrame, indexed_docs: Snapshot, queries: Snapshot
) -> Snapshot:
    return snapshot(
        get_relevant_documents(judgments, indexed_docs).join(queries.lookup, "topic_id")
    )


def _compute_ideal_metrics(relevant_docs: Snapshot) -> DataFrame:
    """Compute ``n_relevant`` and the ideal DCG (``ideal_gain``) for each topic."""
    # Each grade level adds one unit of gain at the top n ranks, where n is the number of
    # documents with at least that grade.
    discounts = (1 / math.log2(rank + 1) for rank in range(1, CUTOFF + 1))
    cumulative_discounts = F.lit(list(itertools.accumulate(discounts, initial=0.0)))
    grade_counts = (
        F.count_if(F.col("grade") >= grade) for grade in range(1, TOP_GRADE + 1)
    )
    ideal_dcg = sum(
        F.get(cumulative_discounts, F.least(n, F.lit(CUTOFF)).cast("int"))
        for n in grade_counts
    )
    return relevant_docs.rows.groupBy("topic_id").agg(
        F.count("*").alias("n_relevant"), ideal_dcg.alias("ideal_gain")
    )


def _aggregate_relevant_hits(
    rankings: DataFrame, relevant_docs: Snapshot, group_keys: list[str]
) -> DataFrame:
    """Aggregate hit counts, summed precision and DCG over each ranking's relevant documents."""
    hits = rankings.join(relevant_docs.lookup, ["search", "doc_id"]).select(
        *group_keys, "rank", "grade"
    )
    is_within_cutoff = F.col("rank") <= CUTOFF
    discounted_gain = F.when(
        is_within_cutoff, F.col("grade") / F.log2(F.col("rank") + 1)
    ).otherwise(0.0)
    return (
        rank_within_groups(hits, group_keys, ["rank"], "found_no")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_found"),
            F.count_if(is_within_cutoff).alias("n_found_early"),
            F.sum(F.col("found_no") / F.col("rank")).alias("precision_sum"),
            F.sum(discounted_gain).alias("gain"),
        )
    )


def _lengths_by_scheme(index: Index) -> Snapshot:
    lengths = [
        F.sqrt(F.sum(F.pow(weight_fn(F.col("tf")) * F.col("idf"), 2))).alias(
            f"{scheme}_length"
        )
        for scheme, weight_fn in COUNT_SCHEMES.items()
    ]
    return snapshot(
        with_document_number(
            index.weigh(index.counts()).groupBy("doc_id").agg(*lengths)
        )
    )


def _cosine_similarity(doc_scheme: str, query_scheme: str) -> Column:
    def query_weight(word: Column) -> Column:
        return COUNT_SCHEMES[query_scheme](word["qtf"]) * word["idf"]

    dot_product = sum_over_words(
        lambda word, tf: query_weight(word)
        * COUNT_SCHEMES[doc_scheme](tf)
        * word["idf"]
    )
    query_norm = F.sqrt(sum_over_words(lambda word, _: F.pow(query_weight(word), 2)))
    return weights.safe_divide(dot_product, query_norm * F.col(f"{doc_scheme}_length"))

"""Learning to rank phrase matches from relevance judgments."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.functions.names import document_sort_keys
from phrasewell.functions.weights import array_sum, round_for_comparison
from phrasewell.models.matrix import gram_matrix, weighted_sum
from phrasewell.operators.evaluation import get_relevant_documents
from phrasewell.operators.index import TextIndex
from phrasewell.operators.rescoring import bm25_score
from phrasewell.operators.search import score_matches
from phrasewell.operators.searches import snapshot_searchable_queries
from phrasewell.scale.columns import with_computed
from phrasewell.scale.ranking import rank_within_groups
from phrasewell.scale.snapshots import checkpoint, snapshot

FEATURES = (
    "cosine",
    "bm25",
    "length",
    "phrase_hits",
    "phrase_repeats",
    "second_phrase_hits",
    "first_position",
    "relative_position",
    "in_opening",
)

_OPENING_TOKENS = 10
_RIDGE_PENALTY = 1e-3


def rerank(index: TextIndex, topics: DataFrame, judgments: DataFrame) -> DataFrame:
    """Train on the topics that are not ``held_out``, and rank all matches of the held-out topics.

    Returns ``(topic_id, doc_id, cosine_score, learned_score, rank)``. Without usable training
    data, the learned score falls back to the cosine score.
    """
    matches = checkpoint(extract_match_features(index, topics))
    relevant_docs = get_relevant_documents(judgments, index.lengths)
    coefficients = fit_ranker(matches.filter(~F.col("held_out")), relevant_docs)
    learned_score = F.col("cosine_score")
    if coefficients:
        learned_score = array_sum(
            F.zip_with("features", F.lit(coefficients), lambda x, c: x * c)
        )
    scored = matches.filter("held_out").select(
        "topic_id",
        "doc_id",
        "doc_no",
        "cosine_score",
        learned_score.alias("learned_score"),
    )
    sort_keys = [F.desc("learned_score"), *document_sort_keys()]
    return rank_within_groups(scored, ["topic_id"], sort_keys).drop("doc_no")


def extract_match_features(index: TextIndex, topics: DataFrame) -> DataFrame:
    """Add each match's ``doc_id``, ``doc_no``, ``cosine_score`` and ``features`` to the topics."""
    queries = snapshot_searchable_queries(topics)
    scores = score_matches(index, queries.rows).withColumn("bm25", bm25_score(index))
    matches = snapshot(scores.drop("words", "word_tfs"))
    texts = with_computed(index.texts, body=text.join_padded_tokens("tokens")).select(
        "doc_id", "body"
    )
    phrase_stats = with_computed(
        texts.join(matches.lookup, "doc_id"),
        position=text.first_position("body", "first_phrase"),
        n_hits=text.hit_count("body", "first_phrase"),
        n_second_hits=F.zeroifnull(text.hit_count("body", "second_phrase")),
    )
    return (
        phrase_stats.withColumns(
            {"cosine_score": F.col("score"), "features": _build_feature_array()}
        )
        .join(queries.lookup, "search")
        .select(*topics.columns, "doc_id", "doc_no", "cosine_score", "features")
    )


def _build_feature_array() -> Column:
    # Round scores so floating-point error in a distributed sum cannot reorder duplicate documents.
    features = {
        "cosine": round_for_comparison("score") / 1e9,
        "bm25": F.log1p("bm25"),
        "length": F.log("n_tokens"),
        "phrase_hits": F.log1p("n_hits"),
        "phrase_repeats": F.col("n_hits") > 1,
        "second_phrase_hits": F.log1p("n_second_hits"),
        "first_position": F.log("position"),
        "relative_position": F.col("position") / F.col("n_tokens"),
        "in_opening": F.col("position") <= _OPENING_TOKENS,
    }
    return F.array(*(features[name].cast("double") for name in FEATURES))


def fit_ranker(matches: DataFrame, relevant_docs: DataFrame) -> list[float] | None:
    """Fit the coefficients of `FEATURES` that best predict grade differences within a topic.

    Least squares on features centred per topic fits the pairwise differences between a topic's
    matches without materializing the pairs. Unjudged matches count as irrelevant. Returns
    None if no topic has matches with different grades and features.
    """
    vector_size = len(FEATURES) + 1
    training_data = checkpoint(
        matches.join(
            snapshot(relevant_docs).lookup, ["topic_id", "doc_id"], "left"
        ).select(
            "topic_id",
            F.array_append("features", F.zeroifnull("grade").cast("double")).alias(
                "vector"
            ),
        )
    )
    topic_sums = training_data.groupBy("topic_id").agg(
        F.count("*").alias("n"), weighted_sum("1", vector_size)
    )
    scaled_sum = F.transform("vector", lambda total: total / F.sqrt("n")).alias(
        "vector"
    )
    gram = gram_matrix(training_data, vector_size)
    scatter = gram - gram_matrix(topic_sums.select(scaled_sum), vector_size)

    has_variance = np.diag(scatter) > 1e-9 * np.diag(gram)
    feature_indices = np.flatnonzero(has_variance[:-1])
    if not has_variance[-1] or not feature_indices.size:
        return None
    feature_scatter = scatter[np.ix_(feature_indices, feature_indices)]
    penalty = _RIDGE_PENALTY * np.diag(np.diag(feature_scatter))
    coefficients = np.zeros(len(FEATURES))
    coefficients[feature_indices] = np.linalg.solve(
        feature_scatter + penalty, scatter[feature_indices, -1]
    )
    return coefficients.round(6).tolist()

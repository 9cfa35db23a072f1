"""Term co-occurrence analysis: collocations, related terms and graph centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.models.matrix import SparseMatrix
from phrasewell.operators.documents import (
    explode_term_counts,
    explode_tokens,
    with_term_counts,
)
from phrasewell.operators.index import Index
from phrasewell.operators.matching import filter_postings_by_terms
from phrasewell.scale.ranking import top_k
from phrasewell.scale.scratch import shuffle_cleanup
from phrasewell.scale.snapshots import (
    Snapshot,
    checkpoint,
    join_by_frequency,
    with_merge_hint,
    snapshot,
)

_LINKS_PER_SALT = 50_000


def score_collocations(documents: DataFrame, min_occurrences: int = 5) -> DataFrame:
    """Score bigrams by pointwise mutual information (PMI), using base-10 logarithms."""
    bigrams = documents.select(text.bigrams("tokens").alias("tokens"))
    pair_counts = snapshot(
        explode_term_counts(with_term_counts(bigrams))
        .groupBy("term")
        .agg(F.sum("tf").alias("n_occurrences"), F.count("*").alias("n_documents"))
        .select(
            F.substring_index("term", " ", 1).alias("first_term"),
            F.substring_index("term", " ", -1).alias("second_term"),
            "n_occurrences",
            "n_documents",
        ),
        bulk=True,
        n_total=F.sum("n_occurrences"),
    )
    frequent_pairs = pair_counts.rows.filter(F.col("n_occurrences") >= min_occurrences)
    for term_column, count_column in (
        ("first_term", "n_starting"),
        ("second_term", "n_ending"),
    ):
        marginals = pair_counts.rows.groupBy(term_column).agg(
            F.sum("n_occurrences").alias(count_column)
        )
        frequent_terms = snapshot(
            marginals.filter(F.col(count_column) >= min_occurrences)
        )
        frequent_pairs = join_by_frequency(
            frequent_pairs, frequent_terms, term_column, count_column
        )
    observed = F.col("n_occurrences") * float(pair_counts.totals["n_total"] or 0)
    expected = F.col("n_starting").cast("double") * F.col("n_ending")
    return frequent_pairs.select(
        *pair_counts.rows.columns, F.log10(observed / expected).alias("pmi")
    )


def find_related_terms(index: Index, terms: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms per input term (``word``) by Jaccard similarity of document sets."""
    query_postings = index.weigh(
        filter_postings_by_terms(index.counts(), terms)
    ).select("doc_id", F.col("term").alias("word"), F.col("df").alias("word_df"))
    cooccurrences = (
        index.counts(snapshot(query_postings).lookup)
        .filter(F.col("term") != F.col("word"))
        .groupBy("word", "word_df", "term")
        .agg(F.count("*").alias("n_shared"))
    )
    union_size = F.col("word_df") + F.col("df") - F.col("n_shared")
    scored = cooccurrences.join(index.vocabulary.lookup, "term").withColumn(
        "jaccard", F.col("n_shared") / union_size
    )
    top_terms = top_k(scored, ["word"], [F.desc("jaccard"), "term"], k)
    return top_terms.select(
        "word", "rank", F.col("term").alias("related_term"), "n_shared", "jaccard"
    )


def compute_term_centrality(
    documents: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the term adjacency graph and return ``(term, link_weight, score)``.

    An edge's weight is how often two different terms are adjacent, in either order. Dangling
    nodes (terms without edges) distribute their score across all terms. They all have the same
    score, which is tracked as a scalar outside the DataFrame. Edges stay in their matrix blocks,
    and scores are shuffled between blocks without being collected to the driver.
    """
    nodes, transition_matrix = _build_term_graph(documents)
    n_terms = max(nodes.n_rows, 1)
    n_dangling = nodes.totals["n_unlinked"]
    base_score = 1 / n_terms
    initial_scores = nodes.rows.select(
        F.col("node").alias("term_id"), F.array(F.lit(base_score)).alias("vector")
    )
    scores = snapshot(initial_scores, bulk=True)
    with shuffle_cleanup(documents.sparkSession):
        for _ in range(n_iterations):
            base_score = (1 - damping + damping * n_dangling * base_score) / n_terms
            score = F.array(base_score + damping * F.col("vector")[0])
            next_scores = (
                transition_matrix.times(scores, 1)
                .select("doc_id", score)
                .toDF("term_id", "vector")
            )
            scores = snapshot(next_scores, bulk=True).for_next_iteration()
    final_scores = with_merge_hint(
        scores.rows.selectExpr("term_id AS node", "vector[0] AS score")
    )
    return nodes.rows.join(final_scores, "node", "left").select(
        "term", "link_weight", F.coalesce("score", F.lit(base_score)).alias("score")
    )


def _build_term_graph(documents: DataFrame) -> tuple[Snapshot, SparseMatrix]:
    """Return terms with node ids, and a transition matrix whose rows hold the incoming edges."""
    # Pair the last token with itself so that terms without edges still become nodes.
    next_token = F.coalesce(F.get("tokens", F.col("position")), "term")
    pair_counts = checkpoint(
        explode_tokens(documents)
        .groupBy(
            F.least("term", next_token).alias("a"),
            F.greatest("term", next_token).alias("b"),
        )
        .count()
    )
    edges = pair_counts.selectExpr(
        "stack(2, a, b, b, a) AS (term, other)", "IF(a = b, 0, count) AS weight"
    )
    nodes = snapshot(
        edges.groupBy("term")
        .agg(F.sum("weight").alias("link_weight"), F.count("*").alias("degree"))
        .withColumn("node", F.monotonically_increasing_id()),
        n_unlinked=F.count_if(F.col("link_weight") == 0),
    )
    outgoing = join_by_frequency(
        edges.filter(F.col("weight") > 0), nodes, "term", "degree"
    ).select(
        F.col("node").alias("source"),
        F.col("other").alias("term"),
        (F.col("weight") / F.col("link_weight")).alias("share"),
    )
    salt = F.pmod("source", F.ceil(F.col("degree") / _LINKS_PER_SALT)).alias("salt")
    salted_edges = join_by_frequency(outgoing, nodes, "term", "degree").select(
        "source", F.col("node").alias("target"), "share", salt
    )
    incoming = F.collect_list(F.struct("source", "share")).alias("links")
    adjacency_lists = salted_edges.groupBy("target", "salt").agg(incoming)
    matrix_rows = adjacency_lists.selectExpr(
        "target AS doc_id", "links.source AS term_ids", "links.share AS unit_weights"
    )
    return nodes, SparseMatrix(matrix_rows, in_parts=True, broadcast=False)

"""Alternative scoring for phrase matches: BM25 and per-collection cosine similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import weights
from phrasewell.operators.documents import with_document_number
from phrasewell.operators.index import Index, TextIndex
from phrasewell.operators.search import PAGE_SIZE, score_matches, sum_over_words
from phrasewell.operators.searches import snapshot_searchable_queries, prepare_searches
from phrasewell.scale.ranking import rank_within_groups, top_k
from phrasewell.scale.snapshots import Snapshot, join_by_frequency, snapshot


def bm25_score(index: Index) -> Column:
    """Return the BM25 score for a `score_matches` row. Repeated query terms count once."""
    avg_doc_length = index.n_tokens / index.n_documents if index.n_documents else 1.0
    relative_length = F.col("n_tokens") / avg_doc_length
    return sum_over_words(
        lambda word, tf: weights.bm25(
            tf, word["df"], relative_length, index.n_documents
        )
    )


def bm25_search(index: Index, queries: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return each query's top ``k`` matches by BM25, with their ``cosine_rank`` for comparison."""
    searchable = snapshot_searchable_queries(queries)
    scores = score_matches(index, searchable.rows).select(
        "search",
        "doc_id",
        "doc_no",
        F.col("score").alias("cosine"),
        bm25_score(index).alias("score"),
    )
    ranked = rank_within_groups(
        scores, ["search"], weights.ranking_sort_keys("cosine"), "cosine_rank"
    )
    return (
        top_k(ranked, ["search"], weights.ranking_sort_keys(), k)
        .join(searchable.lookup, "search")
        .select(*queries.columns, "rank", "doc_id", "score", "cosine_rank")
    )


def search_collections(
    index: TextIndex, queries: DataFrame, column: str, k: int = 3
) -> DataFrame:
    """Return each query's top ``k`` matches per collection, using per-collection TF-IDF weights.

    ``column`` identifies the collection and must be present and non-null in the indexed documents.
    Matching does not depend on corpus statistics, so all collections are matched in one pass.
    """
    vocabulary = _build_collection_vocabularies(index, column)
    counts_with_idf = join_by_frequency(
        index.counts(), vocabulary, [column, "term"], "df"
    )
    doc_norms = counts_with_idf.groupBy("doc_id", column).agg(
        F.sqrt(F.sum(F.pow(F.col("tf") * F.col("idf"), 2))).alias("doc_length")
    )

    searchable = snapshot_searchable_queries(queries)
    terms_with_tf = F.arrays_zip(
        F.col("words").alias("word"), F.col("word_tfs").alias("tf")
    )
    matched_terms = (
        index.match(prepare_searches(searchable.rows, index.vocabulary))
        .join(snapshot(with_document_number(doc_norms)).lookup, "doc_id")
        .select("*", F.inline(terms_with_tf))
        .select(
            "search",
            column,
            "doc_id",
            "doc_no",
            "doc_length",
            "word.term",
            "word.qtf",
            "tf",
        )
    )
    query_weight = weights.log_count("qtf") * F.col("idf")
    dot_product = F.sum(query_weight * F.col("tf") * F.col("idf"))
    query_norm = F.sqrt(F.sum(query_weight * query_weight))
    scores = (
        join_by_frequency(matched_terms, vocabulary, [column, "term"], "df")
        .groupBy("doc_id", "search", column, "doc_no", "doc_length")
        .agg(
            weights.safe_divide(dot_product, query_norm * F.col("doc_length")).alias(
                "score"
            )
        )
    )
    return (
        top_k(scores, ["search", column], weights.ranking_sort_keys(), k)
        .join(searchable.lookup, "search")
        .select(*queries.columns, column, "rank", "doc_id", "score")
    )


def _build_collection_vocabularies(index: TextIndex, column: str) -> Snapshot:
    collection_sizes = snapshot(
        index.texts.groupBy(column).agg(F.count("*").alias("n_documents"))
    )
    return snapshot(
        index.counts()
        .groupBy(column, "term")
        .agg(F.count("*").alias("df"))
        .join(collection_sizes.lookup, column)
        .select(
            column, "term", "df", weights.idf("df", F.col("n_documents")).alias("idf")
        )
    )

"""Jobs that run ad hoc queries and saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.operators import free_text, rescoring, result_views, search
from phrasewell.operators.changes import apply_changes
from phrasewell.operators.documents import tokenize_files
from phrasewell.operators.index import Index, TextIndex
from phrasewell.operators.pages import first_pages
from phrasewell.plans.common import (
    rename_id_to_file_name,
    load_corpus_documents,
    build_corpus_index,
    resolve_output_folder,
)
from phrasewell.sources.index_store import IndexStore
from phrasewell.sources.tables import (
    CORPUS_FILES,
    DOCUMENTS,
    FILE_CHANGES,
    SAVED_SEARCHES,
    write_table,
)


def search_documents(spark: SparkSession, data_dir: str, query_text: str) -> DataFrame:
    """Search the ``documents`` table for ``query_text`` and return ranked results."""
    return search.search_texts(
        DOCUMENTS.read(spark, data_dir), query_text, "doc_id", "text"
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the documents that contain the phrase "of the"."""
    return search_documents(spark, data_dir, '"of the"')


def search_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the documents that contain both "of the" and "in the"."""
    return search_documents(spark, data_dir, '"of the" AND "in the"')


def search_and_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the documents that contain "of the" but not "in the"."""
    return search_documents(spark, data_dir, '"of the" AND NOT "in the"')


def write_rankings(index: Index, searches: DataFrame, output_dir: str) -> DataFrame:
    """Write full rankings for ``(search_id, query_text)`` rows and quarantine invalid queries."""
    write_table(search.find_invalid_queries(searches), f"{output_dir}/bad_searches")
    return write_table(
        _format_results(search.search_table(index, searches)), f"{output_dir}/rankings"
    )


def search_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all matches for each saved search and quarantine invalid queries."""
    return write_rankings(
        *_load_index_and_searches(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )


def saved_index_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each saved search's first page from the saved index, building the index if missing."""
    store = IndexStore(spark, f"{resolve_output_folder(spark, output_dir)}/index")
    if not store.exists():
        store.save(build_corpus_index(spark, data_dir))
    return _format_results(
        first_pages(store.open(), SAVED_SEARCHES.read(spark, data_dir))
    )


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the score of each saved search result by term."""
    return _format_results(
        search.explain_scores(*_load_index_and_searches(spark, data_dir))
    )


def matrix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the term counts and weights of each search's top 10 documents."""
    return _format_results(
        result_views.pivot_top_results(*_load_index_and_searches(spark, data_dir))
    )


def result_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snippets around the matched phrase for each search's top 10 results."""
    return _format_results(
        result_views.build_snippets(*_load_index_and_searches(spark, data_dir))
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's matches by collection and by last-modified year."""
    facets = result_views.get_file_facets(CORPUS_FILES.read(spark, data_dir))
    counts = result_views.count_facets(
        *_load_index_and_searches(spark, data_dir), facets
    )
    return _format_results(counts).withColumnRenamed("best_doc_id", "best_file")


def ranking_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's first result page before and after the pending file changes."""
    baseline_index, searches = _load_index_and_searches(spark, data_dir)
    updated_files = apply_changes(
        CORPUS_FILES.read(spark, data_dir), FILE_CHANGES.read(spark, data_dir)
    )
    return _format_results(
        result_views.compute_ranking_drift(
            baseline_index, TextIndex(tokenize_files(updated_files)), searches
        )
    )


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's top 10 matches by BM25, along with their cosine similarity ranks."""
    return _format_results(
        rescoring.bm25_search(*_load_index_and_searches(spark, data_dir))
    )


def per_collection_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each collection as an independent corpus and return its top 3 results."""
    collection_col = "collection_name"
    index = TextIndex(
        load_corpus_documents(spark, data_dir, keep=[collection_col]).filter(
            F.isnotnull(collection_col)
        )
    )
    return _format_results(
        rescoring.search_collections(
            index, SAVED_SEARCHES.read(spark, data_dir), collection_col
        )
    )


def free_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 documents most similar to each search's terms, without phrase filtering."""
    index = build_corpus_index(spark, data_dir, positional=False)
    return _format_results(
        free_text.free_text_search(index, SAVED_SEARCHES.read(spark, data_dir))
    )


def feedback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each search using pseudo-relevance feedback to find documents without the phrase."""
    return _format_results(
        free_text.feedback_search(*_load_index_and_searches(spark, data_dir))
    )


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 documents most similar to each search's top result."""
    index, searches = _load_index_and_searches(spark, data_dir)
    similar_docs = free_text.more_like(index, free_text.top_results(index, searches))
    return rename_id_to_file_name(similar_docs).withColumnRenamed(
        "seed_id", "seed_file"
    )


def _load_index_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[TextIndex, DataFrame]:
    return build_corpus_index(spark, data_dir), SAVED_SEARCHES.read(spark, data_dir)


def _format_results(results: DataFrame) -> DataFrame:
    return rename_id_to_file_name(results).drop("query_text")

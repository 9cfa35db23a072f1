"""Jobs that extract keywords and significant phrases from the corpus."""

from pyspark.sql import DataFrame, SparkSession

from phrasewell.functions.names import is_indexable
from phrasewell.operators import (
    cooccurrence,
    estimates,
    keywords,
    query_log,
    recurring,
    summaries,
)
from phrasewell.operators.index import TextIndex
from phrasewell.plans.common import (
    rename_id_to_file_name,
    load_corpus_documents,
    build_corpus_index,
    build_corpus_vocabulary,
)
from phrasewell.sources.tables import CORPUS_FILES, SAVED_SEARCHES


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's top 5 terms by weight."""
    return rename_id_to_file_name(
        keywords.extract_document_keywords(
            build_corpus_index(spark, data_dir, positional=False)
        )
    )


def document_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a three-sentence extractive summary of each document based on term weight coverage."""
    files = CORPUS_FILES.read(spark, data_dir).filter(is_indexable("file_name"))
    sentences = summaries.split_sentences(files, "file_name", "file_text")
    return rename_id_to_file_name(
        summaries.summarize(sentences, build_corpus_vocabulary(spark, data_dir))
    )


def collection_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each collection's top 10 terms by mean normalized weight."""
    index = TextIndex(
        load_corpus_documents(spark, data_dir, keep=["collection_name"]),
        positional=False,
    )
    return keywords.extract_group_keywords(index, "collection_name")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams by observed versus expected frequency to find candidate phrase queries."""
    return cooccurrence.score_collocations(load_corpus_documents(spark, data_dir))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 10 query expansion terms for each term from a single-word saved search."""
    terms = query_log.get_single_word_terms(SAVED_SEARCHES.read(spark, data_dir))
    return cooccurrence.find_related_terms(
        build_corpus_index(spark, data_dir, positional=False), terms
    )


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most central terms by running PageRank on the word adjacency graph."""
    return cooccurrence.compute_term_centrality(load_corpus_documents(spark, data_dir))


def recurring_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine phrases of any length with a high document frequency, for a phrase dictionary."""
    return recurring.mine_recurring_phrases(load_corpus_documents(spark, data_dir))


def frequent_phrases_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent trigrams, as candidates for precomputing search results."""
    frequent_phrases = estimates.find_frequent_phrases(
        load_corpus_documents(spark, data_dir)
    )
    return frequent_phrases.withColumnRenamed("count", "approx_count")


def hit_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many documents contain each pair of saved search terms, for hit count hints."""
    terms = query_log.get_query_terms(SAVED_SEARCHES.read(spark, data_dir))
    return estimates.estimate_joint_hit_counts(
        load_corpus_documents(spark, data_dir), terms
    )

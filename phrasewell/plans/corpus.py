"""Jobs that profile the corpus."""

from pyspark.sql import DataFrame, SparkSession

from phrasewell.operators import corpus_profile, documents, estimates
from phrasewell.plans.common import (
    rename_id_to_file_name,
    load_corpus_documents,
    build_corpus_index,
    build_corpus_vocabulary,
)
from phrasewell.sources.tables import CORPUS_FILES


def document_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file with its indexing status, label, number and report sort order."""
    return documents.build_catalog(CORPUS_FILES.read(spark, data_dir))


def term_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every token of every document with its position."""
    return rename_id_to_file_name(
        documents.explode_tokens(load_corpus_documents(spark, data_dir)).drop("tokens")
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of files, documents, terms, tokens and postings."""
    return corpus_profile.compute_corpus_stats(CORPUS_FILES.read(spark, data_dir))


def posting_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frequency band's share of the index to help identify stop words."""
    return corpus_profile.compute_frequency_bands(
        build_corpus_vocabulary(spark, data_dir)
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, tokens and new terms by month to help forecast index size."""
    docs = load_corpus_documents(spark, data_dir, keep=["modified_at"])
    return corpus_profile.compute_vocabulary_growth(docs, "modified_at")


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term and bigram counts per collection without building an index."""
    docs = load_corpus_documents(spark, data_dir, keep=["collection_name"])
    return estimates.estimate_vocabulary_sizes(docs, "collection_name")


def length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of token count and vector length per collection."""
    doc_collections = CORPUS_FILES.read(spark, data_dir).selectExpr(
        "file_name AS doc_id", "collection_name"
    )
    return estimates.estimate_length_quantiles(
        build_corpus_index(spark, data_dir, positional=False), doc_collections
    )

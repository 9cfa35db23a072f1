"""Jobs that replay and analyze the query log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.operators import chains, phrases, query_log, search, searches, spelling
from phrasewell.operators.follow_ups import suggest_follow_ups
from phrasewell.operators.pages import first_pages
from phrasewell.operators.staleness import compute_staleness
from phrasewell.plans.common import (
    rename_id_to_file_name,
    load_corpus_documents,
    build_corpus_index,
    build_corpus_vocabulary,
    resolve_output_folder,
)
from phrasewell.scale.snapshots import checkpoint
from phrasewell.sources.tables import FILE_CHANGES, QUERY_LOG, write_table

PRUNED_QUALITY = 0.9


def query_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each logged query into phrases and an operator, and quarantine invalid queries."""
    queries = checkpoint(_read_distinct_queries(spark, data_dir))
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/quarantined_queries"
    write_table(search.find_invalid_queries(queries), quarantine_path)
    first_words = text.words(F.coalesce(F.get("phrases", 0), F.lit(""))).alias(
        "first_words"
    )
    parsed = searches.parse_queries(queries)
    return parsed.select("query_id", "phrases", "operator", first_words, "status")


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw, logarithmic and normalized term weights for each logged query."""
    vocabulary = build_corpus_vocabulary(spark, data_dir)
    return searches.build_query_vectors(
        _read_distinct_queries(spark, data_dir), vocabulary
    ).drop("query_text")


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the query log and return each query's top 10 results and total match count."""
    pages = first_pages(
        build_corpus_index(spark, data_dir), _read_distinct_queries(spark, data_dir)
    )
    return rename_id_to_file_name(pages).drop("query_text")


def term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain each term from a single-word query."""
    terms = query_log.get_single_word_terms(QUERY_LOG.read(spark, data_dir))
    return rename_id_to_file_name(
        query_log.look_up_terms(load_corpus_documents(spark, data_dir), terms)
    )


def phrase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and first position of each logged multi-word phrase."""
    query_phrases = searches.get_query_phrases(QUERY_LOG.read(spark, data_dir))
    multiword_phrases = query_phrases.filter(F.col("phrase").contains(" "))
    return rename_id_to_file_name(
        phrases.phrase_hits(load_corpus_documents(spark, data_dir), multiword_phrases)
    )


def proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match two-word phrases whose words occur within five positions, in either order."""
    return rename_id_to_file_name(
        phrases.find_proximity_matches(
            *_load_documents_and_first_phrases(spark, data_dir)
        )
    )


def wildcard_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged wildcard phrases, treating a word that ends in ``*`` as a prefix."""
    return rename_id_to_file_name(
        phrases.find_wildcard_matches(
            *_load_documents_and_first_phrases(spark, data_dir)
        )
    )


def phrase_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three most frequent next words for each logged phrase."""
    return phrases.suggest_completions(
        *_load_documents_and_first_phrases(spark, data_dir)
    )


def boolean_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count AND and AND NOT matches for each phrase pair in the logged Boolean queries."""
    log = QUERY_LOG.read(spark, data_dir)
    return query_log.count_boolean_matches(build_corpus_index(spark, data_dir), log)


def boolean_chain_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logged chains of AND, OR and AND NOT, applying every phrase as a filter."""
    log = QUERY_LOG.read(spark, data_dir)
    return rename_id_to_file_name(
        chains.search_chains(build_corpus_index(spark, data_dir), log)
    )


def zero_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid queries that return no results, with the reason and user count."""
    log = QUERY_LOG.read(spark, data_dir)
    return query_log.find_zero_result_queries(build_corpus_index(spark, data_dir), log)


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each out-of-vocabulary word in the query log."""
    vocabulary = build_corpus_vocabulary(spark, data_dir)
    unknown_words = spelling.find_unknown_words(
        vocabulary, QUERY_LOG.read(spark, data_dir)
    )
    return spelling.suggest_corrections(vocabulary, unknown_words)


def index_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each query's false negatives and false positives if the index is never updated."""
    changes = FILE_CHANGES.read(spark, data_dir)
    log = QUERY_LOG.read(spark, data_dir)
    return compute_staleness(build_corpus_index(spark, data_dir), changes, log)


def query_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each query's top 5 follow-up queries that return results, ranked by user count."""
    return suggest_follow_ups(
        build_corpus_index(spark, data_dir), QUERY_LOG.read(spark, data_dir)
    )


def _read_distinct_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return QUERY_LOG.read(spark, data_dir).select("query_id", "query_text").distinct()


def _load_documents_and_first_phrases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    log = QUERY_LOG.read(spark, data_dir)
    return load_corpus_documents(spark, data_dir), searches.get_first_phrases(log)

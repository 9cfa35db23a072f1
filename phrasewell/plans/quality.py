"""Jobs that evaluate and improve ranking quality using test topics and relevance judgments."""

from pyspark.sql import DataFrame, SparkSession

from phrasewell.models import ranker
from phrasewell.operators import evaluation
from phrasewell.operators.index import TextIndex
from phrasewell.plans.common import rename_id_to_file_name, build_corpus_index
from phrasewell.sources.tables import JUDGMENTS, TEST_TOPICS


def retrieval_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, average precision and nDCG for each test topic."""
    return evaluation.evaluate(*_load_test_collection(spark, data_dir))


def weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranking quality across raw, logarithmic and binary term frequency weighting."""
    return evaluation.compare_weightings(*_load_test_collection(spark, data_dir))


def learned_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a reranker on the relevance judgments and apply it to held-out topics."""
    return rename_id_to_file_name(
        ranker.rerank(*_load_test_collection(spark, data_dir))
    )


def _load_test_collection(
    spark: SparkSession, data_dir: str
) -> tuple[TextIndex, DataFrame, DataFrame]:
    judgments = JUDGMENTS.read(spark, data_dir).withColumnRenamed("file_name", "doc_id")
    return (
        build_corpus_index(spark, data_dir),
        TEST_TOPICS.read(spark, data_dir),
        judgments,
    )

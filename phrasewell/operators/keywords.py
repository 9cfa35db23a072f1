"""TF-IDF keyword extraction for documents and groups of documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.functions.weights import round_for_comparison
from phrasewell.operators.index import Index, TextIndex
from phrasewell.scale.ranking import top_k
from phrasewell.scale.snapshots import snapshot


def extract_document_keywords(index: Index, k: int = 5) -> DataFrame:
    """Return each document's top ``k`` terms by weight, considering only positive weights.

    Output columns: ``(doc_id, rank, term, tf, weight)``.
    """
    weighted = index.weigh(index.counts()).filter(F.col("weight") > 0)
    top_terms = top_k(
        weighted, ["doc_id"], [round_for_comparison("weight").desc(), "term"], k
    )
    return top_terms.select("doc_id", "rank", "term", "tf", "weight")


def extract_group_keywords(index: TextIndex, group_col: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms by mean unit weight for each non-null value of ``group_col``.

    The mean is over all documents in the group; ``n_documents`` counts those containing the term.
    """
    group_sizes = snapshot(
        index.texts.groupBy(group_col).agg(F.count("*").alias("group_size"))
    )
    mean_weights = (
        index.unit_weights()
        .filter(F.col("unit_weight") > 0)
        .groupBy(group_col, "term")
        .agg(F.sum("unit_weight").alias("total"), F.count("*").alias("n_documents"))
        .join(group_sizes.lookup, group_col)
        .withColumn("mean_weight", F.col("total") / F.col("group_size"))
    )
    top_terms = top_k(
        mean_weights,
        [group_col],
        [round_for_comparison("mean_weight").desc(), "term"],
        k,
    )
    return top_terms.select(group_col, "rank", "term", "mean_weight", "n_documents")

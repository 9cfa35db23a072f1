"""Latent semantic search, which finds relevant documents even if they contain no query terms."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasewell.functions.weights import SCORE_DECIMALS, array_sum, ranking_sort_keys
from phrasewell.models.latent import LatentIndex
from phrasewell.operators.documents import with_document_number
from phrasewell.operators.index import Index
from phrasewell.operators.search import PAGE_SIZE
from phrasewell.operators.searches import (
    snapshot_searchable_queries,
    build_search_vectors,
)
from phrasewell.scale.columns import with_computed
from phrasewell.scale.ranking import number_rows, top_k
from phrasewell.scale.snapshots import Snapshot, checkpoint, snapshot
from phrasewell.sources.tables import read_table

_SCORES_PER_BATCH = 2**22


def search_concepts(
    index: Index,
    model: LatentIndex,
    queries: DataFrame,
    k: int = PAGE_SIZE,
    query_block_size: int = 8192,
) -> DataFrame:
    """Return each query with its ``k`` nearest documents by cosine similarity in latent space.

    The new columns are ``doc_id``, ``rank``, ``score``, ``n_shared_words`` (positive idf only),
    ``query_coordinates`` and ``coordinates``. Phrases and operators do not filter results, and
    zero vectors are excluded. Each block of ``query_block_size`` queries is scored against the
    documents map-side, and each task emits only candidates in or near its local top ``k``.
    """
    searches = snapshot_searchable_queries(queries)
    vectors = build_search_vectors(searches.rows, index.vocabulary)
    query_terms = snapshot(
        vectors.select("search", F.inline("words")).filter(F.col("idf") > 0)
    )
    weighted_vector = F.transform(
        "directions", lambda value: value * F.col("query_weight")
    ).alias("pull")
    # Sum in term order so that queries with equal weights get identical coordinates.
    vector_sum = F.aggregate(
        F.sort_array(F.collect_list(F.struct("term", weighted_vector)))["pull"],
        F.array_repeat(F.lit(0.0), model.n_dimensions),
        lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b),
    )
    term_vectors = model.terms.join(query_terms.lookup, "term")
    projected_queries = term_vectors.groupBy("search").agg(
        vector_sum.alias("query_coordinates")
    )

    nonzero_queries = _drop_zero_vectors(projected_queries, "query_coordinates")
    numbered_queries = snapshot(number_rows(nonzero_queries, ["search"], "query_no"))
    documents = _drop_zero_vectors(with_document_number(model.documents), "coordinates")
    nearest_docs = _find_nearest_documents(
        documents, numbered_queries, k, query_block_size
    )
    top_hits = snapshot(nearest_docs.join(numbered_queries.lookup, "query_no"))

    term_counts = index.counts(top_hits.lookup.select("doc_id", "search"))
    shared_counts = (
        term_counts.join(query_terms.lookup, ["search", "term"])
        .groupBy("search", "doc_id")
        .count()
    )
    n_shared = F.zeroifnull("count").cast("int").alias("n_shared_words")
    result_columns = [
        "doc_id",
        "rank",
        "score",
        n_shared,
        "query_coordinates",
        "coordinates",
    ]
    return (
        top_hits.rows.join(
            top_hits.with_rows(shared_counts).lookup, ["search", "doc_id"], "left"
        )
        .join(searches.lookup, "search")
        .select(*queries.columns, *result_columns)
    )


def _find_nearest_documents(
    documents: DataFrame, queries: Snapshot, k: int, query_block_size: int
) -> DataFrame:
    """Return the top ``k`` documents for each ``query_no``, with their ``score`` and ``rank``."""
    schema = (
        StructType([*documents.schema]).add("query_no", "long").add("score", "double")
    )
    results = [
        read_table(documents.sparkSession, schema).withColumn(
            "rank", F.lit(0).cast("long")
        )
    ]
    for start in range(1, queries.n_rows + 1, query_block_size):
        block = queries.rows.filter(
            F.col("query_no").between(start, start + query_block_size - 1)
        )
        table = block.select("query_no", "query_coordinates").toArrow()
        numbers = table["query_no"].to_numpy()
        query_vectors = _normalise_vectors(table["query_coordinates"])
        candidates = documents.mapInArrow(
            partial(_top_k_candidates, numbers, query_vectors, k), schema
        )
        results.append(
            checkpoint(top_k(candidates, ["query_no"], ranking_sort_keys(), k))
        )
    return reduce(DataFrame.unionByName, results)


def _top_k_candidates(
    numbers: np.ndarray, queries: np.ndarray, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield documents that beat or tie the task's running ``k``-th best score for each query."""
    top_scores = np.full((k, len(queries)), -np.inf)
    chunk_size = max(1, _SCORES_PER_BATCH // len(queries))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            doc_vectors = _normalise_vectors(chunk["coordinates"])
            scores = doc_vectors @ queries.T
            top_scores = np.partition(np.vstack([top_scores, scores]), -k, axis=0)[-k:]
            doc_idx, query_idx = np.nonzero(
                scores >= top_scores[0] - 2 * 10.0**-SCORE_DECIMALS
            )
            # Unlike BLAS, einsum gives bit-identical scores regardless of position in the batch.
            stable_scores = np.einsum(
                "ij,ij->i", doc_vectors[doc_idx], queries[query_idx]
            )
            candidates = chunk.take(doc_idx).append_column(
                "query_no", pa.array(numbers[query_idx])
            )
            yield candidates.append_column("score", pa.array(stable_scores))


def _normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _drop_zero_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    with_norm = with_computed(df, length=_length(vector_col))
    return checkpoint(with_norm.filter(F.col("length") > 0).drop("length"))


def _length(vector_col: str) -> Column:
    return F.sqrt(array_sum(F.transform(vector_col, lambda value: value * value)))

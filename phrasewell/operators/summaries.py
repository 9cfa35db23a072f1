"""Extractive summaries that greedily select sentences to cover a document's TF-IDF vector."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.functions.weights import SCORE_DECIMALS
from phrasewell.operators import documents
from phrasewell.scale.columns import with_computed
from phrasewell.scale.snapshots import Snapshot, checkpoint, join_by_frequency, snapshot

_WHITESPACE = " \t\r\n"
_SENTENCE_END = f"(?<=[.!?])[{_WHITESPACE}]"
_SELECTION_TYPE = pa.list_(
    pa.struct({"sentence_no": pa.int32(), "coverage": pa.float64()})
)


def split_sentences(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Split texts into trimmed ``(doc_id, sentence_no, sentence)`` rows, numbered from 1.

    Splits after each ".", "!" or "?" followed by whitespace. Segments without tokens are dropped.
    """
    segments = F.split(text_column, _SENTENCE_END)
    sentences = F.filter(
        segments, lambda segment: F.lower(segment).rlike(text.TOKEN_CHARACTER)
    )
    exploded = texts.select(
        F.col(id_column).alias("doc_id"), F.posexplode(sentences).alias("at", "piece")
    )
    sentence = F.trim("piece", F.lit(_WHITESPACE)).alias("sentence")
    return exploded.select("doc_id", (F.col("at") + 1).alias("sentence_no"), sentence)


def summarize(
    sentences: DataFrame, vocabulary: Snapshot, n_sentences: int = 3
) -> DataFrame:
    """Select ``(doc_id, pick_no, sentence_no, sentence, coverage)`` from `split_sentences` output.

    Coverage is the cosine similarity between the selected sentences' combined TF-IDF vector and
    the document's, or 0 if either has zero norm. Each step adds the sentence that gives the highest
    coverage, even if coverage decreases as a result. Ties go to the earliest sentence.
    """
    checkpointed = checkpoint(sentences)
    tokenized = with_computed(checkpointed, tokens=text.tokens("sentence")).drop(
        "sentence"
    )
    term_counts = documents.explode_term_counts(documents.with_term_counts(tokenized))
    matrix_entry = F.struct(
        "sentence_no", "term", (F.col("tf") * F.col("idf")).alias("weight")
    )
    selected = (
        join_by_frequency(term_counts, vocabulary, "term", "df")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(matrix_entry)).alias("cells"))
        .select(
            "doc_id",
            F.posexplode(_select_sentences("cells", n_sentences)).alias("at", "pick"),
        )
    )
    selections = snapshot(
        selected.select("doc_id", (F.col("at") + 1).alias("pick_no"), "pick.*")
    )
    summaries = checkpointed.join(selections.lookup, ["doc_id", "sentence_no"])
    return summaries.select("doc_id", "pick_no", "sentence_no", "sentence", "coverage")


def _select_sentences(matrix_column: str, n_sentences: int) -> Column:
    @F.arrow_udf("array<struct<sentence_no int, coverage double>>")
    def select_sentences_udf(matrices: pa.Array) -> pa.Array:
        return pa.array(
            [_greedy_max_coverage(matrix.values, n_sentences) for matrix in matrices],
            _SELECTION_TYPE,
        )

    return select_sentences_udf.asNondeterministic()(matrix_column)


def _greedy_max_coverage(
    entries: pa.StructArray, n_sentences: int
) -> list[tuple[int, float]]:
    """Greedily select sentences from one document's sparse sentence-term matrix."""
    sentence_numbers, terms, values = entries.flatten()
    row_indices = sentence_numbers.to_numpy() - 1
    weights = values.to_numpy()
    term_ids = terms.dictionary_encode().indices.to_numpy()
    doc_vector = np.bincount(term_ids, weights)
    dot_products = np.bincount(row_indices, weights * doc_vector[term_ids])
    summary_vector = np.zeros_like(doc_vector)
    is_candidate = np.ones(len(dot_products), bool)
    selections = []
    for _ in range(min(n_sentences, len(is_candidate))):
        squared_norms = (summary_vector * summary_vector).sum() + np.bincount(
            row_indices, weights * (weights + 2 * summary_vector[term_ids])
        )
        norm_products = np.sqrt(squared_norms * (doc_vector * doc_vector).sum())
        coverages = ((summary_vector * doc_vector).sum() + dot_products) / np.where(
            norm_products > 0, norm_products, np.inf
        )
        best_index = int(
            np.argmax(np.where(is_candidate, coverages.round(SCORE_DECIMALS), -1))
        )
        selections.append((best_index + 1, coverages[best_index]))
        is_candidate[best_index] = False
        summary_vector[term_ids[row_indices == best_index]] += weights[
            row_indices == best_index
        ]
    return selections

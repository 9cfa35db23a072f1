"""Statistics that would shuffle every distinct term, pair or phrase if computed naively."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.operators.documents import explode_ngrams, explode_tokens
from phrasewell.operators.index import Index
from phrasewell.operators.matching import filter_postings_by_terms
from phrasewell.scale.frequent import find_frequent_values
from phrasewell.scale.ranking import number_rows
from phrasewell.scale.snapshots import checkpoint, with_merge_hint, snapshot

# Sketches keep 2 ** 14 registers or hashes, for a standard error below 1%.
_SKETCH_BITS = 14
# Quantile rank error is at most a group's document count divided by this value.
_QUANTILE_ACCURACY = 10_000
_MERGE_FAN_IN = 1024


def estimate_vocabulary_sizes(documents: DataFrame, group_key: str) -> DataFrame:
    """Estimate distinct term and bigram counts per value of ``group_key``, and overall.

    ``scope`` is ``collection`` or ``all``. The overall HyperLogLog sketches are merged from the
    per-group sketches in two stages, so that no single task reads every group's sketch.
    """
    next_token = F.get("tokens", F.col("position"))
    hashed = explode_tokens(documents).select(
        group_key,
        (F.col("position") == 1).alias("is_first"),
        F.xxhash64("term").alias("term_hash"),
        F.when(next_token.isNotNull(), F.xxhash64("term", next_token)).alias(
            "pair_hash"
        ),
    )
    group_sketches = checkpoint(
        hashed.groupBy(group_key).agg(
            F.count_if("is_first").alias("n_documents"),
            F.hll_sketch_agg("term_hash", _SKETCH_BITS).alias("terms"),
            F.hll_sketch_agg("pair_hash", _SKETCH_BITS).alias("pairs"),
        )
    )
    merge_aggs = [
        F.zeroifnull(F.sum("n_documents")).alias("n_documents"),
        F.hll_union_agg("terms", True).alias("terms"),
        F.hll_union_agg("pairs", True).alias("pairs"),
    ]
    partial_sketches = group_sketches.groupBy(
        F.pmod(F.xxhash64(group_key), F.lit(_MERGE_FAN_IN))
    ).agg(*merge_aggs)
    return (
        group_sketches.withColumn("scope", F.lit("collection"))
        .unionByName(
            partial_sketches.agg(*merge_aggs, F.lit("all").alias("scope")),
            allowMissingColumns=True,
        )
        .select(
            "scope",
            group_key,
            "n_documents",
            F.hll_sketch_estimate("terms").alias("approx_terms"),
            F.hll_sketch_estimate("pairs").alias("approx_pairs"),
        )
    )


def find_frequent_phrases(
    documents: DataFrame, n_words: int = 3, one_in: int = 10_000
) -> DataFrame:
    """Return ``(phrase, count, n_total)`` for n-grams with relative frequency >= ``1 / one_in``."""
    n_phrases = F.greatest(F.size("tokens") - (n_words - 1), F.lit(0))
    token_snapshot = snapshot(
        documents.select("tokens"), bulk=True, n_total=F.sum(n_phrases)
    )
    n_total = token_snapshot.totals["n_total"] or 0
    phrases = explode_ngrams(token_snapshot.rows, n_words).select(
        text.join_tokens("words").alias("phrase")
    )
    frequent_phrases = find_frequent_values(
        phrases, "phrase", max(1, math.ceil(n_total / one_in)), n_total
    )
    return frequent_phrases.withColumn("n_total", F.lit(n_total).cast("long"))


def estimate_length_quantiles(
    index: Index, groups: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of ``n_tokens`` and ``doc_length`` per group.

    ``groups`` maps each ``doc_id`` to its grouping columns.
    """
    group_keys = [column for column in groups.columns if column != "doc_id"]
    fractions = [percent / 100 for percent in percents]
    measures = ["n_tokens", "doc_length"]
    quantiles = [
        F.percentile_approx(
            F.col(name).cast("double"), fractions, _QUANTILE_ACCURACY
        ).alias(name)
        for name in measures
    ]
    return (
        index.lengths.rows.join(with_merge_hint(groups), "doc_id")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_documents"), *quantiles)
        .unpivot([*group_keys, "n_documents"], measures, "measure", "values")
        .select("*", F.posexplode("values").alias("percent_no", "approx_value"))
        .withColumn("percent", F.get(F.lit(list(percents)), F.col("percent_no")))
        .select(*group_keys, "measure", "percent", "n_documents", "approx_value")
    )


def estimate_joint_hit_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Estimate how many documents contain each pair of terms, as ``(word_a, word_b, approx_hits)``.

    Each term's documents are aggregated into a theta sketch, so only that scan grows with the corpus.
    The result has one row per pair of known terms, so ``terms`` should be a short, fixed list.
    """
    doc_terms = documents.select(
        F.xxhash64("doc_id").alias("document"),
        F.explode(F.array_distinct("tokens")).alias("term"),
    )
    sketches = checkpoint(
        filter_postings_by_terms(doc_terms, terms)
        .groupBy("term")
        .agg(
            F.count("*").alias("df"),
            F.theta_sketch_agg("document", _SKETCH_BITS).alias("sketch"),
        )
    )
    term_struct = F.struct("term", "df", "sketch")
    numbered_terms = snapshot(
        number_rows(sketches, ["term"], "word_no").select(
            "word_no", term_struct.alias("b")
        )
    )
    later_term_numbers = F.sequence(F.col("word_no") + 1, F.lit(numbered_terms.n_rows))
    estimate = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    return (
        numbered_terms.rows.filter(F.col("word_no") < numbered_terms.n_rows)
        .select(F.col("b").alias("a"), F.explode(later_term_numbers).alias("word_no"))
        .join(numbered_terms.lookup, "word_no")
        .select(
            F.col("a.term").alias("word_a"),
            F.col("b.term").alias("word_b"),
            F.least(estimate, "a.df", "b.df").alias("approx_hits"),
        )
    )

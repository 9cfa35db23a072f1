"""Subject classification of documents with complement naive Bayes (Rennie et al., 2003)."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.functions.weights import round_for_comparison
from phrasewell.operators.index import TextIndex
from phrasewell.scale.ranking import top_k
from phrasewell.scale.snapshots import (
    Snapshot,
    checkpoint,
    checkpoint_by_partition_id,
    with_merge_hint,
    snapshot,
)

# Each task aggregates the subject scores for one block of documents.
_FEWEST_BLOCK_POSTINGS = 100_000
_MOST_BLOCK_POSTINGS = 1_500_000


def classify(index: TextIndex, examples: DataFrame) -> DataFrame:
    """Return ``(doc_id, predicted_subject, is_training)`` for every document.

    ``examples`` is ``(doc_id, subject)`` with at most one row per document. A term's weight for a
    subject grows with its rarity in the *other* subjects' examples, which offsets class imbalance.
    A document with no term in the training vocabulary gets the most frequent subject, or null if
    there are no subjects.
    """
    doc_ids = index.texts.select("doc_id")
    training = snapshot(
        examples.dropna(subset="subject").join(with_merge_hint(doc_ids), "doc_id")
    )
    bonuses, subjects = _fit_subject_model(index, training)
    frequency_order = [F.desc("n_examples"), "subject"]
    majority_class = subjects.rows.orderBy(*frequency_order).first()

    n_known = F.max("n_known").over(Window.partitionBy("block", "doc_id"))
    scores = (
        _join_bonuses_by_block(index, bonuses)
        .groupBy("block", "doc_id", *subjects.rows.columns)
        .agg(F.sum("bonus").alias("bonus"), F.sum("is_known").alias("n_known"))
        .withColumn(
            "vote",
            round_for_comparison(n_known * F.col("surprise") + F.col("bonus"), 6),
        )
    )
    top_subjects = top_k(
        scores, ["block", "doc_id"], [F.desc("vote"), *frequency_order], 1
    )
    prediction = F.coalesce("winner", F.lit(majority_class and majority_class.subject))
    return (
        doc_ids.join(
            with_merge_hint(top_subjects.selectExpr("doc_id", "subject AS winner")),
            "doc_id",
            "left",
        )
        .join(training.lookup, "doc_id", "left")
        .select("doc_id", prediction, F.isnotnull("subject"))
        .toDF("doc_id", "predicted_subject", "is_training")
    )


def _join_bonuses_by_block(index: TextIndex, bonuses: Snapshot) -> DataFrame:
    """Join ``bonuses`` to document terms, with one partition per ``block`` of whole documents.

    Each block receives the bonuses for its distinct terms. Scores are therefore never shuffled,
    and a task holds only the sums for its own documents, regardless of corpus size.
    """
    n_postings = index.texts.agg(F.zeroifnull(F.sum(F.size("terms")))).first()[0]
    parallelism = min(
        index.spark.sparkContext.defaultParallelism,
        n_postings // _FEWEST_BLOCK_POSTINGS,
    )
    n_blocks = max(1, parallelism, math.ceil(n_postings / _MOST_BLOCK_POSTINGS))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block")
    # Terms take far fewer shuffle bytes as a single string than as an array.
    texts = index.texts.select(block, "doc_id", text.join_tokens("terms").alias("body"))
    partitioned = checkpoint_by_partition_id(texts, n_blocks, "block")
    postings = partitioned.select(
        "block", "doc_id", F.explode(F.split("body", " ")).alias("term")
    )
    if bonuses.is_small:
        return postings.join(bonuses.lookup, "term")
    block_terms = checkpoint(postings.select("block", "term").distinct())
    block_bonuses = block_terms.join(bonuses.lookup, "term").repartitionById(
        n_blocks, "block"
    )
    # Re-alias the columns derived from the postings to avoid an ambiguous self-join.
    return postings.join(
        with_merge_hint(block_bonuses.toDF(*block_bonuses.columns)), ["block", "term"]
    )


def _fit_subject_model(
    index: TextIndex, training: Snapshot
) -> tuple[Snapshot, Snapshot]:
    """Return ``(term, bonus, is_known)`` joined with the subject columns, and the subjects table.

    The subjects table is ``(subject, n_examples, surprise)``.

    Up to a constant shared by all subjects, each known term adds the subject's base weight
    (``surprise``) to its score, plus a ``bonus`` if the term occurs in the subject's examples.
    Only observed term-subject pairs therefore need a row. Among subjects with no bonus, only the
    one with the highest base weight can rank first. Every term gets an extra row for that
    baseline subject, which is also used to count the known terms.
    """
    pair_counts = checkpoint(
        index.counts(training.lookup).groupBy("term", "subject").count()
    )
    terms = snapshot(
        pair_counts.groupBy("term").agg(F.sum("count").alias("df")), n_all=F.sum("df")
    )
    # Laplace (add-one) smoothing avoids infinite weights for unseen term-subject pairs.
    n_smoothed = (terms.totals["n_all"] or 0) + terms.n_rows
    base_weight = F.log(n_smoothed - F.sum(F.size("terms"))).alias("surprise")
    by_subject = index.texts.join(training.lookup, "doc_id").groupBy("subject")
    subjects = snapshot(by_subject.agg(F.count("*").alias("n_examples"), base_weight))
    baseline = subjects.rows.orderBy(
        F.desc("surprise"), F.desc("n_examples"), "subject"
    ).first()

    bonus = (F.log1p("df") - F.log1p(F.col("df") - F.col("count"))).alias("bonus")
    observed_rows = pair_counts.join(terms.lookup, "term").select(
        "term", "subject", bonus
    )
    baseline_rows = terms.rows.select(
        "term", F.lit(baseline and baseline.subject), F.lit(0.0)
    )
    bonuses = observed_rows.withColumn("is_known", F.lit(0)).union(
        baseline_rows.withColumn("is_known", F.lit(1))
    )
    return snapshot(bonuses.join(subjects.lookup, "subject")), subjects

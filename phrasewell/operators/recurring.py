"""Mine closed frequent phrases of any length across documents.

A shared passage of n tokens contains n * n / 2 frequent phrases, nearly all subsumed by a longer
one. Only short phrases are therefore counted level by level. Longer phrases are represented as
hashes and grown only from seeds whose preceding token varies. Each iteration multiplies the phrase
length and prunes positions whose phrase is below minimum support or always follows the same token.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.operators.documents import explode_ngrams
from phrasewell.operators.matching import probe_documents
from phrasewell.operators.sightings import find_phrase_occurrences
from phrasewell.scale.frequent import find_frequent_values
from phrasewell.scale.snapshots import Snapshot, checkpoint, with_merge_hint, snapshot

# The token limit for short phrases, and the per-iteration length multiplier for longer ones.
_MAX_SHORT_PHRASE_LENGTH = 8
_GROWTH_FACTOR = 8


def mine_recurring_phrases(
    documents: DataFrame,
    min_documents: int = 10,
    min_doc_fraction: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Return ``(phrase, n_words, df)`` for the closed frequent phrases of two or more tokens.

    A phrase is frequent if it appears in at least ``min_documents`` documents and at least
    ``min_doc_fraction`` of the corpus. It is closed if no one-token extension at either end has
    the same document frequency.
    """
    corpus = snapshot(
        documents.select("doc_id", "tokens"),
        bulk=True,
        n_tokens=F.sum(F.size("tokens")),
    )
    min_support = max(min_documents, math.ceil(corpus.n_rows * min_doc_fraction))
    n_tokens = corpus.totals["n_tokens"] or 0
    bigram_counts = find_frequent_values(
        explode_ngrams(corpus.rows, 2), "words", min_support, n_tokens, "doc_id"
    )
    bigrams = checkpoint(bigram_counts.withColumnRenamed("count", "df"))
    trigrams = _extend_phrases(corpus.rows, bigrams, 2, 3, min_support)
    longer_ngrams = _extend_phrases(
        corpus.rows, trigrams, 3, _MAX_SHORT_PHRASE_LENGTH + 1, min_support
    )

    is_short = F.size("words") <= _MAX_SHORT_PHRASE_LENGTH
    levels = [
        level.select("words", "df", is_short.alias("reportable"))
        for level in (bigrams, trigrams, longer_ngrams)
    ]
    short_phrases = _filter_closed_phrases(
        checkpoint(reduce(DataFrame.unionByName, levels))
    )
    closed = reduce(
        DataFrame.union,
        _mine_long_phrases(
            corpus.rows, _select_seed_phrases(longer_ngrams), min_support
        ),
        short_phrases,
    )
    phrase = text.join_tokens("words").alias("phrase")
    n_words = F.size("words").alias("n_words")
    return closed.select(phrase, n_words, "df")


def _extend_phrases(
    documents: DataFrame, seeds: DataFrame, n: int, max_length: int, min_support: int
) -> DataFrame:
    """Extend frequent ``n``-grams to the frequent phrases of ``n + 1`` to ``max_length`` tokens."""
    occurrences = _find_occurrences(documents, snapshot(seeds.select("words")), n)
    ngrams = (
        occurrences.filter(F.col("position") + n <= F.size("tokens"))
        .select("doc_id", F.slice("tokens", F.col("position"), max_length).alias("run"))
        .withColumn("lengths", F.sequence(F.lit(n + 1), F.size("run")))
    )
    return checkpoint(_count_prefixes(ngrams, min_support))


def _find_occurrences(documents: DataFrame, phrases: Snapshot, n: int) -> DataFrame:
    return probe_documents(documents, explode_ngrams(documents, n), phrases, "words")


def _count_prefixes(ngrams: DataFrame, min_support: int) -> DataFrame:
    """Count the prefixes of each ``run`` at the given ``lengths`` and keep the frequent ones.

    With a document's n-grams sorted, a prefix is a duplicate only if the previous n-gram shares it.
    This turns the distinct document count into a sum, so identical n-grams can be aggregated before
    they are exploded into prefixes.
    """
    previous_ngram = F.lag("run").over(Window.partitionBy("doc_id").orderBy("run"))
    tokens_equal = F.zip_with(
        "run", "before", lambda token, other: token.eqNullSafe(other)
    )
    common_prefix_length = (
        F.array_position(F.array_append(tokens_equal, False), False) - 1
    )
    is_new = F.col("length") > F.col("n_shared")
    return (
        ngrams.withColumn("before", previous_ngram)
        .groupBy("run", "lengths", F.zeroifnull(common_prefix_length).alias("n_shared"))
        .count()
        .withColumn("length", F.explode("lengths"))
        .groupBy(F.slice("run", 1, F.col("length")).alias("words"))
        .agg(
            F.sum(F.when(is_new, F.col("count"))).alias("df"),
            F.sum("count").alias("n_seen"),
        )
        .filter(F.col("df") >= min_support)
    )


def _select_seed_phrases(phrase_counts: DataFrame) -> Snapshot:
    """Select the frequent phrases that could be the prefix of a longer closed phrase.

    Seeds have `_MAX_SHORT_PHRASE_LENGTH` tokens. A phrase that always follows the same token is
    pruned, since prepending that token would leave the document frequency unchanged.
    """
    extensions = phrase_counts.filter(F.size("words") == _MAX_SHORT_PHRASE_LENGTH + 1)
    suffixes = extensions.select(
        F.slice("words", 2, _MAX_SHORT_PHRASE_LENGTH).alias("words"), "n_seen"
    )
    candidates = phrase_counts.filter(F.size("words") == _MAX_SHORT_PHRASE_LENGTH)
    return snapshot(
        candidates.join(
            with_merge_hint(suffixes), ["words", "n_seen"], "left_anti"
        ).select("words")
    )


def _mine_long_phrases(
    documents: DataFrame, seeds: Snapshot, min_support: int
) -> Iterator[DataFrame]:
    """Yield ``(words, df)`` for the closed frequent phrases found in each iteration."""
    seed_positions = _find_occurrences(
        documents, seeds, _MAX_SHORT_PHRASE_LENGTH
    ).select("doc_id", "position")
    length = _MAX_SHORT_PHRASE_LENGTH
    while True:
        starts_by_doc = snapshot(
            seed_positions.groupBy("doc_id").agg(
                F.collect_list("position").alias("starts")
            )
        )
        if not starts_by_doc.n_rows:
            return
        documents = checkpoint(
            documents.drop("starts").join(starts_by_doc.lookup, "doc_id")
        )
        occurrences = checkpoint(
            find_phrase_occurrences(documents, length, length * _GROWTH_FACTOR)
        )
        length *= _GROWTH_FACTOR
        frequent = snapshot(
            _aggregate_phrase_stats(occurrences).filter(F.col("df") >= min_support)
        )
        closed = frequent.rows.filter("is_closed").select("example.*", "n_words", "df")
        words = F.slice("tokens", F.col("position"), F.col("n_words")).alias("words")
        yield documents.join(frequent.with_rows(closed).lookup, "doc_id").select(
            words, "df"
        )

        next_seeds = frequent.rows.filter(F.col("opens") & (F.col("n_words") == length))
        longest_occurrences = occurrences.filter(F.col("n_words") == length)
        seed_positions = longest_occurrences.join(
            frequent.with_rows(next_seeds).lookup, "phrase", "left_semi"
        )
        seed_positions = seed_positions.select(
            "doc_id", F.explode("starts").alias("position")
        )


def _aggregate_phrase_stats(occurrences: DataFrame) -> DataFrame:
    """Compute each phrase's ``df``, an ``example`` occurrence, and flags based on adjacent tokens.

    ``is_closed`` is true if no one-token extension appears in all of the phrase's documents.
    ``opens`` marks seeds for longer phrases: those not always preceded by the same token.
    """

    def build_contexts(side: str) -> Column:
        return F.expr(
            f"transform({side}, token -> named_struct('side', '{side}', 'token', token))"
        )

    example = F.struct("doc_id", F.col("starts")[0].alias("position")).alias("example")
    exploded_contexts = F.inline(
        F.concat(*map(build_contexts, ("itself", "before", "after")))
    )
    side = F.col("side")
    n_documents = F.col("n_documents")
    max_extension_support = F.max(
        F.when(F.isnotnull("token"), n_documents).otherwise(0)
    )
    return (
        occurrences.withColumn("itself", F.array(F.lit(None).cast("long")))
        .select("phrase", "n_words", example, exploded_contexts)
        .groupBy("phrase", "n_words", "side", "token")
        .agg(F.count("*").alias("n_documents"), F.min("example").alias("example"))
        .groupBy("phrase", "n_words")
        .agg(
            F.max(n_documents).alias("df"),
            F.min("example").alias("example"),
            (max_extension_support < F.max(n_documents)).alias("is_closed"),
            (F.count_if(side == "before") > 1).alias("follows_several"),
            F.bool_or((side == "before") & F.isnull("token")).alias(
                "begins_a_document"
            ),
        )
        .withColumn("opens", F.col("follows_several") | F.col("begins_a_document"))
    )


def _filter_closed_phrases(frequent: DataFrame) -> DataFrame:
    """Keep the ``reportable`` phrases that have no extension with the same document frequency."""
    subphrase_length = F.size("words") - 1
    subphrases = F.array(
        F.slice("words", 1, subphrase_length), F.slice("words", 2, subphrase_length)
    )
    extension_support = frequent.select(F.explode(subphrases).alias("words"), "df")
    return (
        frequent.filter("reportable")
        .join(with_merge_hint(extension_support), ["words", "df"], "left_anti")
        .select("words", "df")
    )

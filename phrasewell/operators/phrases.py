"""Exact, proximity and wildcard phrase matching, and phrase completion.

Every public function takes documents and a DataFrame of distinct, normalised ``phrase`` values.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.operators.documents import explode_tokens
from phrasewell.operators.matching import probe_documents
from phrasewell.scale.columns import with_computed
from phrasewell.scale.ranking import top_k
from phrasewell.scale.snapshots import (
    Snapshot,
    checkpoint,
    join_selective,
    join_snapshots,
    snapshot,
    prefilter_by_join_keys,
)
from phrasewell.scale.tasks import repartition_by_size

WILDCARD = "*"

_TOKENS_PER_TASK = 3_000_000


def find_occurrences(
    documents: DataFrame,
    phrases: DataFrame,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return ``(phrase, doc_id, position, next_term)`` for every occurrence, including overlaps.

    At each position, a join on the first two tokens finds the lengths of the phrases with that
    prefix. A second join matches the n-grams of those lengths to the phrases. Neither join fans out
    by the number of phrases, so the cost stays linear even when thousands share a common prefix.

    ``pre_aggregate`` may group the rows by ``phrase`` and other keys. It runs before the second
    join's shuffle, which would otherwise send all occurrences of a common phrase to one task.
    """
    targets = snapshot(phrases.select("phrase"))
    words = F.split("phrase", " ")
    # Hash the prefixes so far more fit in a broadcast. A collision only adds a candidate n-gram.
    prefix_hash = F.xxhash64(words[0], F.coalesce(F.get(words, 1), F.lit(""))).alias(
        "opening"
    )
    prefixes = snapshot(
        targets.rows.select(prefix_hash, F.size(words).alias("length")).distinct()
    )
    tokenized = documents.select("doc_id", "tokens")
    repartitioned = repartition_by_size(
        tokenized, "doc_id", F.size("tokens"), _TOKENS_PER_TASK
    )
    position = F.col("position")
    length = F.col("length")
    second_token_options = F.array(F.lit(""), F.get("tokens", position))
    doc_prefixes = (
        explode_tokens(repartitioned)
        .select("*", F.posexplode(second_token_options).alias("n_more", "second"))
        .filter(F.isnotnull("second"))
        .withColumn("opening", F.xxhash64("term", "second"))
        .drop("term", "second")
    )
    ngrams = (
        probe_documents(repartitioned, doc_prefixes, prefixes, "opening")
        .filter(F.least(length, F.lit(2)) == F.col("n_more") + 1)
        .filter(position + length - 1 <= F.size("tokens"))
        .select(
            text.join_tokens(F.slice("tokens", position, length)).alias("phrase"),
            "doc_id",
            "position",
            F.get("tokens", position + length - 1).alias("next_term"),
        )
    )
    return pre_aggregate(prefilter_by_join_keys(ngrams, targets, "phrase")).join(
        targets.lookup, "phrase"
    )


def phrase_hits(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``(phrase, doc_id, n_hits, first_position)`` per phrase and matching document."""

    def aggregate_by_document(occurrences: DataFrame) -> DataFrame:
        first_position = F.min("position").alias("first_position")
        return occurrences.groupBy("phrase", "doc_id").agg(
            F.count("*").alias("n_hits"), first_position
        )

    return find_occurrences(documents, phrases, aggregate_by_document)


def suggest_completions(
    documents: DataFrame, phrases: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` terms that most often follow each phrase.

    Output columns: ``(phrase, rank, next_term, n_occurrences)``.
    """

    def rank_next_terms(occurrences: DataFrame) -> DataFrame:
        by_next_term = occurrences.filter(F.isnotnull("next_term")).groupBy(
            "phrase", "next_term"
        )
        counts = by_next_term.agg(F.count("*").alias("n_occurrences"))
        return top_k(counts, ["phrase"], [F.desc("n_occurrences"), "next_term"], k)

    completions = find_occurrences(documents, phrases, rank_next_terms)
    return completions.select("phrase", "rank", "next_term", "n_occurrences")


def find_proximity_matches(
    documents: DataFrame, phrases: DataFrame, max_distance: int = 5
) -> DataFrame:
    """Find documents where the words of a two-word phrase occur within ``max_distance`` tokens.

    The words may appear in either order. Each token is paired only with the next ``max_distance``
    tokens, rather than with all occurrences of the other word. Phrases of other lengths are ignored.

    Output columns: ``(phrase, doc_id, distance, is_exact)``.
    """
    bigrams = phrases.select("phrase", F.split("phrase", " ").alias("w")).filter(
        "size(w) = 2"
    )
    permutations = snapshot(
        bigrams.selectExpr(
            "phrase",
            "stack(2, w[0], w[1], true, w[1], w[0], false) AS (term, later, in_order)",
        )
    )
    next_tokens = F.slice("tokens", F.col("position") + 1, max_distance)
    token_pairs = explode_tokens(documents).select(
        "doc_id", "term", F.posexplode(next_tokens).alias("gap", "later")
    )
    return (
        join_selective(token_pairs, permutations, ["term", "later"])
        .groupBy("phrase", "doc_id")
        .agg(
            (F.min("gap") + 1).alias("distance"),
            F.bool_or(F.col("in_order") & (F.col("gap") == 0)).alias("is_exact"),
        )
    )


def find_wildcard_matches(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``(phrase, doc_id, n_hits, first_hit)`` for phrases with a wildcard such as ``tre*``.

    A wildcard word matches any token starting with the prefix before the ``*``. Each phrase is
    evaluated only around tokens that match its most selective word.
    """
    words = F.split("phrase", " ")
    wildcard_phrases = phrases.filter(F.exists(words, _is_wildcard))
    phrase_words = snapshot(
        wildcard_phrases.select("phrase", F.posexplode(words).alias("offset", "word")),
        longest_word=F.max(F.length("word")),
    )
    tokenized = checkpoint(documents.select("doc_id", "tokens"))
    expansions = _expand_wildcards(tokenized, phrase_words)
    match_counts = snapshot(
        expansions.rows.groupBy("word").agg(F.sum("count").alias("n_fitting"))
    )
    most_selective_words = top_k(
        phrase_words.rows.join(match_counts.lookup, "word", "left"),
        ["phrase"],
        [F.asc_nulls_first("n_fitting"), "offset"],
        1,
    )
    anchors = join_snapshots(snapshot(most_selective_words), expansions, "word")
    probes = snapshot(anchors.select("term", "phrase", words.alias("words"), "offset"))

    start = F.col("position") - F.col("offset")
    ngrams = with_computed(
        probe_documents(tokenized, explode_tokens(tokenized), probes, "term").filter(
            start >= 1
        ),
        start=start,
        run=F.slice("tokens", start, F.size("words")),
    )
    return (
        ngrams.filter(
            F.forall(
                F.zip_with("words", "run", _matches_token), lambda is_match: is_match
            )
        )
        .groupBy("phrase", "doc_id")
        .agg(
            F.count("*").alias("n_hits"),
            F.min_by(text.join_tokens("run"), "start").alias("first_hit"),
        )
    )


def _expand_wildcards(documents: DataFrame, slots: Snapshot) -> Snapshot:
    """Expand each word to its matching terms and their corpus counts: ``(word, term, count)``."""
    term_counts = (
        documents.select(F.explode("tokens").alias("term")).groupBy("term").count()
    )
    max_prefix_length = F.least(
        F.length("term"), F.lit(slots.totals["longest_word"] or 1)
    )
    patterns = F.transform(
        F.sequence(F.lit(1), max_prefix_length),
        lambda n: F.concat(F.left("term", n), F.lit(WILDCARD)),
    )
    term_patterns = term_counts.withColumn(
        "word", F.explode(F.array_append(patterns, F.col("term")))
    )
    return snapshot(term_patterns.join(slots.lookup, "word", "left_semi"))


def _is_wildcard(word: Column) -> Column:
    return word.endswith(WILDCARD) & (word != WILDCARD)


def _matches_token(word: Column, token: Column) -> Column:
    prefix = F.left(word, F.length(word) - 1)
    return F.when(_is_wildcard(word), token.startswith(prefix)).otherwise(token == word)

"""Spelling suggestions for out-of-vocabulary query words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.operators.searches import filter_searchable
from phrasewell.scale.snapshots import Snapshot, with_merge_hint, snapshot

# Join key markers. Words and terms contain no whitespace, so they cannot collide with a marker.
_SUBSTITUTION_MARKER = " "
_LONGER_TERM_MARKER = "\t"
_LONGER_WORD_MARKER = "\n"


def find_unknown_words(vocabulary: Snapshot, query_log: DataFrame) -> DataFrame:
    """Return ``(word, n_queries)`` for out-of-vocabulary words in the log's searchable queries."""
    query_counts = (
        query_log.select("query_id", "query_text")
        .distinct()
        .groupBy("query_text")
        .count()
    )
    words = F.array_distinct(text.words(text.join_tokens("phrases")))
    return (
        filter_searchable(query_counts)
        .select(F.explode(words).alias("term"), "count")
        .groupBy("term")
        .agg(F.sum("count").alias("n_queries"))
        .join(vocabulary.lookup, "term", "left_anti")
        .withColumnRenamed("term", "word")
    )


def suggest_corrections(vocabulary: Snapshot, unknown_words: DataFrame) -> DataFrame:
    """Add ``n_candidates``, ``suggestion`` and ``suggestion_df`` to distinct unknown words.

    Candidates are terms at edit distance 1 (one insertion, deletion or substitution), and the
    suggestion is the one with the highest document frequency. A word and a candidate share exactly
    one join key, so terms are pre-aggregated by key before the join, avoiding pairwise comparisons.
    """
    words = snapshot(unknown_words, longest=F.max(F.length("word")))
    word_keys = snapshot(
        words.rows.select(
            "word",
            _explode_edit_keys(F.col("word"), _LONGER_WORD_MARKER, _LONGER_TERM_MARKER),
        )
    )
    sort_key = F.struct((-F.col("df")).alias("rarity"), "term")
    candidates_by_key = (
        vocabulary.rows.filter(F.length("term") <= (words.totals["longest"] or 0) + 1)
        .select(
            "term",
            "df",
            _explode_edit_keys(F.col("term"), _LONGER_TERM_MARKER, _LONGER_WORD_MARKER),
        )
        .join(word_keys.lookup, "key", "left_semi")
        .groupBy("key")
        .agg(F.count("*").alias("n_terms"), F.min(sort_key).alias("best"))
    )
    candidates_by_word = (
        word_keys.rows.join(snapshot(candidates_by_key).lookup, "key")
        .groupBy("word")
        .agg(F.sum("n_terms").alias("n_terms"), F.min("best").alias("best"))
    )
    return words.rows.join(with_merge_hint(candidates_by_word), "word", "left").select(
        *unknown_words.columns,
        F.zeroifnull("n_terms").alias("n_candidates"),
        F.col("best.term").alias("suggestion"),
        (-F.col("best.rarity")).alias("suggestion_df"),
    )


def _explode_edit_keys(
    word: Column, deletion_marker: str, insertion_marker: str
) -> Column:
    def build_keys_at(i: Column) -> Column:
        prefix = F.left(word, i - 1)
        suffix = F.substr(word, i + 1)
        return F.array(
            F.concat(prefix, F.lit(_SUBSTITUTION_MARKER), suffix),
            F.concat(prefix, suffix, F.lit(deletion_marker)),
        )

    edit_keys = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(word)), build_keys_at)
    )
    insertion_key = F.array(F.concat(word, F.lit(insertion_marker)))
    return F.explode(F.array_union(edit_keys, insertion_key)).alias("key")

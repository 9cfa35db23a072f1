"""Match batches of searches against documents without a cross join.

Each search has an *anchor*: a join key built from the rarest word or bigram that every match must
contain. Only documents containing the anchor are fully evaluated, so common words in a search add
no extra cost.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import text
from phrasewell.functions.block_matching import match_in_block, pack_blocks
from phrasewell.scale.columns import with_computed
from phrasewell.scale.snapshots import (
    JoinKeys,
    Snapshot,
    join_selective,
    with_merge_hint,
    snapshot,
    prefilter_by_join_keys,
)

# Given a DataFrame of terms, returns a superset of their postings.
PostingsLookup = Callable[[DataFrame], DataFrame]

# Each task holds one block of postings and the searches whose rarest word appears in that block.
_FEWEST_BLOCK_POSTINGS = 100_000
_MOST_BLOCK_POSTINGS = 4_000_000


def with_anchor(
    rows: DataFrame, required: str, get_frequency: Callable[[Column], Column]
) -> DataFrame:
    """Add ``rarest_word``, its ``commonness`` and an ``anchor`` from an array of required phrases.

    The ``anchor`` is the hash of the rarest bigram or single-word phrase. A hash collision only
    adds a false positive, which is filtered out when candidates are fully evaluated.
    """

    def attach_frequency(word: Column) -> Column:
        return F.struct(
            get_frequency(word).alias("commonness"), word.alias("rarest_word")
        )

    def build_anchor(word: Column, next_word: Column) -> Column:
        return F.struct(
            F.least(word, next_word).alias("rarer"),
            F.greatest(word, next_word).alias("commoner"),
            F.xxhash64(word["rarest_word"], next_word["rarest_word"]).alias("anchor"),
        )

    def build_phrase_anchors(words: Column) -> Column:
        first_words = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1)))
        return F.zip_with(first_words, F.slice(words, 2, F.size(words)), build_anchor)

    word_lists = F.transform(
        required, lambda phrase: F.transform(F.split(phrase, " "), attach_frequency)
    )
    anchored = with_computed(
        rows,
        _best=F.array_min(F.flatten(F.transform(word_lists, build_phrase_anchors))),
    )
    return anchored.select(*rows.columns, "_best.rarer.*", "_best.anchor")


def snapshot_with_anchors(rows: DataFrame, **totals: Column) -> Snapshot:
    """Snapshot rows whose anchors were selected by document frequency.

    The ``n_candidates`` total is the number of candidates a join on the rarest word would produce.
    """
    return snapshot(rows, n_candidates=F.zeroifnull(F.sum("commonness")), **totals)


def probe_documents(
    documents: DataFrame, exploded: DataFrame, probes: Snapshot, on: JoinKeys
) -> DataFrame:
    """Join ``probes`` with ``exploded``, which is ``documents`` exploded to one row per join key.

    Small probe tables are broadcast. Otherwise only IDs and join keys are shuffled, and the matches
    are joined back to ``documents``, so each text is shuffled once rather than once per key.
    """
    if probes.is_small:
        return exploded.join(probes.lookup, on)
    payload_cols = [column for column in documents.columns if column != "doc_id"]
    return join_selective(exploded.drop(*payload_cols), probes, on).join(
        with_merge_hint(documents), "doc_id"
    )


def find_anchored_candidates(
    documents: DataFrame, anchored: Snapshot, by_word: bool = False
) -> DataFrame:
    """Join each anchored row to the documents containing its anchor, adding ``_text`` for `holds`.

    With ``by_word``, join the rarest word to the documents' ``terms`` instead. This produces more
    candidates but avoids hashing every bigram.
    """
    texts = with_computed(documents, _text=text.pad_phrase(text.join_tokens("tokens")))
    if by_word:
        exploded = texts.withColumn("rarest_word", F.explode("terms"))
        return probe_documents(texts, exploded, anchored, "rarest_word")
    anchors = F.array_union(
        F.transform("tokens", lambda token: F.xxhash64(token)),
        F.transform(
            "tokens", lambda token, i: F.xxhash64(token, F.get("tokens", i + 1))
        ),
    )
    exploded = with_computed(texts, _anchors=anchors).withColumn(
        "anchor", F.explode("_anchors")
    )
    return probe_documents(texts, exploded.drop("_anchors"), anchored, "anchor")


def holds(phrase: Column) -> Column:
    """Check whether a document from `find_anchored_candidates` contains a normalised phrase."""
    return F.col("_text").contains(text.pad_phrase(phrase))


def filter_matches(candidates: DataFrame) -> DataFrame:
    """Keep the rows from `find_anchored_candidates` that pass their prepared search's filters."""
    return candidates.filter(_passes_filters(holds)).drop("_text")


def match_postings(postings_lookup: PostingsLookup, searches: Snapshot) -> DataFrame:
    """Match prepared searches using only positional postings; see `Index.match` for the output.

    A phrase matches where its words have consecutive positions. Imported index files may have
    position gaps or multiple terms at one position; these are used as is.

    Postings for the search terms are packed and shuffled once into blocks partitioned by document.
    Each search is routed to the blocks containing its rarest word, and blocks emit only matches.
    """
    block_matches = _match_in_blocks(postings_lookup, searches)
    return block_matches.join(searches.lookup, "search").select(
        *searches.rows.columns, F.inline("hits")
    )


def count_in_postings(postings_lookup: PostingsLookup, searches: Snapshot) -> DataFrame:
    """Count the matches that `match_postings` would return, as ``(search, n_matches)``.

    Only one partial count per search is shuffled from each block.
    """
    block_matches = _match_in_blocks(postings_lookup, searches)
    return block_matches.groupBy("search").agg(F.sum(F.size("hits")).alias("n_matches"))


def _match_in_blocks(postings_lookup: PostingsLookup, searches: Snapshot) -> DataFrame:
    second_phrase_words = F.coalesce(F.split("second_phrase", " "), F.array())
    search_term = F.explode(
        F.array_union(F.col("words.term"), second_phrase_words)
    ).alias("term")
    terms = snapshot(searches.rows.select(search_term).distinct())
    postings = postings_lookup(terms.rows).filter(F.isnotnull("doc_id"))
    prefiltered = prefilter_by_join_keys(
        postings.select("term", "doc_id", "positions"), terms, "term"
    )

    n_postings = prefiltered.count()
    parallelism = postings.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(parallelism, n_postings // _FEWEST_BLOCK_POSTINGS)
    n_blocks = max(1, target_parallelism, math.ceil(n_postings / _MOST_BLOCK_POSTINGS))
    bucketed = prefiltered.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
    )
    packed_postings = bucketed.mapInArrow(pack_blocks, "block int, packed binary")
    term_blocks = bucketed.selectExpr("term AS rarest_word", "block").distinct()
    filter_cols = ["search", "rarest_word", "first_phrase", "second_phrase", "negated"]
    search_filters = searches.rows.select(
        *filter_cols, F.col("words.term").alias("terms")
    )
    routed_searches = search_filters.join(with_merge_hint(term_blocks), "rarest_word")

    blocks = packed_postings.unionByName(
        routed_searches, allowMissingColumns=True
    ).repartitionById(n_blocks, "block")
    id_type = postings.schema["doc_id"].dataType.simpleString()
    schema = (
        f"search string, hits array<struct<doc_id: {id_type}, word_tfs: array<int>>>"
    )
    return blocks.mapInArrow(match_in_block, schema)


def filter_postings_by_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Keep the postings or term counts whose ``term`` appears in ``terms``."""
    return postings.join(
        snapshot(terms.select("term").distinct()).lookup, "term", "left_semi"
    )


def _passes_filters(has_phrase: Callable[[Column], Column]) -> Column:
    second = F.col("second_phrase")
    return has_phrase(F.col("first_phrase")) & (
        second.isNull() | (has_phrase(second) != F.col("negated"))
    )

"""Compute first result pages and match counts, which can be far cheaper than listing all matches.

Many AND NOT searches may share a common first phrase while excluding different phrases. Listing
all their matches would be quadratic, so in that case the shared phrase is matched once and each
search's exclusions are subtracted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.functions.queries import build_query_text
from phrasewell.functions.weights import ranking_sort_keys
from phrasewell.operators.index import Index
from phrasewell.operators.search import (
    PAGE_SIZE,
    prepare_scoring,
    rank_matches,
    score_prepared,
)
from phrasewell.operators.searches import snapshot_searchable_queries, prepare_searches
from phrasewell.scale.ranking import top_k
from phrasewell.scale.snapshots import Snapshot, checkpoint, with_merge_hint, snapshot


def first_pages(index: Index, queries: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return each query's top ``k`` `search_table` results, with its total as ``n_matches``."""
    searchable = snapshot_searchable_queries(queries)
    direct_searches, decomposed = _split_and_not_searches(
        index, prepare_scoring(index, searchable.rows)
    )
    scores = checkpoint(
        score_prepared(index, direct_searches).select(
            "search", "doc_id", "doc_no", "score"
        )
    )
    top_matches = top_k(scores, ["search"], ranking_sort_keys(), k)
    pages = top_matches.join(snapshot(_count(scores)).lookup, "search")
    if decomposed:
        pages = pages.unionByName(decomposed.pages(k).select(*pages.columns))
    results = pages.join(searchable.lookup, "search")
    return results.select(*queries.columns, "rank", "doc_id", "score", "n_matches")


def count_matches(index: Index, searches: DataFrame) -> DataFrame:
    """Return ``(search, n_matches)`` for searches with at least one match."""
    direct_searches, decomposed = _split_and_not_searches(
        index, prepare_searches(searches, index.vocabulary)
    )
    counts = index.count_matches(direct_searches)
    return counts.union(decomposed.counts()) if decomposed else counts


class _AndNotDecomposition:
    """Evaluate ``A AND NOT B`` as the matches of ``A`` minus the matches of ``A AND B``."""

    def __init__(self, index: Index, negated_searches: DataFrame):
        self._index = index
        self._parts = negated_searches.select(
            "search",
            build_query_text(F.array("first_phrase")).alias("first"),
            build_query_text(F.array("first_phrase", "second_phrase")).alias("both"),
        )

    def counts(self) -> DataFrame:
        subquery_counts = (
            self._index.count_matches(self._prepared(column))
            for column in ("first", "both")
        )
        return self._sized(*subquery_counts).select("search", "n_matches")

    def pages(self, k: int) -> DataFrame:
        """Return the top ``k`` matches for each search.

        Only the first phrase affects the score, so its top ``k + n_excluded`` results suffice.
        """
        excluded = checkpoint(
            self._index.match(self._prepared("both")).select("search", "doc_id")
        )
        ranked = checkpoint(rank_matches(self._index, self._searches("first")))
        max_rank = F.least(F.lit(k), "n_matches") + F.col("n_excluded")
        # Join on rank buckets, as an array of all ranks up to max_rank may not fit in one row.
        bucketed = ranked.withColumn(
            "block", F.ceil(F.sqrt("rank"))
        ).withColumnsRenamed({"search": "first", "rank": "first_rank"})
        remaining = (
            self._sized(_count(ranked), _count(excluded))
            .withColumn(
                "block", F.explode(F.sequence(F.lit(1), F.ceil(F.sqrt(max_rank))))
            )
            .join(with_merge_hint(bucketed), ["first", "block"])
            .join(
                with_merge_hint(excluded.toDF("both", "doc_id")),
                ["both", "doc_id"],
                "left_anti",
            )
        )
        return top_k(remaining, ["search"], ["first_rank"], k)

    def _searches(self, subquery_col: str) -> DataFrame:
        return self._parts.select(F.col(subquery_col).alias("search"))

    def _prepared(self, subquery_col: str) -> Snapshot:
        return prepare_searches(self._searches(subquery_col), self._index.vocabulary)

    def _sized(
        self, first_counts: DataFrame, intersection_counts: DataFrame
    ) -> DataFrame:
        first_snapshot = snapshot(first_counts.toDF("first", "n_first"))
        excluded_snapshot = snapshot(intersection_counts.toDF("both", "n_excluded"))
        return (
            self._parts.join(first_snapshot.lookup, "first")
            .join(excluded_snapshot.lookup, "both", "left")
            .fillna(0, ["n_excluded"])
            .withColumn("n_matches", F.col("n_first") - F.col("n_excluded"))
            .filter(F.col("n_matches") > 0)
        )


def _split_and_not_searches(
    index: Index, prepared: Snapshot
) -> tuple[Snapshot, _AndNotDecomposition | None]:
    """Split out the AND NOT searches if their candidate count exceeds the corpus token count."""
    if prepared.totals["n_negated_candidates"] <= index.n_tokens:
        return prepared, None
    is_negated = F.col("negated")
    direct_searches = prepared.with_rows(prepared.rows.filter(~is_negated))
    return direct_searches, _AndNotDecomposition(
        index, prepared.rows.filter(is_negated)
    )


def _count(matches: DataFrame) -> DataFrame:
    return matches.groupBy("search").agg(F.count("*").alias("n_matches"))

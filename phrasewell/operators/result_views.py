"""Views for presenting and comparing results: snippets, facets, weight pivots and ranking drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasewell.functions import text, times, weights
from phrasewell.operators.index import Index, TextIndex
from phrasewell.operators.search import (
    PAGE_SIZE,
    get_top_matches,
    rank_matches,
    score_matches,
)
from phrasewell.operators.searches import snapshot_searchable_queries
from phrasewell.scale.columns import with_computed
from phrasewell.scale.snapshots import checkpoint, with_merge_hint, snapshot

MEASURES = ("tf", "weight", "unit_weight")


def build_snippets(
    index: TextIndex, queries: DataFrame, k: int = PAGE_SIZE, context: int = 5
) -> DataFrame:
    """Build a snippet around the first occurrence of a query's first phrase in each top result.

    The ``snippet`` shows the phrase in brackets, with up to ``context`` tokens on either side.
    """
    searchable = snapshot_searchable_queries(queries)
    top_matches = get_top_matches(index, searchable.rows, k).select(
        "search", "rank", "doc_id", "first_phrase"
    )
    phrase_positions = with_computed(
        index.texts.select("doc_id", "tokens").join(
            snapshot(top_matches).lookup, "doc_id"
        ),
        position=text.first_position(text.join_padded_tokens("tokens"), "first_phrase"),
    )
    position = F.col("position")
    start = F.greatest(position - context, F.lit(1))
    snippet = F.concat_ws(
        " ",
        F.slice("tokens", start, position - start),
        F.concat(F.lit("["), "first_phrase", F.lit("]")),
        F.slice("tokens", position + F.size(F.split("first_phrase", " ")), context),
    )
    return (
        phrase_positions.withColumn("snippet", snippet)
        .join(searchable.lookup, "search")
        .select(*queries.columns, "rank", "doc_id", "position", "snippet")
    )


def get_file_facets(files: DataFrame) -> DataFrame:
    """Return each file's ``collection`` and UTC modification ``year`` for `count_facets`."""
    return files.select(
        F.col("file_name").alias("doc_id"),
        F.col("collection_name").alias("collection"),
        F.year(times.utc_date("modified_at")).cast("string").alias("year"),
    )


def count_facets(index: Index, queries: DataFrame, facets: DataFrame) -> DataFrame:
    """Aggregate each query's matches by every string column of ``facets`` except ``doc_id``.

    Each group has ``n_matches``, ``mean_score`` and ``best_doc_id``. Nulls form their own group.
    """
    searchable = snapshot_searchable_queries(queries)
    scores = score_matches(index, searchable.rows).select(
        "search", "doc_id", "doc_no", "score"
    )
    facet_names = [column for column in facets.columns if column != "doc_id"]
    sort_key = F.struct(
        -weights.round_for_comparison("score"), F.isnull("doc_no"), "doc_no", "doc_id"
    )
    return (
        scores.join(with_merge_hint(facets), "doc_id")
        .unpivot(scores.columns, facet_names, "facet", "facet_value")
        .groupBy("search", "facet", "facet_value")
        .agg(
            F.count("*").alias("n_matches"),
            F.avg("score").alias("mean_score"),
            F.min(sort_key)["doc_id"].alias("best_doc_id"),
        )
        .join(searchable.lookup, "search")
        .select(
            *queries.columns,
            "facet",
            "facet_value",
            "n_matches",
            "mean_score",
            "best_doc_id",
        )
    )


def pivot_top_results(
    index: Index, queries: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Pivot each query's top results into columns ``d1`` to ``dk``, by term and ``measure``.

    A cell is 0 if the document lacks the term and null if there is no result at that rank.
    """
    searchable = snapshot_searchable_queries(queries)
    top_matches = (
        get_top_matches(index, searchable.rows, k)
        .select("search", "rank", "doc_id", "doc_length")
        .withColumn("n_results", F.count("*").over(Window.partitionBy("search")))
    )
    ranks = range(1, k + 1)
    pivoted = (
        index.unit_weights(snapshot(top_matches).lookup)
        .groupBy("term", "search", "n_results")
        .agg(*(_pivot_by_rank(measure, ranks).alias(measure) for measure in MEASURES))
    )
    return (
        pivoted.join(searchable.lookup, "search")
        .unpivot(
            [*queries.columns, "term", "n_results"], list(MEASURES), "measure", "cells"
        )
        .select(
            *queries.columns,
            "measure",
            "term",
            *(
                F.expr(f"IF(n_results >= {r}, cells[{r - 1}], NULL) AS d{r}")
                for r in ranks
            ),
        )
    )


def _pivot_by_rank(measure: str, ranks: range) -> Column:
    return F.array(*(F.expr(f"sum(IF(rank = {r}, {measure}, 0D))") for r in ranks))


def compute_ranking_drift(
    old_index: Index, new_index: Index, queries: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Compare each query's top ``k`` results between two indexes.

    Ranks and scores come from the full rankings. ``movement`` indicates whether the document
    ``entered``, ``left`` or ``stayed`` in the top ``k``.
    """
    searchable = snapshot_searchable_queries(queries)
    rankings = checkpoint(
        rank_matches(old_index, searchable.rows)
        .withColumn("side", F.lit("old"))
        .unionByName(
            rank_matches(new_index, searchable.rows).withColumn("side", F.lit("new"))
        )
    )
    top_matches = snapshot(
        rankings.filter(F.col("rank") <= k).select("search", "doc_id")
    )
    aggregations = {
        f"{side}_{metric}": F.max(F.when(F.col("side") == side, F.col(metric)))
        for side in ("old", "new")
        for metric in ("rank", "score")
    }
    in_old_top_k = F.col("old_rank") <= k
    in_new_top_k = F.col("new_rank") <= k
    movement = (
        F.when(in_old_top_k & in_new_top_k, "stayed")
        .when(in_new_top_k, "entered")
        .otherwise("left")
    )
    return (
        rankings.join(top_matches.lookup, ["search", "doc_id"], "left_semi")
        .groupBy("search", "doc_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(searchable.lookup, "search")
        .select(*queries.columns, "doc_id", *aggregations, movement.alias("movement"))
    )

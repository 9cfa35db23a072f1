"""Render each search's score breakdown as a paginated, fixed-width score sheet."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell.functions import names
from phrasewell.functions.layout import decimals, field
from phrasewell.operators.documents import with_document_number
from phrasewell.operators.search import PAGE_SIZE
from phrasewell.scale.ranking import rank_within_groups
from phrasewell.scale.snapshots import checkpoint, with_merge_hint

# Score sheet headings and their padded widths.
TITLE = "query"
TERM_HEADINGS = {
    "": 15,
    "tf-raw": 10,
    "v tf(1+ log tf)": 17,
    "idf": 8,
    "tf*idf": 15,
    "normalized": 15,
}
SUM_HEADINGS = {"": 75, "sum": 6}
LENGTH_HEADING = {"query length": 14}
RANKING_HEADING = {"returned docs": 17}
SIMILARITY_LINE = "similarity (q , %s)   %s"
DOCUMENT_WIDTH = 10


def score_sheets(
    breakdown: DataFrame, rankings: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Render score sheets as ``(search_id, page_no, line_no, line)`` rows in output order.

    The inputs are the results of `explain_scores` and `search_table` for searches with a
    ``search_id``. Each page has one column per match, in document order, and ends with the same
    number of entries from the ranking.
    """
    term_stats = F.concat(
        field("term", 15),
        field("qtf", 10),
        field(decimals("log_tf", 4), 15),
        field(decimals("idf", 4), 10),
        field(decimals("query_weight", 4), 15),
        field(decimals("query_unit", 5), 15),
    )
    word = F.struct("term", term_stats.alias("figures"), "product")
    matches = breakdown.groupBy("search_id", "doc_id", "score", "query_length").agg(
        F.sort_array(F.collect_list(word)).alias("words")
    )
    ordered_matches = rank_within_groups(
        with_document_number(matches), ["search_id"], names.document_sort_keys()
    )
    label = names.label("doc_id").alias("label")
    page_columns = _collect_by_page(
        ordered_matches, page_size, "columns", label, "score", "query_length", "words"
    )
    page_rankings = _collect_by_page(rankings, page_size, "ranked", label)
    pages = page_columns.join(with_merge_hint(page_rankings), ["search_id", "page_no"])
    rendered = checkpoint(
        pages.select("search_id", "page_no", _format_page_lines().alias("lines"))
    )
    return (
        rendered.orderBy("search_id", "page_no")
        .select("search_id", "page_no", F.posexplode("lines").alias("line_no", "line"))
        .withColumn("line_no", F.col("line_no").cast("long") + 1)
    )


def _collect_by_page(
    ranked: DataFrame, page_size: int, output_column: str, *values: Column | str
) -> DataFrame:
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", *values))).alias(
        output_column
    )
    page_no = F.ceil(F.col("rank") / page_size).alias("page_no")
    return ranked.groupBy("search_id", page_no).agg(sorted_entries)


def _format_page_lines() -> Column:
    def format_cells(value_fn: Callable[[Column], Column]) -> Column:
        return F.array_join(
            F.transform("columns", lambda c: field(value_fn(c), DOCUMENT_WIDTH)), ""
        )

    def format_term_line(word: Column, position: Column) -> Column:
        products = format_cells(
            lambda column: decimals(F.get(column["words"], position)["product"])
        )
        return F.concat(word["figures"], products)

    def format_similarity_line(column: Column) -> Column:
        return F.format_string(
            SIMILARITY_LINE, column["label"], decimals(column["score"])
        )

    first_column = F.col("columns")[0]
    blank_line = F.lit("")
    heading_line = F.concat(
        _format_headings(TERM_HEADINGS), format_cells(lambda column: column["label"])
    )
    sum_line = F.concat(
        _format_headings(SUM_HEADINGS),
        format_cells(lambda column: decimals(column["score"])),
    )
    length_line = F.concat(
        _format_headings(LENGTH_HEADING), decimals(first_column["query_length"])
    )
    return F.concat(
        F.array(
            blank_line,
            F.lit(TITLE),
            F.array_join(first_column["words"]["term"], " "),
            blank_line,
            heading_line,
        ),
        F.transform(first_column["words"], format_term_line),
        F.array(blank_line, sum_line, blank_line, length_line, blank_line),
        F.transform("columns", format_similarity_line),
        F.array(
            F.concat(
                _format_headings(RANKING_HEADING), F.array_join("ranked.label", ",")
            )
        ),
    )


def _format_headings(headings: dict[str, int]) -> Column:
    return F.lit("".join(heading.ljust(width) for heading, width in headings.items()))

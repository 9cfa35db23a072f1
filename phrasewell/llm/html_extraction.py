"""Extract the main text of web pages using gradient-boosted trees over DOM nodes.

The model predicts each node's odds of containing main text, and a pass over the DOM finds the most
likely selection in which every node is consistent with its ancestors and descendants. Extraction
is a single map over the pages; only a bounded training sample is shuffled or collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.llm.batches import make_text_udf
from phrasewell.llm.boosting import BoostedTrees, fit_boosted_trees
from phrasewell.llm.corpus import with_derived_columns, quoted_col, text_or_empty
from phrasewell.llm.dom import parse_html
from phrasewell.llm.dom_features import DomForest
from phrasewell.llm.page_layouts import made_up_page


def train_extractor(
    pages: DataFrame,
    html_col: str = "html",
    main_text_col: str | None = None,
    sample_pages: int = 200,
    sample_page_bytes: int = 200_000,
    made_up_pages: int = 1000,
) -> BoostedTrees:
    """Fit boosted trees on at most ``sample_pages`` pages of up to ``sample_page_bytes`` each.

    Labels come from the lines of ``main_text_col`` if given, and otherwise from the page's tags
    when they clearly mark an article; classes and ids never determine a label.
    ``made_up_pages`` synthetic pages with common layouts are added, so even an empty DataFrame
    produces a model. Sampled pages are deduplicated.
    """
    label_col = quoted_col(main_text_col) if main_text_col else F.lit("")
    df = pages.select(
        text_or_empty(html_col).alias("html"), label_col.alias("main_text")
    ).dropna()
    examples = _sample_rows(df, sample_pages, sample_page_bytes)
    examples += map(made_up_page, range(made_up_pages))
    if not examples:
        raise ValueError("There are no pages to learn from")
    forest = DomForest([parse_html(html) for html, _ in examples])
    is_main, is_ambiguous = forest.marked_as_article()
    for (_, main_text), start, end in zip(examples, forest.offsets, forest.offsets[1:]):
        if main_text or main_text_col:
            lines = set(main_text.split("\n")) - {""}
            is_main[start:end] = [
                node.text in lines for node in forest.nodes[start:end]
            ]
            is_ambiguous[start:end] = False
    labels = forest.below(is_main, np.bitwise_or)
    train_mask = forest.above(labels) & (forest.below(forest.chars) > 0) & ~is_ambiguous
    if not train_mask.any():
        raise ValueError("No page of the sample has a known main text")
    return fit_boosted_trees(
        forest.features()[train_mask], labels[train_mask], n_trees=70, depth=6
    )


def extract_main_text(
    pages: DataFrame, trees: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each full page's article blocks, in order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null pages, empty
    pages and pages without an article produce an empty string. Malformed or deeply nested markup
    is parsed on a best-effort basis. Equally likely sibling blocks are kept or dropped together.
    Pages are processed independently, and all rows and other columns are preserved; empty input
    produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        texts = pa.array(main_texts(htmls.to_pylist(), trees), pa.string())
        return pa.StructArray.from_arrays([texts], ["text"])

    return with_derived_columns(
        pages,
        make_text_udf(extract_batch, "text string", 2**20),
        text_or_empty(html_col),
    )


def main_texts(htmls: list[str], trees: BoostedTrees) -> list[str]:
    """Return the main text of each page in a small batch."""
    forest = DomForest([parse_html(html) for html in htmls])
    selected_ids = np.flatnonzero(forest.decode(trees.log_odds(forest.features())))
    by_page = np.split(
        selected_ids, np.searchsorted(selected_ids, forest.offsets[1:-1])
    )
    return [
        "\n".join(forest.nodes[node_id].text for node_id in page) for page in by_page
    ]


def _sample_rows(
    df: DataFrame, size: int, max_page_bytes: int
) -> list[tuple[str, str]]:
    """Collect the ``size`` distinct rows with the lowest hashes, shuffling about ``4 * size``."""
    hash_fraction = F.pmod(F.xxhash64("html"), F.lit(2**53)) / 2**53
    sampled_df = df.filter(hash_fraction * df.count() <= 4 * size)
    eligible_df = sampled_df.filter(F.octet_length("html") <= max_page_bytes).distinct()
    return [
        tuple(row) for row in eligible_df.orderBy(hash_fraction, "main_text").take(size)
    ]

"""Small test corpora for the training-data operators. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import create_df

# Column names that the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = [
    "doc",
    "variant",
    "row",
    "data",
    "spans",
    "lines",
    "counts",
    "found",
    "a.b",
    "c`d",
]

UNUSUAL_TEXTS = [
    *[None, "", " \t\r\n\v\f", "?!", "one", "Two WORDS", "a b c\x1cd\x85e", "\x00"],
    *[
        "ÉCOLE École école İ ΟΔΟΣ J̌",
        "日本語のテキスト 𠀀 🙂 ½",
        "it's  I'LL 12,345 ́x",
    ],
    *[
        "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
        "x" * 300,
        "line\n\nline\r\nline\n",
    ],
]


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough that duplicates are rare."""
    letters = "abcdefghijklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def make_docs(spark: SparkSession, rows) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with up to three partitions."""
    return create_df(spark, "doc_id bigint, text string", rows).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def preserves_clashing_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def edit_distance(a, b, anywhere_in_b: bool = False) -> int:
    """Return the Levenshtein distance between ``a`` and ``b``.

    With ``anywhere_in_b``, return the minimum distance to any contiguous slice of ``b``.
    """
    row = [0] * (len(b) + 1) if anywhere_in_b else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return min(row) if anywhere_in_b else row[-1]


def find_component_roots(items: list, has_edge) -> list[int]:
    """Return the smallest index in each item's connected component."""
    roots = list(range(len(items)))
    for i, item in enumerate(items):
        for j in range(i):
            if roots[j] != roots[i] and has_edge(items[j], item):
                low, high = sorted((roots[j], roots[i]))
                roots = [low if root == high else root for root in roots]
    return roots

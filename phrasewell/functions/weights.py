"""Term weighting formulas and sort keys for ranking."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasewell.functions import ColumnOrName, as_column
from phrasewell.functions.names import document_sort_keys

# Compare scores at this precision, since distributed floating-point sums vary in their last bits.
SCORE_DECIMALS = 9

# BM25 parameters for term frequency saturation and length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def idf(doc_freq: ColumnOrName, n_documents: Column | int) -> Column:
    """Compute unsmoothed inverse document frequency, which is 0 for a term in every document."""
    return F.log10(n_documents / as_column(doc_freq))


def log_count(count: ColumnOrName) -> Column:
    """Return ``1 + log10(count)``, or 0 for an absent term."""
    return F.coalesce(1 + F.log10(count), F.lit(0.0))


# Term frequency weighting schemes, applied before multiplying by IDF.
COUNT_SCHEMES: dict[str, Callable[[Column], Column]] = {
    "raw": as_column,
    "log": log_count,
    "binary": F.signum,
}


def bm25(
    tf: Column, doc_freq: Column, relative_length: Column, n_documents: int
) -> Column:
    """Compute one term's BM25 contribution. ``relative_length`` is token count over its mean."""
    idf_weight = F.log(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    return idf_weight * (BM25_K1 + 1) * tf / (tf + length_norm)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 if the denominator is 0 (e.g. a zero-length vector) or an input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def round_for_comparison(value: ColumnOrName, decimals: int = SCORE_DECIMALS) -> Column:
    """Return a sort key that treats values as equal if they agree to ``decimals`` places."""
    return F.rint(as_column(value) * 10.0**decimals)


def meets_threshold(value: ColumnOrName, threshold: float) -> Column:
    """Check whether a score is at least ``threshold``, compared to `SCORE_DECIMALS` places."""
    return round_for_comparison(value) >= round_for_comparison(F.lit(threshold))


def ranking_sort_keys(score: ColumnOrName = "score") -> list[Column]:
    """Return sort keys that rank by descending score and break ties by document order."""
    return [round_for_comparison(score).desc(), *document_sort_keys()]

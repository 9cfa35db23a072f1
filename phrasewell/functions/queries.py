"""Parsing for the query language: quoted phrases, optionally joined by ``AND`` or ``AND NOT``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasewell.functions import ColumnOrName, as_column, text

AND = "AND"
AND_NOT = "AND NOT"

OK = "ok"
BLANK = "blank"
NO_PHRASE = "no_phrase"
EMPTY_PHRASE = "empty_phrase"

# A phrase is enclosed in straight double quotes and cannot span lines.
PHRASE_PATTERN = r'"([^"\n]*)"'


def extract_phrases(query_text: ColumnOrName) -> Column:
    """Extract a query's quoted phrases, verbatim and in order."""
    return F.regexp_extract_all(
        F.coalesce(query_text, F.lit("")), F.lit(PHRASE_PATTERN), 1
    )


def extract_operator(query_text: ColumnOrName) -> Column:
    """Return the query's operator, or null. Matches anywhere in the text, even inside quotes."""
    query_col = as_column(query_text)
    return F.when(query_col.contains(AND_NOT), AND_NOT).when(
        query_col.contains(AND), AND
    )


def normalized(phrase: ColumnOrName) -> Column:
    """Lowercase a phrase and normalize its whitespace. The result is empty if it has no words."""
    return text.join_tokens(text.words(phrase))


def status(
    query_text: ColumnOrName, first_phrase: ColumnOrName, second_phrase: ColumnOrName
) -> Column:
    """Return a query's validation status, given its normalized filter phrases."""
    has_content = F.coalesce(query_text, F.lit("")).rlike(f"[^{text.WHITE_SPACE}]")
    return (
        F.when(~has_content, BLANK)
        .when(F.isnull(first_phrase), NO_PHRASE)
        .when(
            (as_column(first_phrase) == "") | (as_column(second_phrase) == ""),
            EMPTY_PHRASE,
        )
        .otherwise(OK)
    )


def build_query_text(phrases: ColumnOrName, operator: str = AND) -> Column:
    """Build a query string by quoting the phrases and joining them with an operator."""
    return F.concat(F.lit('"'), F.array_join(phrases, f'" {operator} "'), F.lit('"'))

"""Column expressions for tokenizing text and working with token sequences."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasewell.functions import ColumnOrName

# A document token is a run of Unicode letters, numbers and underscores.
TOKEN_CHARACTER = r"[\p{L}\p{N}_]"
# Query word delimiters: Unicode whitespace and the four ASCII separator control characters.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def tokens(text: ColumnOrName) -> Column:
    """Split a document into lowercase tokens, in order. Null text returns an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(f"{TOKEN_CHARACTER}+"), 0)


def words(phrase: ColumnOrName) -> Column:
    """Split a query phrase into lowercase words. Unlike tokens, words keep their punctuation."""
    return F.regexp_extract_all(F.lower(phrase), F.lit(f"[^{WHITE_SPACE}]+"), 0)


def join_tokens(token_array: ColumnOrName) -> Column:
    """Join tokens or words into one phrase, separated by single spaces."""
    return F.array_join(token_array, " ")


def pad_phrase(phrase: ColumnOrName) -> Column:
    """Pad a phrase with a space on each side so substring checks match only whole tokens."""
    return F.concat(F.lit(" "), phrase, F.lit(" "))


def bigrams(token_array: ColumnOrName) -> Column:
    """Return each pair of consecutive tokens as a phrase."""
    next_tokens = F.slice(token_array, 2, F.size(token_array))
    return F.transform(
        next_tokens, lambda token, i: F.concat(F.get(token_array, i), F.lit(" "), token)
    )


def join_padded_tokens(token_array: ColumnOrName) -> Column:
    """Join tokens for phrase matching, padding each with its own space on both sides."""
    return pad_phrase(F.array_join(token_array, "  "))


def first_position(text: ColumnOrName, phrase: ColumnOrName) -> Column:
    """Return the 1-based token position of a phrase's first occurrence.

    ``text`` must come from `join_padded_tokens` and must contain the phrase.
    """
    prefix = F.left(text, F.position(join_padded_tokens(F.split(phrase, " ")), text))
    return F.regexp_count(prefix, F.lit("  ")) + 1


def hit_count(text: ColumnOrName, phrase: ColumnOrName) -> Column:
    """Count non-overlapping occurrences of a phrase in text from `join_padded_tokens`."""
    padded_phrase = join_padded_tokens(F.split(phrase, " "))
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, padded_phrase)
    )
    return (removed_bytes / F.octet_length(padded_phrase)).cast("long")

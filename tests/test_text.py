"""Tests for tokenization, query parsing, and document labels and numbers."""

import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from phrasewell.functions import names, text
from phrasewell.operators.searches import parse_queries
from tests.brute_force import tokenize
from tests.samples import create_df, create_queries_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, *values, data_type="string"):
        df = create_df(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


def test_tokens_are_lowercase_sequences_of_letters_numbers_and_underscores(evaluate):
    cases = {
        "Don't STOP foo_bar 3.14": ["don", "t", "stop", "foo_bar", "3", "14"],
        "\ufeffGröße\r\nx² ½\u00a0𠀀𠀁🌿a": ["größe", "x²", "½", "𠀀𠀁", "a"],
        "cafe\u0301s ΟΔΟΣ İs": ["cafe", "s", "οδος", "i", "s"],
        "?!": [],
        None: [],
    }
    assert evaluate(text.tokens, *cases) == list(cases.values())


def test_tokenization_matches_python_for_unicode_3_2_characters(evaluate):
    characters = [
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if unicodedata.ucd_3_2_0.category(character) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "a".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    assert evaluate(text.tokens, *texts) == [tokenize(value) for value in texts]
    assert evaluate(text.words, *texts) == [value.lower().split() for value in texts]


def test_bigrams_overlap_and_stay_in_bounds(evaluate):
    actual = evaluate(lambda value: text.bigrams(text.tokens(value)), "a b c", "a", "")
    assert actual == [["a b", "b c"], [], []]


def test_phrase_positions_and_counts_respect_token_boundaries(evaluate):
    def evaluate_phrase_metric(metric_fn):
        def build_expression(value):
            return metric_fn(text.join_padded_tokens(text.tokens(value)), F.lit("a b"))

        return evaluate(build_expression, "xa b a bx a b a b", "a b", "𠀀 𠀁 a b")

    assert evaluate_phrase_metric(text.first_position) == [5, 1, 3]
    assert evaluate_phrase_metric(text.hit_count) == [2, 1, 1]


def test_derives_document_label_and_number_from_file_name(evaluate):
    cases = {
        "7.txt": ("doc7", 7),
        "07.txt": ("doc07", 7),
        "doc7.txt.txt": ("docdoc7", 7),
        "99999999999.txt": ("doc99999999999", 99999999999),
        "notes.txt": ("docnotes", None),
        "+7.txt": ("doc+7", None),
        "7\n.txt": ("doc7\n", None),
        "٣.txt": ("doc٣", None),
        f"{'1' * 19}.txt": (f"doc{'1' * 19}", None),
    }
    actual = zip(evaluate(names.label, *cases), evaluate(names.document_number, *cases))
    assert list(actual) == list(cases.values())


def test_parse_queries_returns_status_and_canonical_search(spark):
    cases = {
        ' "Ka\u00a0 VE" ': ("ok", '"ka ve"'),
        '"a" AND "b" AND "" AND "c"': ("ok", '"a" AND "b" AND "c"'),
        '"a" AND "b" AND NOT "c"': ("ok", '"a" AND NOT "b"'),
        '"a" AND  NOT "b"': ("ok", '"a" AND "b"'),
        '"BRAND" "b"': ("ok", '"brand" AND "b"'),
        '"a" OR "b"': ("ok", '"a"'),
        'AND NOT "a"': ("ok", '"a"'),
        '"a" ""': ("ok", '"a"'),
        '"a\n"b"': ("ok", '"b"'),
        '"a" AND " "': ("empty_phrase", None),
        '""': ("empty_phrase", None),
        '"a': ("no_phrase", None),
        " \x1f": ("blank", None),
        None: ("blank", None),
    }
    parsed = parse_queries(create_queries_df(spark, cases)).collect()
    assert {row.query_text: (row.status, row.search) for row in parsed} == cases

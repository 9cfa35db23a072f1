"""Test weights and rankings on corpora small enough to verify by hand."""

import random
from collections import Counter

import pytest

from phrasewell import (
    BadQuery,
    PostingsIndex,
    explain_scores,
    search_one,
    search_table,
    search_texts,
)
from phrasewell.operators.pages import count_matches, first_pages
from phrasewell.operators.searches import prepare_searches, filter_searchable
from tests.comparison import assert_same_rows, physical_plan, collect_rows
from tests.samples import (
    EDGE_CASES,
    VERSES,
    create_df,
    create_text_index,
    create_queries_df,
    generate_random_text,
)

ANTONY_SCORES = {6: 0.775474, 2: 0.408621, 1: 0.380701}
VERSE_RANKINGS = {
    '"mercy"': {3: 0.603298, 5: 0.516570, 6: 0.446453, 4: 0.384486, 1: 0.219176},
    '"Antony Brutus"': {2: 0.577877, 1: 0.538393},
    '"brutus antony"': {},
    '"fools in"': {9: 0.508772},
    '"fools fear in"': {10: 0.694479, 7: 0.627864, 8: 0.627864},
    '"mercy worser" AND "caeser"': {5: 1.0, 4: 0.744305, 1: 0.424291},
    '"mercy worser" AND NOT "brutus"': {3: 1.0, 5: 0.856245},
    '"brutus caeser" AND "caeser mercy"': {4: 0.855712},
    '"antony" AND  NOT "brutus"': {2: 0.577877, 1: 0.538393},
    '"antony" OR "mercy"': ANTONY_SCORES,
    'AND NOT "antony"': ANTONY_SCORES,
    '"antony" AND "brutus" AND "mercy"': {1: 0.581296, 2: 0.535226},
    '"antony" AND "brutus" AND NOT "mercy"': {6: 0.775474},
    '"mercy,"': {},
    '"antony" AND "zzz"': {},
    '"antony" AND NOT "zzz"': ANTONY_SCORES,
    "antony": {},
    '"antony" AND ""': {},
    " ": {},
}
EDGE_CASE_RANKINGS = {
    '"go"': {1: 1.0, 2: 0.447214},
    '"go go"': {1: 1.0},
    '"go go go go"': {},
    '"stop go"': {2: 0.447214},
    '"größe"': {2: 0.894427},
    '"don\'t"': {},
    '"don t"': {10: 0.632456},
    '"stop"': {1: 0.0, 2: 0.0, 3: 0.0, 10: 0.0},
}


@pytest.fixture(scope="module")
def verses(spark):
    return create_text_index(spark, VERSES)


def test_document_lengths(verses):
    lengths = [1.373462, 1.279618, 0.498974, 0.782941, 0.582747, 0.674270]
    lengths += [1.223496, 1.223496, 1.106137, 1.106137]
    assert (verses.n_documents, verses.vocabulary.n_rows, verses.n_postings) == (
        10,
        15,
        52,
    )
    assert_same_rows(
        verses.lengths.rows.select("doc_id", "doc_length"), zip(VERSES, lengths), 1e-6
    )


def test_texts_without_tokens_do_not_count_towards_idf(spark):
    index = create_text_index(spark, EDGE_CASES)
    actual_df = index.vocabulary.rows.filter("df > 1").select(
        "term", "df", "n_occurrences", "idf"
    )
    assert index.n_documents == 4
    assert_same_rows(actual_df, [("stop", 4, 4, 0.0), ("go", 2, 4, 0.301030)], 1e-6)


@pytest.mark.parametrize("from_postings", [False, True], ids=["texts", "postings"])
@pytest.mark.parametrize(
    "texts, rankings",
    [(VERSES, VERSE_RANKINGS), (EDGE_CASES, EDGE_CASE_RANKINGS)],
    ids=["verses", "edge cases"],
)
def test_rankings(spark, texts, rankings, from_postings):
    index = create_text_index(spark, texts)
    if from_postings:
        index = PostingsIndex(index.postings())
    expected = [
        (query, f"{number}.txt", score, rank)
        for query, scores in rankings.items()
        for rank, (number, score) in enumerate(scores.items(), start=1)
    ]
    assert_same_rows(
        search_table(index, create_queries_df(spark, rankings)), expected, 1e-6
    )


def test_score_breakdown(spark, verses):
    breakdown_df = explain_scores(
        verses, create_queries_df(spark, ['"brutus caeser" AND "caeser mercy"'])
    )
    assert_same_rows(
        breakdown_df.select(
            "doc_id", "term", "qtf", "query_length", "query_unit", "product", "score"
        ),
        [
            ("4.txt", "brutus", 1, 0.719312, 0.72691, 0.485462, 0.855712),
            ("4.txt", "caeser", 2, 0.719312, 0.54448, 0.209344, 0.855712),
            ("4.txt", "mercy", 1, 0.719312, 0.41850, 0.160906, 0.855712),
        ],
        1e-5,
    )


def test_search_supports_custom_columns_and_breaks_ties_by_numeric_id(spark):
    notes_df = create_df(
        spark,
        "note int, body string",
        [(10, "a b"), (-3, "A, b"), (2, "a b"), (4, "c")],
    )
    ranking_df = search_texts(notes_df, '"a b"', "note", "body")
    assert ranking_df.columns == ["note", "score", "rank"]
    assert_same_rows(ranking_df, [(-3, 1.0, 1), (2, 1.0, 2), (10, 1.0, 3)])


def test_search_one_raises_on_invalid_query(verses):
    with pytest.raises(BadQuery) as exc_info:
        search_one(verses, "antony")
    assert exc_info.value.status == "no_phrase"


def test_many_negated_queries_sharing_a_phrase_return_exact_results(either_scale):
    rng = random.Random(1)
    texts = {
        f"{n}.txt": generate_random_text(rng, rng.randint(1, 12)) for n in range(150)
    }
    index = create_text_index(either_scale, texts)
    excluded = {
        "ka",
        "absent",
        *(generate_random_text(rng, rng.randint(1, 2)) for _ in range(40)),
    }
    negated_queries = [
        f'"{first}" AND NOT "{second}"'
        for first in ("ka", "ve ka")
        for second in excluded
    ]
    queries_df = create_queries_df(
        either_scale,
        [*negated_queries, '"ka"', '"of" AND "ve"', '"absent" AND NOT "ka"'],
    )
    searches_df = filter_searchable(queries_df)
    prepared = prepare_searches(searches_df, index.vocabulary)
    assert prepared.totals["n_negated_candidates"] > index.n_tokens

    all_matches = collect_rows(search_table(index, queries_df))
    match_counts = Counter(query for query, *_ in all_matches)
    expected = [
        (query, rank, name, score, match_counts[query])
        for query, name, score, rank in all_matches
    ]
    assert_same_rows(
        first_pages(index, queries_df, k=3), [row for row in expected if row[1] <= 3]
    )
    assert_same_rows(count_matches(index, searches_df), match_counts.items())


def test_finds_match_at_end_of_long_text(spark):
    index = create_text_index(
        spark, {"1.txt": "la " * 200_000 + "the end", "2.txt": "end the"}
    )
    assert [row.doc_id for row in search_one(index, '"la the end"').collect()] == [
        "1.txt"
    ]


def test_positional_phrase_search_matches_substring_search(either_scale):
    rng = random.Random(2)
    texts = {
        f"{n}.txt": " ".join(rng.choices("abc", [6, 3, 1], k=1 + n % 12))
        for n in range(60)
    }
    phrases = {
        " ".join(rng.choices("abcd", [6, 4, 2, 1], k=1 + n % 5)) for n in range(100)
    }
    expected = [
        (f'"{phrase}"', name)
        for phrase in phrases
        for name, text in texts.items()
        if f" {phrase} " in f" {text} "
    ]
    index = PostingsIndex(create_text_index(either_scale, texts).postings())
    actual_df = search_table(
        index, create_queries_df(either_scale, [f'"{phrase}"' for phrase in phrases])
    )
    assert_same_rows(actual_df.select("query_text", "doc_id"), expected)


def test_phrase_can_end_at_max_int_position(spark):
    max_position = 2**31 - 1
    rows = [("a", "1.txt", 2, [1, max_position - 1]), ("b", "1.txt", 1, [max_position])]
    schema = "term string, doc_id string, tf bigint, positions array<int>"
    index = PostingsIndex(spark.createDataFrame(rows, schema))
    actual_df = search_table(index, create_queries_df(spark, ['"a b"', '"b a"']))
    assert_same_rows(actual_df.select("query_text"), [('"a b"',)])


def test_searches_are_anchored_on_rarest_required_term(spark, verses):
    queries = [
        '"caeser mercy" AND "caeser cleopatra"',
        '"brutus caeser" AND NOT "cleopatra"',
    ]
    searches = prepare_searches(
        filter_searchable(create_queries_df(spark, queries)), verses.vocabulary
    )
    anchors_df = searches.rows.select("search", "rarest_word")
    assert_same_rows(anchors_df, zip(queries, ["cleopatra", "brutus"]))
    assert "Exchange hashpartitioning" not in physical_plan(verses.match(searches))

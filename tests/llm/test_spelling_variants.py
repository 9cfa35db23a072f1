"""Tests for spelling variants, checked against brute-force pairwise edit distance and SQL."""

import random
from collections import Counter
from importlib.resources import files
from itertools import combinations

import pytest

from phrasewell.llm import queries
from phrasewell.llm.spelling_variants import group_spellings
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.samples import UNUSUAL_TEXTS, edit_distance, with_clashing_columns
from tests.samples import create_df, write_tables


def group_variants_brute_force(
    words: list[str], min_length: int, min_frequency_ratio: int
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n > 1
    }
    neighbors = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and edit_distance(a, b) == 1:
            neighbors[a].append(b)
            neighbors[b].append(a)
    parents = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best and counts[best] >= min_frequency_ratio * counts[word]:
            parents[word] = best

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def create_words_df(spark, words):
    return create_df(spark, "word string", [(word,) for word in words])


@pytest.mark.parametrize("block_words", [2, 40, 2048])
def test_counts_each_neighbor_once_regardless_of_block_size(large_scale, block_words):
    # A small alphabet yields many anagrams and doubled letters. Two code points straddle the 16-bit boundary.
    rng = random.Random(31)
    spellings = {
        "".join(rng.choices("aabé￮𠀀", k=rng.randint(1, 6))) for _ in range(900)
    }
    words = [
        word
        for word in sorted(spellings)
        for _ in range(rng.choice([1, 2, 2, 6, 18, 54]))
    ]
    actual = group_spellings(
        create_words_df(large_scale, words), "word", 2, 2, 3, block_words
    )
    expected = group_variants_brute_force(words, 2, 3)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 40_000
    shorter = long_word[:500] + long_word[501:]
    swapped = "ba" + long_word[2:]
    words = [None, "", "short", shorter, swapped] * 2 + [long_word] * 20 + ["only_once"]
    occurrences = with_clashing_columns(create_words_df(spark, words)).selectExpr(
        "*", "0 AS n"
    )
    expected = [
        (long_word, None, long_word, 20, 1, None),
        (shorter, long_word, long_word, 2, 1, 20),
        (swapped, None, swapped, 2, 0, None),
    ]
    assert_same_rows(group_spellings(occurrences), expected)


def test_job_matches_sql(spark, data_root, tmp_path):
    runs_sql, variants_sql = (
        (files("phrasewell.llm") / "sql" / f"{name}.sql").read_text("utf-8")
        for name in ("letter_runs", "spelling_variants")
    )
    statement = f"WITH occurrences AS ({runs_sql}) SELECT * FROM ({variants_sql})"
    texts = [
        *UNUSUAL_TEXTS,
        "ÉCOLIERS Écoliers écoliers a×b÷cdefg",
        "écolier_s " * 10,
    ] * 2
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    for folder in (
        str(data_root / "sf0.01"),
        write_tables(tmp_path, {queries.DOCUMENTS: rows}),
    ):
        assert_matches_sql(queries.spelling_variants(spark, folder), statement, folder)

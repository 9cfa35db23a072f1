"""Test that searches match stored postings block by block, without shuffling a row per candidate."""

import itertools
import random

from phrasewell.operators import matching
from phrasewell.operators.index import PostingsIndex
from phrasewell.operators.searches import prepare_searches
from tests.comparison import assert_same_rows
from tests.samples import create_df
from tests.traffic import measure_shuffle_rows

POSTINGS_SCHEMA = "term string, doc_id bigint, tf bigint, positions array<int>"


def test_matches_are_exact_and_candidates_are_not_shuffled(large_scale, monkeypatch):
    monkeypatch.setattr(matching, "_FEWEST_BLOCK_POSTINGS", 1000, raising=False)
    rng = random.Random(2)
    terms = "abcdefgh"
    n_docs = 300
    # Sampling each term's positions independently produces gaps and position collisions.
    posting_keys = itertools.product(terms, range(n_docs))
    postings = {key: rng.sample(range(12), rng.randint(1, 3)) for key in posting_keys}
    rows = [
        (term, doc_id, len(positions), positions)
        for (term, doc_id), positions in postings.items()
    ]
    index = PostingsIndex(large_scale.createDataFrame(rows, POSTINGS_SCHEMA))

    def find_doc_ids(phrase: str) -> set[int]:
        starts = itertools.product(range(n_docs), range(12))
        term_offsets = list(enumerate(phrase.split()))
        return {
            n
            for n, start in starts
            if all(start + i in postings.get((term, n), []) for i, term in term_offsets)
        }

    phrases = [" ".join(trigram) for trigram in itertools.product("abcd", "aef", "agh")]
    expected = {f'"{phrase}"': find_doc_ids(phrase) for phrase in phrases} | {
        '"a b" AND "c"': find_doc_ids("a b"),
        '"a b" AND "c d"': find_doc_ids("a b") & find_doc_ids("c d"),
        '"a b" AND NOT "c d"': find_doc_ids("a b") - find_doc_ids("c d"),
        '"a b" AND NOT "c unknown"': find_doc_ids("a b"),
        '"a unknown"': set(),
    }
    queries_df = create_df(
        large_scale, "search string", [(search,) for search in expected]
    )
    searches = prepare_searches(queries_df, index.vocabulary)
    actual = []
    shuffle_row_counts = measure_shuffle_rows(
        large_scale, lambda: actual.extend(index.match(searches).collect())
    )
    expected_pairs = [
        (search, doc_id) for search, doc_ids in expected.items() for doc_id in doc_ids
    ]
    assert_same_rows([(row.search, row.doc_id) for row in actual], expected_pairs)
    for row in actual:
        assert row.word_tfs == [
            len(postings[word.term, row.doc_id]) for word in row.words
        ]
    assert sum(shuffle_row_counts) < len(rows)

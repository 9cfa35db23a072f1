"""Test that match counts are pre-aggregated within each block before the shuffle."""

import random

from phrasewell.operators.index import PostingsIndex
from phrasewell.operators.pages import count_matches
from phrasewell.operators.searches import parse_queries
from tests.samples import create_df, create_text_index
from tests.traffic import measure_shuffle_bytes


def test_count_matches_shuffles_less_than_one_byte_per_match(large_scale):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(12)]
    texts = {f"{rng.getrandbits(64):x}.txt": " ".join(words) for _ in range(2000)}
    index = PostingsIndex(
        create_text_index(large_scale, texts).postings().localCheckpoint()
    )
    query_rows = [(f'"{a}" AND "{b}"',) for a in words for b in words if a != b]
    query_rows += [('"w0" AND "unknown"',), ('"w1 w0"',)]
    parsed_queries = parse_queries(
        create_df(large_scale, "query_text string", query_rows)
    )
    actual = []
    counts = count_matches(index, parsed_queries)
    shuffle_bytes = measure_shuffle_bytes(
        large_scale, lambda: actual.extend(counts.collect())
    )
    assert [row.n_matches for row in actual] == [2000] * 132
    assert sum(shuffle_bytes) < 2000 * 132

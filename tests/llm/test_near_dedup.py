"""Test SimHash fingerprinting, indexing and clustering against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from phrasewell.llm.gray_index import GrayIndex, gray_rank
from phrasewell.llm.hamming import assign_pigeonhole_cells
from phrasewell.llm.near_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
)
from phrasewell.scale.scratch import scratch_tables
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    UNUSUAL_TEXTS,
    make_docs,
    find_component_roots,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    words,
)
from tests.samples import create_df


def make_clustered_fingerprints(size: int) -> np.ndarray:
    """Generate distinct fingerprints, about a third of them within a few bits of a single one."""
    rng = np.random.default_rng(2)
    fingerprints = rng.integers(2**64, size=size, dtype=np.uint64)
    flip_masks = np.uint64(1) << rng.integers(64, size=(size // 3, 2), dtype=np.uint64)
    fingerprints[: size // 3] = fingerprints[-1] ^ np.bitwise_xor.reduce(
        flip_masks, axis=1
    )
    return np.unique(fingerprints)


def close_pairs(fingerprints: np.ndarray, max_distance: int) -> set[tuple[int, int]]:
    is_close = np.tril(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, -1
    )
    return set(map(tuple, np.argwhere(is_close).tolist()))


def test_simhash_sets_bits_by_strict_majority_of_shingles():
    first, second = (xxh64_intdigest(shingle, 42) for shingle in ("a É c", "É c d"))
    assert simhash(" A\tÉ\r\nc ".encode()) == first
    assert simhash("a É c d".encode()) == first & second
    assert simhash(b"two\x0bwords") == xxh64_intdigest("two words", 42)
    assert simhash(b"x x x x y") == xxh64_intdigest("x x x", 42)
    assert simhash(b" \n") == 0


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(1).integers(2**64, size=100, dtype=np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize(
    "size, distance", [(1, 2), (5, 64), (1500, 0), (1500, 2), (1500, 20)]
)
def test_gray_index_close_pairs_match_brute_force(size, distance):
    index = GrayIndex(make_clustered_fingerprints(size))
    actual = [
        pair
        for a, b in index.close_pairs(distance)
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted(actual) == sorted(close_pairs(index.fingerprints, distance))


def test_splitting_oversized_cells_preserves_close_pairs(large_scale):
    fingerprints = make_clustered_fingerprints(600)
    signed = fingerprints.view(np.int64).tolist()
    with scratch_tables(large_scale) as store:
        df = create_df(
            large_scale, "fingerprint bigint", [(value,) for value in signed]
        )
        cells = assign_pigeonhole_cells(df, 2, 40, store).groupBy("cell")
        members = [
            set(row[1]) for row in cells.agg(F.collect_list("fingerprint")).collect()
        ]
    assert max(map(len, members)) <= 40
    for a, b in close_pairs(fingerprints, 2):
        assert any({signed[a], signed[b]} <= cell for cell in members)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [*UNUSUAL_TEXTS, *[random_text(rng, 30)] * 40, random_text(rng, 100_000)]
    mutated_words = words(rng, 3000)
    for _ in range(40):
        mutated_words[rng.randrange(len(mutated_words))] = "changed"
        texts.append(" ".join(mutated_words))
    duplicate = (-7, random_text(rng, 20))
    return [
        duplicate,
        duplicate,
        *enumerate(texts),
        (500, random_text(rng, 9)),
        (500, random_text(rng, 9)),
    ]


def find_cluster_representatives(rows) -> list[int]:
    fingerprints = [simhash((text or "").encode()) for _, text in rows]
    return find_component_roots(fingerprints, lambda a, b: (a ^ b).bit_count() <= 2)


def test_groups_near_duplicates_transitively(spark, rows):
    rows = [*rows, (None, "one"), (None, "only without an id")]
    actual = group_near_duplicates(
        with_clashing_columns(make_docs(spark, rows))
    ).collect()
    expected = [
        (doc_id, simhash((text or "").encode()), rows[root][0])
        for (doc_id, text), root in zip(rows, find_cluster_representatives(rows))
    ]
    assert_same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual], expected
    )
    assert preserves_clashing_columns(actual)
    by_id = {doc_id: fingerprint for doc_id, fingerprint, _ in expected}
    assert any((by_id[a] ^ by_id[b]).bit_count() > 2 for a, _, b in expected[:-4])


def test_keeps_one_row_per_cluster(large_scale, rows):
    deduplicated = drop_near_duplicates(make_docs(large_scale, rows))
    assert_same_rows(
        deduplicated, [rows[root] for root in set(find_cluster_representatives(rows))]
    )

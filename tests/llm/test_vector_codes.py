"""Tests for product quantization, checked against Lloyd's algorithm without distance-bound pruning."""

import hashlib
import math
import random
from collections import Counter

import numpy as np

from phrasewell.llm import queries
from phrasewell.llm.code_bounds import Bounds
from phrasewell.llm.vector_codes import compress_vectors, restore_vectors
from tests.brute_force import read_rows
from tests.comparison import assert_same_rows
from tests.llm.samples import preserves_clashing_columns, with_clashing_columns
from tests.samples import create_df, write_tables

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def quantize_brute_force(vectors, n_subspaces, n_centroids, n_iterations, scale):
    """Return each vector's (code, error) pair and the codebooks. Vectors must be sorted by ID."""
    width = len(vectors[0]) // n_subspaces
    nearest_by_subspace, codebooks = [], []
    for start in range(0, n_subspaces * width, width):
        subvectors = [
            [math.floor(scale * x) for x in v[start : start + width]] for v in vectors
        ]
        codebook = subvectors[:n_centroids]
        for iteration in range(n_iterations + 1):
            nearest = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), n)
                    for n, centroid in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for centroid_id in range(len(codebook) if iteration < n_iterations else 0):
                if members := [
                    subvector
                    for subvector, (_, n) in zip(subvectors, nearest)
                    if n == centroid_id
                ]:
                    codebook[centroid_id] = [
                        sum(column) // len(members) for column in zip(*members)
                    ]
        nearest_by_subspace.append(nearest)
        codebooks.append(codebook)
    nearest_by_vector = [list(zip(*nearest)) for nearest in zip(*nearest_by_subspace)]
    return [(bytes(code), sum(errors)) for errors, code in nearest_by_vector], codebooks


def test_job_matches_brute_force(spark, data_root, tmp_path):
    source_rows = sorted(
        tuple(row.values()) for row in read_rows(data_root / "sf0.01", "embeddings")
    )
    rows = [
        (vec_id, vector, label if vec_id % 7 else None)
        for vec_id, vector, label in source_rows
    ]
    invalid_rows = [(-1, None, 1), (-2, [None] * 64, 1), (-3, [math.nan] * 64, 1)]
    folder = write_tables(tmp_path, {queries.EMBEDDINGS: invalid_rows + rows[::-1]})

    encoded, codebooks = quantize_brute_force(
        [vector for _, vector, _ in rows], 8, 16, 6, 4096
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for (*_, label), (_, error) in zip(rows, encoded):
        error_by_label[label] += error
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), (code, error) in zip(rows, encoded)
    ]
    assert_same_rows(queries.vector_codes(spark, folder), expected)


def test_bounds_reduce_rescans_and_ties_resolve_to_first_centroid(spark):
    rng = random.Random(32)
    vectors = [[1.0] * 4] * 2 + [
        [float(rng.randint(-9, 9)) for _ in range(4)] for _ in range(600)
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors)).repartition(5)
    actual = compress_vectors(vectors_df, n_parts=2, n_entries=5, n_rounds=8, scale=1)
    encoded, codebooks = quantize_brute_force(vectors, 2, 5, 8, 1)
    assert_same_rows(actual.rows, [(n, *result) for n, result in enumerate(encoded)])
    assert actual.codebooks.tolist() == codebooks
    assert actual.n_rescans[0] == 2 * len(vectors) > 4 * actual.n_rescans[-1]

    for row in restore_vectors(actual.rows, actual.codebooks, actual.scale).collect():
        assert math.isclose(
            math.dist(row.embedding, vectors[row.vec_id]) ** 2, row.error
        )


def test_oscillating_centroid_does_not_trigger_rescans():
    subvectors = np.array([[[0]]])
    bounds = Bounds.unknown((1, 1))
    history = np.array([[[[1], [10 + 6 * (iteration % 2)]]] for iteration in range(9)])
    assert [bounds.update(subvectors, history[: n + 1]) for n in range(9)] == [1] + [
        0
    ] * 8
    assert bounds.lower_round == 0 and bounds.entries == 0


def test_handles_edge_case_rows(large_scale):
    valid_rows = [
        (1, []),
        (2, [-0.3, 5.0, 1.0]),
        *[(2, [0.3])] * 2,
        (3, [-1e9, 1e9]),
        (None, [1e15]),
    ]
    invalid_rows = [
        (0, None),
        (0, [1.0, None]),
        (0, [math.inf]),
        (0, [-math.inf]),
        (0, [math.nan]),
    ]
    vectors_df = with_clashing_columns(
        create_df(large_scale, VECTORS_SCHEMA, invalid_rows + valid_rows[::-1])
    )
    padded = [[*vector, 0, 0, 0, 0][:4] for _, vector in valid_rows]
    for n_centroids in (1, 16):
        actual = compress_vectors(
            vectors_df, n_parts=2, n_entries=n_centroids, n_rounds=1, scale=4
        )
        encoded, codebooks = quantize_brute_force(padded, 2, n_centroids, 1, 4)
        expected = [
            (vec_id, code, error if error < 2**63 else None)
            for (vec_id, _), (code, error) in zip(valid_rows, encoded)
        ]
        assert_same_rows(actual.rows.select("vec_id", "code", "error"), expected)
        assert actual.codebooks.tolist() == codebooks
        assert preserves_clashing_columns(actual.rows.collect())

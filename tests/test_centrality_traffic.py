"""Test that PageRank scores are not broadcast through the driver."""

import pytest
from pyspark.sql import functions as F

from phrasewell.operators.cooccurrence import compute_term_centrality
from tests.samples import create_documents_df


def test_broadcast_count_is_independent_of_iterations(spark, monkeypatch):
    documents = create_documents_df(
        spark, {"1.txt": "left hub right", "2.txt": "alone"}
    )
    original_broadcast = F.broadcast
    broadcast_dfs = []
    broadcast_counts = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    for n_iterations in (3, 1):
        scores = {
            row.term: row.score
            for row in compute_term_centrality(documents, n_iterations).collect()
        }
        broadcast_counts.append(len(broadcast_dfs))
        broadcast_dfs.clear()
    base_score = (0.15 + 0.85 / 4) / 4
    leaf_score = base_score + 0.85 / 8
    expected = {
        "left": leaf_score,
        "right": leaf_score,
        "hub": base_score + 0.85 / 2,
        "alone": base_score,
    }
    assert scores == pytest.approx(expected)
    assert broadcast_counts[0] == broadcast_counts[1]

"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import random
from itertools import product

import pytest
import regex
from xxhash import xxh64_intdigest
from phrasewell.llm.line_simhash import compute_simhashes
from phrasewell.scale.concurrency import run_concurrently
from tests.llm.samples import (
    edit_distance,
    find_component_roots,
    random_text,
    words,
)
from tests.samples import create_df


def fingerprint(normalised: str) -> int:
    features = [
        (xxh64_intdigest(word, 42), len(word.encode()))
        for word in set(normalised.split(" "))
    ]
    total_weight = sum(weight for _, weight in features)
    bit_weights = [
        sum(weight for word_hash, weight in features if word_hash >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_weights[bit] > total_weight)


def brute_force_deduplicate(rows, similarity: float) -> list[tuple]:
    def is_similar(a, b) -> bool:
        max_edits = max(len(a), len(b)) * (1 - similarity) + 1e-9
        return (
            a == b
            or abs(len(a) - len(b)) <= max_edits
            and edit_distance(a, b) <= max_edits
        )

    normalised_lines = {
        (doc_id, line_no): " ".join(tokens)
        for doc_id, text in rows
        for line_no, line in enumerate((text or "").split("\n"))
        if (tokens := regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))
    }
    roots = find_component_roots(list(normalised_lines.values()), is_similar)
    duplicates = {
        key for index, key in enumerate(normalised_lines) if roots[index] != index
    }
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        ]
        expected.append(
            (doc_id, text and "\n".join(retained), len(lines) - len(retained))
        )
    return expected


def test_concurrent_hashing_is_consistent_and_preserves_session_config(session_with):
    session = session_with({"spark.sql.ansi.enabled": "true"})
    line = random_text(random.Random(5), 200)
    lines_df = create_df(
        session, "form bigint, length int, normalised string", [(1, len(line), line)]
    )
    first, second = run_concurrently(
        session, *[lambda: compute_simhashes(lines_df, 1)] * 2
    )
    assert session.conf.get("spark.sql.ansi.enabled") == "true"
    assert first.collect() == second.collect()

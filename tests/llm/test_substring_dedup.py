"""Tests for suffix sorting and substring deduplication, checked against brute-force enumeration."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from phrasewell.llm.substring_dedup import _RepeatSearch, remove_repeated_substrings
from phrasewell.llm.suffix_sort import sort_suffixes
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    UNUSUAL_TEXTS,
    make_docs,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)


def dedup_substrings_brute_force(rows, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removed[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.item)
            if is_removed
        ]
        deduped = np.frombuffer(text, np.uint8)[~removed].tobytes()
        expected.append((doc_id, deduped, [(run[0], run[-1] + 1) for run in runs]))
    return expected


@pytest.mark.parametrize(
    "modulus", [2**31 - 1, 1009], ids=["rare collisions", "many collisions"]
)
def test_sorts_suffixes_within_groups(modulus):
    rng = np.random.default_rng(1)
    text = rng.integers(2, size=400, dtype=np.uint8)
    starts = rng.integers(380, size=120)
    lengths = rng.integers(20, size=120)
    groups = np.sort(rng.choice(6, 120, p=[0.6, 0.2, 0.1, 0.05, 0.04, 0.01]))
    actual = sort_suffixes(text, starts, lengths, groups, modulus)

    suffixes = [
        (g, text[s : s + n].tobytes()) for g, s, n in zip(groups, starts, lengths)
    ]
    ordered = [suffixes[i] for i in np.argsort(actual.rank)]
    assert ordered == sorted(suffixes)
    assert actual.common[1:].tolist() == [
        len(os.path.commonprefix([a, b])) if group == next_group else -1
        for (group, a), (next_group, b) in zip(ordered, ordered[1:])
    ]


def test_removes_duplicates_at_any_offset_and_preserves_edge_case_rows(spark):
    rng = random.Random(1)
    passage = random_text(rng, 100)
    long_text = random_text(rng, 30_000)
    text_to_split = random_text(rng, 60)[:300]
    texts = [
        *[
            f"1{passage[:200]}1",
            f"2{passage[:200]}2",
            f"3{passage[300:499]}3",
            passage[300:499],
        ],
        *[
            text_to_split[:150],
            text_to_split[150:],
            text_to_split,
            "é" * 150,
            "ab" * 4000,
            long_text,
        ],
        *[long_text[65_400:65_700], f"{'😀' * 60}😁", f"{'😀' * 50}😂", *UNUSUAL_TEXTS],
    ]
    duplicate_row = (100, random_text(rng, 50))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (100, random_text(rng, 50)),
        (None, passage[:250]),
    ]
    result_rows = remove_repeated_substrings(
        with_clashing_columns(make_docs(spark, rows))
    ).collect()
    actual = [(row.doc_id, bytes(row.kept), row.removed_spans) for row in result_rows]
    assert_same_rows(actual, dedup_substrings_brute_force(rows, 200))
    assert preserves_clashing_columns(result_rows)


REPEATING_PATTERNS = [
    "=",
    "0 ",
    "é😀",
    "0, " * 30 + "\n",
    random_text(random.Random(2), 45),
]


def test_removes_exact_repeated_spans_from_periodic_text(spark):
    rng = random.Random(3)
    texts = [unit * (70_000 // len(unit)) for unit in REPEATING_PATTERNS]
    for unit in ["+", "ab", "xyz ", *REPEATING_PATTERNS]:
        periodic_runs = [
            (unit * 600)[: rng.choice([199, 200, 201, 205, 600])] for _ in range(3)
        ]
        texts.append(
            "".join(
                run + random_text(rng, rng.choice([1, 40])) for run in periodic_runs
            )
        )
    rows = list(
        enumerate(
            [*texts, "-" * 200, "_" * 201, "*" * 300, "~" * 300, "cd" * 100 + "c"]
        )
    )
    actual = remove_repeated_substrings(make_docs(spark, rows))
    assert_same_rows(actual.drop("text"), dedup_substrings_brute_force(rows, 200))


@pytest.mark.parametrize("unit", REPEATING_PATTERNS, ids=range(len(REPEATING_PATTERNS)))
def test_shuffles_small_fraction_of_periodic_text(unit):
    data = (unit.encode() * 60_000)[:60_000]
    batch = pa.record_batch({"doc": [1], "variant": [1], "start": [0], "data": [data]})
    (runs,) = _RepeatSearch(window=200, anchor=32, group_rows=1000)._find_runs([batch])
    shuffle_bytes = runs.drop_null()["n_windows"].to_numpy() + 199
    assert shuffle_bytes.sum() < len(data) / 10 and len(runs) - len(shuffle_bytes) == 1


@pytest.mark.parametrize("length", [1, 12, 70])
def test_finds_all_duplicates_when_skewed_anchor_is_salted(large_scale, length):
    rng = random.Random(length)
    shared_text = random_text(rng, 20)[: length - 1]

    def generate_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randint(0, 8)))

    rows = [
        (n, f"{generate_noise()}{shared_text[n % 4 :]}{generate_noise()}")
        for n in range(150)
    ]
    actual = remove_repeated_substrings(
        make_docs(large_scale, rows), min_length=length, group_rows=30
    )
    assert_same_rows(actual.drop("text"), dedup_substrings_brute_force(rows, length))

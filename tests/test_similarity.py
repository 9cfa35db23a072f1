"""Test document similarity and recurring phrase mining against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from phrasewell.operators import recurring
from tests.brute_force import DenseCorpus, ngrams
from tests.comparison import assert_same_rows
from tests.samples import create_documents_df, create_text_index, generate_random_text

WORDS = [f"w{n}" for n in range(300)]


def generate_near_duplicate_texts() -> dict[str, str]:
    """Generate revision chains, a near-duplicate cluster, exact duplicates and zero-vector texts."""
    rng = random.Random(4)
    texts = ["", "all all", "", *[generate_random_text(rng, 12, WORDS)] * 25]
    for _ in range(8):
        words = rng.sample(WORDS, rng.randint(3, 30))
        for _ in range(8):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    shared_prefix = generate_random_text(rng, 30, WORDS[100:])
    texts += [
        f"{shared_prefix} {generate_random_text(rng, rng.randint(1, 4), WORDS)}"
        for _ in range(40)
    ]
    # Templated texts that differ only by a serial number with a low, high or dominant TF-IDF weight.
    for template in (generate_random_text(rng, 25, WORDS), "n1 n2 n3 n4 n5 n6", "w0"):
        texts += [
            template,
            *(f"{template} serial{rng.getrandbits(40)}" for _ in range(6)),
        ]
    long_text = " ".join(f"v{n}" for n in range(1500))
    texts += [long_text, f"{long_text} v1 v2 w1"]
    return {f"{number}.txt": f"all {text}" for number, text in enumerate(texts)}


@pytest.fixture(scope="module")
def dense():
    return DenseCorpus(generate_near_duplicate_texts())


@pytest.fixture(scope="module")
def index(spark):
    return create_text_index(spark, generate_near_duplicate_texts())


def find_similar_pairs_brute_force(dense: DenseCorpus, threshold: float) -> list[tuple]:
    cosines = dense.units @ dense.units.T
    pairs = itertools.combinations(range(len(dense.names)), 2)
    return [
        (dense.names[a], dense.names[b], float(cosines[a, b]))
        for a, b in pairs
        if np.around(cosines[a, b], 9) >= threshold
    ]


def assert_high_neighbour_recall(rows, dense: DenseCorpus) -> None:
    cosines = np.around(dense.units @ dense.units.T, 9)
    np.fill_diagonal(cosines, -1)
    n_true_positives = 0
    for name, neighbor, actual in rows:
        expected = cosines[dense.row[name], dense.row[neighbor]]
        assert expected >= 0.5 and actual == pytest.approx(expected)
        n_true_positives += (cosines[dense.row[name]] > expected).sum() < 5
    assert len({row[:2] for row in rows}) == len(rows)
    assert max(Counter(row[0] for row in rows).values()) == 5
    assert n_true_positives >= 0.9 * np.minimum((cosines >= 0.5).sum(axis=1), 5).sum()


def find_closed_phrases_brute_force(texts: list[str], min_support: int) -> list[tuple]:
    doc_freqs = Counter(
        phrase
        for tokens in map(str.split, texts)
        for n in range(2, len(tokens) + 1)
        for phrase in set(ngrams(tokens, n))
    )
    frequent = {
        phrase: count for phrase, count in doc_freqs.items() if count >= min_support
    }
    subsumed = {
        (subphrase, count)
        for phrase, count in frequent.items()
        for subphrase in (phrase.split(" ", 1)[1], phrase.rsplit(" ", 1)[0])
    }
    return [
        (p, p.count(" ") + 1, count) for p, count in set(frequent.items()) - subsumed
    ]


def test_finds_recurring_phrases_in_overlapping_and_periodic_passages(either_scale):
    rng = random.Random(5)
    passages = [
        generate_random_text(rng, 40).split(),
        ["la"] * 30,
        ["tick", "tock"] * 15,
    ]

    def sample_excerpt() -> str:
        return " ".join(rng.choice(passages)[rng.randint(0, 8) : rng.randint(15, 40)])

    texts = [
        f"{generate_random_text(rng, n % 3)} {sample_excerpt()} {sample_excerpt()}".strip()
        for n in range(40)
    ]
    documents_df = create_documents_df(
        either_scale, {f"{n}.txt": text for n, text in enumerate(texts)}
    )
    expected = find_closed_phrases_brute_force(texts, 4)
    assert max(n_words for _, n_words, _ in expected) > 20
    assert_same_rows(
        recurring.mine_recurring_phrases(documents_df, min_documents=4), expected
    )


def test_duplicated_long_text_yields_single_phrase(spark):
    text = generate_random_text(random.Random(6), 20_000, WORDS)
    documents_df = create_documents_df(spark, {f"{n}.txt": text for n in range(3)})
    assert_same_rows(
        recurring.mine_recurring_phrases(documents_df, min_documents=3),
        [(text, 20_000, 3)],
    )


@pytest.mark.parametrize(
    "n_long, expected", [(1, {12: 13}), (10, {12: 22, 40_000: 10})]
)
def test_long_run_of_one_token_yields_only_closed_phrases(spark, n_long, expected):
    texts = ["0 " * 12] * 12 + ["0 " * 40_000] * n_long
    documents_df = create_documents_df(
        spark, {f"{n}.txt": text for n, text in enumerate(texts)}
    )
    actual_df = recurring.mine_recurring_phrases(documents_df)
    assert_same_rows(
        actual_df,
        [(" ".join("0" * n), n, doc_freq) for n, doc_freq in expected.items()],
    )

"""Test PPM code lengths against a byte-by-byte reference, and language predictions on edge cases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from phrasewell.llm.language import identify_languages, train_language_models
from tests.llm.samples import (
    UNUSUAL_TEXTS,
    make_docs,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.samples import create_df

EXAMPLES_SCHEMA = "text string, lang string"
ALPHABETS = {"xx": "aabcd é", "yy": "abccd ж"}


def random_language_text(rng: random.Random, lang: str, length: int) -> str:
    return "".join(rng.choices(ALPHABETS[lang], k=length))


def code_length(corpus: list[bytes], text: bytes, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for example in corpus:
        for pos, byte in enumerate(example):
            for depth in range(min(order, pos) + 1):
                counts_by_context[example[pos - depth : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for depth in range(min(order, pos), -1, -1):
            counts = counts_by_context[text[pos - depth : pos]]
            candidates = {
                symbol: n for symbol, n in counts.items() if symbol not in excluded
            }
            if candidates:
                total = sum(candidates.values()) + len(candidates)
                bits += math.log2(total / candidates.get(byte, len(candidates)))
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(16)
    return [
        (random_language_text(rng, lang, rng.randint(0, 80)), lang)
        for lang in list(ALPHABETS) * 20
    ]


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, examples, order):
    unusable = [(None, "zz"), ("", "zz"), ("qqq", None)]
    models = train_language_models(
        create_df(spark, EXAMPLES_SCHEMA, examples + unusable), order=order
    )
    texts = [
        *UNUSUAL_TEXTS[1:],
        examples[0][0],
        random_language_text(random.Random(17), "yy", 300),
    ]
    corpora = [
        [text.encode() for text, label in examples if label == lang]
        for lang in ALPHABETS
    ]
    expected = [
        [code_length(corpus, text.encode(), order) for corpus in corpora]
        for text in texts
    ]
    assert list(models.trees) == list(ALPHABETS)
    np.testing.assert_allclose(models.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("max_nodes", [500, 1500])
def test_trees_too_large_to_broadcast_give_exact_scores(spark, examples, max_nodes):
    examples = [*examples, ("abq", "zy"), ("abq", "zz")]
    models = train_language_models(
        create_df(spark, EXAMPLES_SCHEMA, examples), max_nodes=max_nodes
    )
    texts = [
        "abq",
        "a",
        "dcb a",
        "dcb a",
        "日本語 xyz",
        random_language_text(random.Random(19), "yy", 300),
    ]
    predictions = identify_languages(
        make_docs(spark, list(enumerate(texts))), models
    ).collect()
    langs = sorted({lang for _, lang in examples})
    corpora = [
        [text.encode() for text, label in examples if label == lang] for lang in langs
    ]
    assert len(predictions) == len(texts)
    for row in predictions:
        bits = np.array(
            [code_length(corpus, row.text.encode(), 3) for corpus in corpora]
        )
        assert row.bits_per_byte == pytest.approx(bits.min() / len(row.text.encode()))
        assert row.score == pytest.approx(1 / np.exp2(bits.min() - bits).sum())
        assert row.lang_pred == langs[bits.argmin()]


def test_partitioned_trees_score_full_text(large_scale, examples):
    rng = random.Random(18)
    models = train_language_models(
        create_df(large_scale, EXAMPLES_SCHEMA, examples), max_nodes=100
    )
    mixed_text = random_language_text(rng, "xx", 20_000) + random_language_text(
        rng, "yy", 2_000_000
    )
    cases = {
        random_language_text(rng, "xx", 60): "xx",
        mixed_text: "yy",
        None: "und",
        "": "und",
        "1 ½?": "und",
    }
    docs = with_clashing_columns(
        make_docs(large_scale, [(None, text) for text in cases] * 2)
    )
    predictions = identify_languages(docs, models).collect()
    assert len(predictions) == 2 * len(cases) and preserves_clashing_columns(
        predictions
    )
    for row in predictions:
        assert row.lang_pred == cases[row.text]
        assert row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1


def test_predicts_first_language_on_tie_and_undetermined_without_examples(spark):
    docs = make_docs(spark, [(1, "same")])
    for rows, expected in (
        ([("same", "b"), ("same", "a")], ("a", 0.5)),
        ([], ("und", 0.0)),
    ):
        predictions = identify_languages(
            docs, train_language_models(create_df(spark, EXAMPLES_SCHEMA, rows))
        )
        assert tuple(predictions.select("lang_pred", "score").first()) == expected

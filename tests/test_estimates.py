"""Test that approximate jobs match exact results within their stated error bounds."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasewell.operators import estimates
from phrasewell.plans import corpus
from tests.brute_force import DenseCorpus, read_rows, ngrams
from tests.comparison import assert_same_rows
from tests.samples import create_documents_df, create_df, generate_random_text


@pytest.fixture(scope="module", params=["generated", "awkward"])
def inputs(request, spark, large_scale, data_root, awkward_dir):
    if request.param == "generated":
        return spark, str(data_root / "sf0.001")
    return large_scale, awkward_dir


@pytest.fixture(scope="module")
def dense(inputs):
    return DenseCorpus.read(inputs[1])


@pytest.fixture(scope="module")
def collections(inputs, dense):
    members = defaultdict(list)
    for file in read_rows(inputs[1], "corpus_files"):
        if file["file_name"] in dense.row:
            members[file["collection_name"]].append(file["file_name"])
    return members


def test_vocabulary_sizes_are_within_five_percent(inputs, dense, collections):
    groups = {("collection", name): members for name, members in collections.items()}
    groups["all", None] = dense.names
    rows = corpus.vocabulary_size_approx(*inputs).collect()
    assert Counter((row.scope, row.collection_name) for row in rows) == Counter(
        groups.keys()
    )
    for row in rows:
        members = groups[row.scope, row.collection_name]
        assert row.n_documents == len(members)
        for n, estimate in ((1, row.approx_terms), (2, row.approx_pairs)):
            exact = len(
                {ngram for name in members for ngram in ngrams(dense.tokens[name], n)}
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_error(inputs, dense, collections):
    measures = {
        "n_tokens": lambda name: len(dense.tokens[name]),
        "doc_length": lambda name: dense.lengths[dense.row[name]],
    }
    rows = corpus.length_quantiles_approx(*inputs).collect()
    assert len(rows) == len(collections) * 2 * 3
    for row in rows:
        values = np.array(
            list(map(measures[row.measure], collections[row.collection_name]))
        )
        assert row.n_documents == len(values)
        assert np.isclose(values, row.approx_value).any()
        assert 100 * np.mean(values <= row.approx_value + 1e-9) >= row.percent - 0.5
        assert 100 * np.mean(values < row.approx_value - 1e-9) <= row.percent + 0.5


def test_finds_all_frequent_phrases_with_exact_counts(either_scale):
    rng = random.Random(1)
    texts = {
        f"{n}.txt": generate_random_text(rng, rng.randint(0, 60)) for n in range(200)
    }
    counts = Counter(
        ngram for text in texts.values() for ngram in ngrams(text.split(), 3)
    )
    total = counts.total()
    expected = [(phrase, n, total) for phrase, n in counts.items() if n * 500 >= total]
    actual_df = estimates.find_frequent_phrases(
        create_documents_df(either_scale, texts), one_in=500
    )
    assert 0 < len(expected) < len(counts)
    assert_same_rows(actual_df, expected)


def test_joint_hit_counts_stay_within_bounds_beyond_sketch_capacity(either_scale):
    n_documents = 150_000
    divisors = [1, 2, 3, 7, 50, 999]
    term_cols = [
        F.when(F.col("id") % divisor == 0, f"t{divisor}") for divisor in divisors
    ]
    documents_df = either_scale.range(n_documents).select(
        F.col("id").alias("doc_id"),
        F.array_compact(F.array(*term_cols)).alias("tokens"),
    )
    docs_by_term = {
        f"t{divisor}": set(range(0, n_documents, divisor)) for divisor in divisors
    }
    terms_df = create_df(
        either_scale, "term string", [(term,) for term in [*docs_by_term, "absent"]]
    )
    rows = sorted(estimates.estimate_joint_hit_counts(documents_df, terms_df).collect())

    assert [row[:2] for row in rows] == list(
        itertools.combinations(sorted(docs_by_term), 2)
    )
    for row in rows:
        a = docs_by_term[row.word_a]
        b = docs_by_term[row.word_b]
        assert 0 <= row.approx_hits <= min(len(a), len(b))
        assert abs(row.approx_hits - len(a & b)) <= 0.1 * len(a & b) + 0.005 * len(
            a | b
        )

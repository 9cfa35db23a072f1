"""Test quality statistics and the false rejection guarantee of calibrated thresholds."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from phrasewell.llm import queries
from phrasewell.llm.quality import (
    THRESHOLD_GRID,
    RULES,
    apply_rules,
    calibrate_rules,
    select_threshold_index,
    max_allowed_failures,
)
from tests.brute_force import read_rows
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    words,
)
from tests.samples import create_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("n", [0, 10, 58, 59, 400])
def test_binomial_bound_is_exact(n):
    risk = Fraction(1, 20)
    pmf = [math.comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n + 1)]
    allowed = [k for k in range(n + 1) if sum(pmf[: k + 1]) <= Fraction(1, 20)]
    assert max_allowed_failures(n, 0.05, 0.05) == max(allowed, default=-1)


def test_risk_bound_holds_for_overlapping_score_distributions():
    rng = np.random.default_rng(13)
    bins = np.arange(len(THRESHOLD_GRID))
    good_probs, bad_probs = (np.exp(-((bins - mean) ** 2) / 50) for mean in (10, 14))
    good_probs = good_probs / good_probs.sum()
    bad_probs = bad_probs / bad_probs.sum()
    risks = []
    for _ in range(400):
        good_counts = rng.multinomial(300, good_probs)
        bad_counts = rng.multinomial(3000, bad_probs)
        risks.append(
            good_probs[
                select_threshold_index(good_counts, bad_counts, 0.1, 0.05) + 1 :
            ].sum()
        )
    assert np.mean(np.array(risks) > 0.1) <= 0.05 and np.mean(risks) > 0.03


def test_calibrates_thresholds_per_stratum(either_scale):
    rng = random.Random(14)

    def make_symbol_text(interval: int) -> str:
        return " ".join(
            word + "#" * (n % interval == 0) for n, word in enumerate(words(rng, 60))
        )

    # Symbols indicate low quality in prose, but not in code. The two small strata must be pooled.
    good = [
        (random_text(rng, 60), lang) for lang in ["prose"] * 4000 + ["tiny", None] * 80
    ]
    good += [(make_symbol_text(2), "code") for _ in range(130)]
    bad = [(make_symbol_text(2), lang) for lang in ["prose"] * 40 + ["tiny"] * 10]
    unlabelled = [(make_symbol_text(2), "new"), (random_text(rng, 60).upper(), "prose")]
    rows = [(n, *row) for n, row in enumerate(good + bad + unlabelled)]
    labels = [(n, int(n < len(good))) for n in range(len(good + bad))]
    docs = create_df(either_scale, DOCS_SCHEMA, rows + rows[:1])
    edge_case_labels = [(0, 0), (1, None), (None, 1), (10**6, 0)]
    thresholds = calibrate_rules(
        docs, create_df(either_scale, LABELS_SCHEMA, labels + edge_case_labels)
    )

    assert {row.stratum for row in thresholds.strata.rows.collect()} == {
        "prose",
        "code",
        None,
    }
    rejected = sorted(apply_rules(docs, thresholds).filter("NOT kept").collect())
    assert [row.doc_id for row in rejected] == list(range(len(good), len(rows)))
    assert "symbols" in rejected[-2].failed_rules and rejected[-1].failed_rules == [
        "capitals"
    ]


def compute_rule_statistics(text: str) -> list[float] | None:
    """Return the statistic for each rule in `RULES`, or None if the text fails the base rules."""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    if len(tokens) < 50 or 2 * len(repeated) > len(tokens):
        return None
    char_counts = Counter("".join(tokens))
    n_letters = sum(n for char, n in char_counts.items() if char.isalpha())
    n_uppercase = sum(
        n for char, n in char_counts.items() if char.isalpha() and char.isupper()
    )
    return [
        sum(char_counts[symbol] for symbol in "#*$%&|<>") / len(tokens),
        1 - len(set(lines)) / len(lines),
        len(repeated) / len(tokens),
        char_counts.total() / len(tokens),
        len(tokens) / char_counts.total(),
        n_uppercase / max(n_letters, 1),
        1 - n_letters / char_counts.total(),
    ]


def find_cutoff_brute_force(holdout: list[tuple[float, int]], alpha: Fraction) -> float:
    """Return the cutoff certified at 5% risk with the fewest errors, taking the median on ties."""
    n, errors = sum(label for _, label in holdout), {}
    for cutoff in THRESHOLD_GRID:
        false_rejects = sum(label for score, label in holdout if score > cutoff)
        p_value = Fraction(
            sum(math.comb(n, k) * 19 ** (n - k) for k in range(false_rejects + 1)),
            20**n,
        )
        if p_value <= alpha or cutoff == math.inf:
            errors[cutoff] = sum((score <= cutoff) != label for score, label in holdout)
    best = [cutoff for cutoff in errors if errors[cutoff] == min(errors.values())]
    return best[len(best) // 2]


def test_verdicts_match_bonferroni_corrected_binomial_tests(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = {row["doc_id"]: row for row in read_rows(data_dir, "documents")}
    stats_by_id = {
        n: stats
        for n, row in docs.items()
        if (stats := compute_rule_statistics(row["text"]))
    }
    all_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    labels = {n: label for n, label in all_labels.items() if n in stats_by_id}
    train_ids = {
        n for n in labels if xxh64_intdigest(n.to_bytes(8, "little"), 42) % 4 == 0
    }
    train_stats = np.array([stats_by_id[n] for n in train_ids if labels[n]])
    stds = np.maximum(
        train_stats.std(axis=0), [min_std for _, min_std in RULES.values()]
    ).round(6)
    means = train_stats.mean(axis=0).round(6)
    max_z_scores = {n: max((stats - means) / stds) for n, stats in stats_by_id.items()}

    holdout = [
        (docs[n]["lang"], max_z_scores[n], labels[n]) for n in labels.keys() - train_ids
    ]
    n_good = Counter(lang for lang, _, label in holdout if label)
    unpooled_langs = {
        lang for lang, n in n_good.items() if 0.95**n <= 0.05 / (len(n_good) + 1)
    }
    alpha = Fraction(1, 20) / (len(unpooled_langs) + 1)
    pooled_cutoff = find_cutoff_brute_force(
        [row[1:] for row in holdout if row[0] not in unpooled_langs], alpha
    )
    cutoffs = {
        lang: find_cutoff_brute_force(
            [row[1:] for row in holdout if row[0] == lang], alpha
        )
        for lang in unpooled_langs
    }
    accepted_ids = {
        n
        for n in stats_by_id
        if max_z_scores[n] <= cutoffs.get(docs[n]["lang"], pooled_cutoff)
    }
    assert unpooled_langs and accepted_ids < stats_by_id.keys()
    verdicts = queries.quality_verdicts(spark, data_dir).select("doc_id", "kept")
    assert_same_rows(verdicts, [(n, n in accepted_ids) for n in docs])


def test_applies_only_base_rules_without_labels(spark):
    rng = random.Random(15)
    base_words = words(rng, 50)
    repeated = words(rng, 13)
    cases = {
        None: False,
        "": False,
        " ".join(base_words[:49]): False,
        " ".join(base_words): True,
        "### ".join(base_words): True,
        " ".join(repeated + base_words[:26] + repeated): True,
        " ".join(repeated + base_words[:25] + repeated): False,
        random_text(rng, 200_000): True,
    }
    docs = with_clashing_columns(
        create_df(spark, DOCS_SCHEMA, [(None, text, None) for text in cases] * 2)
    )
    actual = apply_rules(
        docs, calibrate_rules(docs, create_df(spark, LABELS_SCHEMA, []))
    ).collect()
    assert len(actual) == 2 * len(cases) and preserves_clashing_columns(actual)
    assert all(row.kept == cases[row.text] != row.base_failed for row in actual)

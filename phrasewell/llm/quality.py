"""Quality filters with thresholds calibrated to bound the false rejection rate.

Each rule thresholds one text statistic. A quarter of the labelled good documents are used to
estimate each rule's mean and standard deviation, which define a grid of increasingly permissive
thresholds. Labelled documents outside that split form the holdout set. Within each stratum, a
threshold is *certified* if an exact binomial test shows that its false rejection rate is within
the limit. The thresholds are nested, so fixed-sequence testing applies, with a Bonferroni
correction across strata. The guarantees therefore hold simultaneously, and any certified threshold
may be used (Angelopoulos et al., "Learn then Test", 2021). The one with the fewest holdout errors
is selected.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewell import session
from phrasewell.llm.batches import make_text_udf
from phrasewell.llm.corpus import (
    quoted_col,
    text_or_empty,
    unpack_row_struct,
    row_struct,
)
from phrasewell.scale.snapshots import Snapshot, checkpoint, join_selective, snapshot

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_ALL_COUNT_COLUMNS = [*COUNT_COLUMNS, "n_lines", "n_capitals", "n_letters"]

# Rule name -> (SQL expression for its statistic, minimum standard deviation). Higher is worse.
RULES = {
    "symbols": ("counts.n_symbols / greatest(counts.n_words, 1)", 0.01),
    "duplicate_lines": ("counts.n_dup_lines / greatest(counts.n_lines, 1)", 0.04),
    "repeated_words": ("counts.n_repeat_words / greatest(counts.n_words, 1)", 0.03),
    "long_words": ("counts.word_chars / greatest(counts.n_words, 1)", 0.2),
    "short_words": ("counts.n_words / greatest(counts.word_chars, 1)", 0.01),
    "capitals": ("counts.n_capitals / greatest(counts.n_letters, 1)", 0.02),
    "non_letters": ("1 - counts.n_letters / greatest(counts.word_chars, 1)", 0.02),
}

# Candidate thresholds, in standard deviations above the mean. The last one rejects nothing.
THRESHOLD_GRID = [*(2 ** (step / 4) for step in range(33)), math.inf]

_MIN_WORDS = 50
_MAX_REPEATED_PERCENT = 50
_OTHER, _SPACE, _SYMBOL, _CAPITAL, _LETTER = range(5)
_CALIBRATION_SCHEMA = (
    "stratum string, spreads double, n_good long, n_good_rejected long"
)


@dataclass(frozen=True)
class Thresholds:
    """Calibrated cutoffs: each rule's mean plus a stratum's ``spreads`` standard deviations.

    ``strata`` holds the strata with enough labels for an individual guarantee, along with their
    holdout ``n_good`` and ``n_good_rejected``. The rest share ``pooled_spreads`` and one guarantee.
    """

    scales: dict[str, tuple[float, float]]
    strata: Snapshot
    pooled_spreads: float


def calibrate_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> Thresholds:
    """Calibrate thresholds on all labelled documents; ``labels`` maps ids to 1 (good) or 0 (bad).

    With probability ``confidence``, no stratum's false rejection rate exceeds
    ``max_false_rejection`` among good documents that pass the base rules. If there are too few
    labels to certify this, even after pooling, the thresholds reject nothing. Null ids and labels
    are ignored, conflicting labels resolve to good, duplicate rows count once, and a null stratum
    is pooled.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    labelled = _measure_labelled(docs, labels, id_col, text_col, stratum_col, label_col)
    is_train = F.pmod(F.xxhash64("doc"), F.lit(4)) == 0
    scales = _estimate_rule_scales(labelled.filter(is_train & F.col("good")))
    max_z_score = F.greatest(*_standardise_rule_scores(scales).values())
    holdout = labelled.filter(~is_train).select(
        "stratum", "good", max_z_score.alias("worst")
    )
    first_passing_index = F.size(
        F.filter(F.lit(THRESHOLD_GRID), lambda threshold: F.col("worst") > threshold)
    )
    label_counts = holdout.groupBy("stratum", first_passing_index.alias("rung")).agg(
        F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad")
    )
    label_counts = checkpoint(label_counts)

    stratum_sizes = (
        label_counts.filter(F.isnotnull("stratum"))
        .groupBy("stratum")
        .agg(F.sum("n_good").alias("n"))
    )
    alpha = (1 - confidence) / (stratum_sizes.count() + 1)
    min_samples = math.log(alpha) / math.log1p(-max_false_rejection)
    large_strata = snapshot(stratum_sizes.filter(F.col("n") >= min_samples))
    alpha = (1 - confidence) / (large_strata.n_rows + 1)
    stratum_or_null = F.when(F.isnotnull("n"), F.col("stratum")).alias("stratum")
    pooled_counts = (
        label_counts.join(large_strata.lookup, "stratum", "left")
        .groupBy(stratum_or_null, "rung")
        .agg(*(F.sum(name).alias(name) for name in ("n_good", "n_bad")))
    )

    def calibrate_stratum(rows: pa.Table) -> pa.Table:
        good_counts, bad_counts = (
            np.bincount(rows["rung"], rows[n], len(THRESHOLD_GRID))
            for n in ("n_good", "n_bad")
        )
        index = select_threshold_index(
            good_counts.astype(int), bad_counts.astype(int), max_false_rejection, alpha
        )
        columns = [
            [THRESHOLD_GRID[index]],
            [int(good_counts.sum())],
            [int(good_counts[index + 1 :].sum())],
        ]
        names = ["stratum", "spreads", "n_good", "n_good_rejected"]
        return pa.table([rows["stratum"][:1], *columns], names)

    pooled_threshold = F.when(F.isnull("stratum"), F.col("spreads"))
    calibrated = snapshot(
        pooled_counts.groupBy("stratum").applyInArrow(
            calibrate_stratum, _CALIBRATION_SCHEMA
        ),
        pool=F.max(pooled_threshold),
    )
    return Thresholds(scales, calibrated, float(calibrated.totals["pool"] or math.inf))


def apply_rules(
    docs: DataFrame,
    thresholds: Thresholds,
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Add `COUNT_COLUMNS`, ``base_failed``, ``failed_rules`` (rule names) and ``kept`` to each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by a repeated word trigram. The base rules reject
    texts with fewer than 50 words or more than half their words repeated, so null and empty texts
    fail. A value equal to a threshold passes. Rows are evaluated independently, with no length
    limit. No rows are dropped, and empty input produces empty output.
    """
    session.prepare(docs.sparkSession)
    stratum = quoted_col(stratum_col).cast("string").alias("stratum")
    with_counts = docs.select(
        row_struct().alias("row"), stratum, _counts(text_or_empty(text_col))
    )
    with_thresholds = with_counts.join(thresholds.strata.lookup, "stratum", "left")
    threshold = F.coalesce("spreads", F.lit(thresholds.pooled_spreads))
    z_scores = _standardise_rule_scores(thresholds.scales)
    failed_rules = [
        F.when(z_score > threshold, F.lit(rule)) for rule, z_score in z_scores.items()
    ]
    return unpack_row_struct(
        with_thresholds,
        **{name: F.col("counts")[name] for name in COUNT_COLUMNS},
        base_failed=_fails_base_rules(),
        kept=~_fails_base_rules() & (F.greatest(*z_scores.values()) <= threshold),
        failed_rules=F.array_compact(F.array(*failed_rules)),
    )


def select_threshold_index(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, alpha: float
) -> int:
    """Return the grid index of the certified threshold with the fewest errors.

    The count arrays give the number of documents that first pass at each threshold. Ties are
    broken by taking the middle candidate, which leaves a margin on both sides.
    """
    false_rejections = good_counts.sum() - np.cumsum(good_counts)
    is_certified = false_rejections <= max_allowed_failures(
        int(good_counts.sum()), risk, alpha
    )
    is_certified[-1] = True
    errors = np.where(is_certified, false_rejections + np.cumsum(bad_counts), np.inf)
    best_indices = np.flatnonzero(errors == errors.min())
    return int(best_indices[len(best_indices) // 2])


def max_allowed_failures(n_trials: int, risk: float, alpha: float) -> int:
    """Return the largest k with P(Binomial(n_trials, risk) <= k) <= alpha, or -1 if none exists."""
    log_pmf = n_trials * math.log1p(-risk)
    log_cdf = -math.inf
    for k in range(n_trials):
        log_cdf = np.logaddexp(log_cdf, log_pmf)
        if log_cdf > math.log(alpha):
            return k - 1
        log_pmf += math.log((n_trials - k) / (k + 1) * risk / (1 - risk))
    return n_trials - 1


def _measure_labelled(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    stratum_col: str,
    label_col: str,
) -> DataFrame:
    """Return deduplicated labelled documents that pass the base rules, with their ``counts``."""
    doc_id = quoted_col(id_col).cast("long").alias("doc")
    valid_labels = labels.select(
        doc_id, (quoted_col(label_col).cast("int") > 0).alias("good")
    ).dropna()
    doc_labels = snapshot(
        valid_labels.groupBy("doc").agg(F.bool_or("good").alias("good"))
    )
    stratum = quoted_col(stratum_col).cast("string").alias("stratum")
    all_texts = docs.select(doc_id, stratum, quoted_col(text_col).alias("text"))
    labelled_texts = join_selective(all_texts, doc_labels, "doc")
    with_counts = labelled_texts.select(
        "doc", "stratum", "good", _counts(text_or_empty("text"))
    )
    return checkpoint(with_counts.filter(~_fails_base_rules()).distinct())


def _estimate_rule_scales(good_docs: DataFrame) -> dict[str, tuple[float, float]]:
    moment_exprs = (
        f"array(avg({expr}), stddev_pop({expr}))" for expr, _ in RULES.values()
    )
    moments = good_docs.selectExpr(*moment_exprs).first()
    return {
        rule: (round(mean or 0.0, 6), round(max(stddev or 0.0, min_stddev), 6))
        for (rule, (_, min_stddev)), (mean, stddev) in zip(RULES.items(), moments)
    }


def _standardise_rule_scores(
    scales: dict[str, tuple[float, float]],
) -> dict[str, Column]:
    """Return the z-score of each rule's statistic."""
    return {
        rule: (F.expr(RULES[rule][0]) - mean) / stddev
        for rule, (mean, stddev) in scales.items()
    }


def _fails_base_rules() -> Column:
    n_words = F.col("counts.n_words")
    n_repeated = F.col("counts.n_repeat_words")
    return (n_words < _MIN_WORDS) | (100 * n_repeated > _MAX_REPEATED_PERCENT * n_words)


def _counts(text: Column) -> Column:
    return_type = ", ".join(f"{name} long" for name in _ALL_COUNT_COLUMNS)
    # Mark the UDF nondeterministic so the optimiser does not copy it into filters and run it twice.
    return (
        make_text_udf(_measure_batch, return_type)
        .asNondeterministic()(text)
        .alias("counts")
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    counts = np.array([_measure_text(text) for text in texts.to_pylist()], np.int64)
    return pa.StructArray.from_arrays(list(counts.T), _ALL_COUNT_COLUMNS)


def _measure_text(text: str) -> Iterable[int]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    class_counts = np.bincount(
        _kinds()[np.frombuffer(text.encode("utf-32-le"), "<u4")], minlength=5
    )
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    n_repeated = 0
    if len(trigram_counts) < len(words) - 2:
        frequencies = np.fromiter(
            map(trigram_counts.get, zip(words, words[1:], words[2:])), np.int64
        )
        n_repeated = np.count_nonzero(np.convolve(frequencies > 1, np.ones(3, bool)))
    return (
        len(words),
        len(text) - class_counts[_SPACE],
        class_counts[_SYMBOL],
        len(lines) - len(set(lines)),
        n_repeated,
        len(lines),
        class_counts[_CAPITAL],
        class_counts[_CAPITAL] + class_counts[_LETTER],
    )


@cache
def _kinds() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    is_letter = np.char.isalpha(characters)
    char_classes[is_letter] = _LETTER
    char_classes[is_letter & np.char.isupper(characters)] = _CAPITAL
    char_classes[list(b"#*$%&|<>")] = _SYMBOL
    char_classes[list(b" \t\n\v\f\r")] = _SPACE
    return char_classes

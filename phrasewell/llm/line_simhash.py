"""Compute several independent 64-bit SimHashes per line using only DataFrame functions.

Two kinds of SimHash cover two kinds of edit. In a *word hash* each distinct word is a feature
weighted by its length, which tolerates words being inserted, deleted or replaced anywhere. In a
*letter hash* each byte is a feature, which tolerates typos in every word. Lines in one language
have similar letter frequencies, so byte features are weighted by periodic functions of position:
the shared frequencies cancel out, and what remains encodes where each letter is concentrated.

A bit's *margin* is the weighted sum of its features' votes. A bit is *firm* if its absolute margin
exceeds the average for its SimHash. Edits rarely flip firm bits (Sood and Loguinov,
"Probabilistic Near-Duplicate Detection Using Simhash", 2011).
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.scale.columns import with_computed
from phrasewell.scale.snapshots import with_merge_hint

LETTER_HASHES = range(6)
WORD_HASHES = range(6, 10)

_LINE_COLUMNS = ["form", "length"]
_FORMS_PER_TASK = 20_000
_ANSI_ENABLED_KEY = "spark.sql.ansi.enabled"
# Threads share the session config, so without a lock one could restore another's temporary value.
_ANSI_MODE_LOCK = Lock()

# Each sum packs the margins of four bits into signed 16-bit lanes. A margin may overflow on a very
# long line, which is harmless because it overflows the same way in all similar lines.
_SUMS_PER_HASH = 16
_LANE_LOW_BITS = 0x0001_0001_0001_0001

# Updating an aggregate costs far more than computing a vote, so each row batches several words.
_WORDS_PER_ROW = 4

# The bytes of a piece are accumulated together in 4-bit counters and share the same weights.
_PIECE_BYTES = 12
_MIN_PIECES = 24
_COUNTER_MASK = 0x1111 * _LANE_LOW_BITS
_N_WAVES = 12
# Shorter lines are centred in a span this long, or one inserted letter would distort the weights.
_MIN_SPAN = 64


def compute_simhashes(forms: DataFrame, n_forms: int) -> DataFrame:
    """Return each ``form`` with its ``length``, and ``bits_n`` and ``firm_n`` for every SimHash n.

    ``forms`` must contain the ``normalised`` line, which must not be empty. Every byte and every
    distinct word of the line is used as a feature.
    """
    spark = forms.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_forms // _FORMS_PER_TASK
    )
    lines = forms.select(*_LINE_COLUMNS, "normalised").repartition(
        n_partitions, *_LINE_COLUMNS
    )
    with _ansi_mode_disabled(spark):
        return _compute_letter_hashes(lines).join(
            with_merge_hint(_compute_word_hashes(lines)), _LINE_COLUMNS
        )


@contextmanager
def _ansi_mode_disabled(spark: SparkSession) -> Iterator[None]:
    """Disable ANSI mode so arithmetic planned in the block wraps on overflow, even if run later."""
    with _ANSI_MODE_LOCK:
        previous_value = spark.conf.get(_ANSI_ENABLED_KEY)
        spark.conf.set(_ANSI_ENABLED_KEY, "false")
        try:
            yield
        finally:
            spark.conf.set(_ANSI_ENABLED_KEY, previous_value)


def _compute_word_hashes(lines: DataFrame) -> DataFrame:
    slots = range(_WORDS_PER_ROW)
    seeds = (f"xxhash64(get(words, first + {n})) AS seed{n}" for n in slots)
    weights = (
        f"bigint(nvl(octet_length(get(words, first + {n})), 0)) AS w{n}" for n in slots
    )
    hashes = (
        f"xxhash64(seed{n} + {k}) AS h{k}_{n}" for k in WORD_HASHES for n in slots
    )
    total_weight = (
        f"({' + '.join(f'w{n}' for n in slots)}) * {_LANE_LOW_BITS} AS against"
    )
    features = (
        lines.withColumn("words", F.array_distinct(F.split("normalised", " ")))
        .selectExpr(
            "*", f"explode(sequence(0, size(words) - 1, {_WORDS_PER_ROW})) AS first"
        )
        .selectExpr(*_LINE_COLUMNS, *seeds, *weights)
        .selectExpr("*", total_weight, *hashes)
    )
    set_bit_weights = (
        " + ".join(f"(h{k}_{n} >> {shift} & {_LANE_LOW_BITS}) * w{n}" for n in slots)
        for k in WORD_HASHES
        for shift in range(_SUMS_PER_HASH)
    )
    return _count(
        features,
        [f"(({weight}) << 1) - against" for weight in set_bit_weights],
        WORD_HASHES,
    )


def _compute_letter_hashes(lines: DataFrame) -> DataFrame:
    slots = range(1, _PIECE_BYTES + 1)
    n_sums = _SUMS_PER_HASH * len(LETTER_HASHES)
    hashes = (
        f"if(size >= {n}, xxhash64(substr(data, start + {n}, 1)), 0) AS h{n}"
        for n in slots
    )
    bit_counts = (
        " + ".join(f"(h{n} >> {shift} & {_COUNTER_MASK})" for n in slots)
        + f" AS tally{shift}"
        for shift in range(n_sums // _N_WAVES // 4)
    )
    margins = (
        f"((tally{n // 4} >> {n % 4 * 4} & {15 * _LANE_LOW_BITS}) << 1) - against AS margin{n}"
        for n in range(n_sums // _N_WAVES)
    )
    # Positional weights: triangle waves from 7 to -7; the nth crosses zero n times along the line.
    waves = (
        f"abs((place * {n + 1} >> 12 & 30) - 15) - 8 AS wave{n}"
        for n in range(_N_WAVES)
    )
    features = (
        _split_into_pieces(lines)
        .selectExpr(
            *_LINE_COLUMNS, "place", f"size * {_LANE_LOW_BITS} AS against", *hashes
        )
        .selectExpr("*", *bit_counts)
        .selectExpr(*_LINE_COLUMNS, *margins, *waves)
    )
    vote_exprs = [f"margin{n // _N_WAVES} * wave{n % _N_WAVES}" for n in range(n_sums)]
    return _count(features, vote_exprs, LETTER_HASHES)


def _split_into_pieces(lines: DataFrame) -> DataFrame:
    """Split each line's ``data`` evenly; ``place`` is a piece's position, from 0 to 2 ** 16."""
    n_pieces = (
        f"least(n_bytes, greatest(ceil(n_bytes / {_PIECE_BYTES}), {_MIN_PIECES}))"
    )
    span = f"greatest(n_bytes, {_MIN_SPAN})"
    return (
        lines.selectExpr(*_LINE_COLUMNS, "binary(normalised) AS data")
        .selectExpr("*", "bigint(length(data)) AS n_bytes")
        .selectExpr("*", f"{n_pieces} AS n_pieces")
        .selectExpr(
            "*", "posexplode(array_repeat(true, int(n_pieces))) AS (piece, present)"
        )
        .selectExpr("*", "int(nvl(piece * n_bytes DIV n_pieces, 0)) AS start")
        .selectExpr("*", "nvl((piece + 1) * n_bytes DIV n_pieces, 0) - start AS size")
        .selectExpr(
            "*",
            f"nvl((2 * start + size - n_bytes + {span} << 15) DIV {span}, 0) AS place",
        )
    )


def _count(features: DataFrame, vote_exprs: list[str], hash_ids: range) -> DataFrame:
    """Sum each line's votes, derive its SimHashes from the sums, and pivot them into columns."""
    sum_columns = [f"sum{n}" for n in range(_SUMS_PER_HASH)]
    totals = map(F.sum, map(F.expr, vote_exprs))
    sum_structs = [
        F.struct(
            F.lit(hash_id).alias("number"),
            *(next(totals).alias(name) for name in sum_columns),
        )
        for hash_id in hash_ids
    ]
    aggregated = (
        features.groupBy(*_LINE_COLUMNS)
        .agg(F.array(*sum_structs).alias("ballots"))
        .select(*_LINE_COLUMNS, F.inline("ballots"))
        .fillna(0, sum_columns)
    )
    abs_margins = (
        " + ".join(f"abs({name} << {n} >> 48)" for n in range(0, 64, 16))
        for name in sum_columns
    )
    derived_columns = {
        "usual": F.expr(f"(({') + ('.join(abs_margins)}) >> 6) * {_LANE_LOW_BITS}"),
        "bits": _sign_bits(sum_columns),
        "firm": _sign_bits(
            [f"((usual + {name}) | (usual - {name}))" for name in sum_columns]
        ),
    }
    # Add the columns one at a time, or the generated method is too long for the JVM to compile.
    for name, column in derived_columns.items():
        aggregated = with_computed(aggregated, **{name: column})
    pivoted_columns = (
        F.max(F.when(F.col("number") == hash_id, F.col(name))).alias(
            f"{name}_{hash_id}"
        )
        for name in ("bits", "firm")
        for hash_id in hash_ids
    )
    return aggregated.groupBy(*_LINE_COLUMNS).agg(*pivoted_columns)


def _sign_bits(sums: list[str]) -> Column:
    """Pack the sign bit of each margin in ``sums`` into one long; a set bit means negative."""
    return F.expr(
        " | ".join(f"({s} >> 15 & {_LANE_LOW_BITS}) << {n}" for n, s in enumerate(sums))
    )

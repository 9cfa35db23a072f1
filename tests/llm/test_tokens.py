"""Tests for token counts and token files (checked against reference tokenizers) and sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from phrasewell.llm import tokenizer
from phrasewell.llm.packing import (
    Slot,
    best_fit_decreasing,
    pack_sequences,
    compute_sequence_costs,
)
from phrasewell.llm.token_counts import count_tokens, find_frequent_pretokens
from phrasewell.llm.token_files import (
    open_sequences,
    read_token_documents,
    write_token_files,
)
from phrasewell.llm.word_table import WordTable
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.samples import (
    UNUSUAL_TEXTS,
    make_docs,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    words,
)
from tests.samples import create_df, write_text_files

WORD_BPE_FILE = "word_bpe_49k.json"


def encode_with_reference_tokenizer(name: str, texts) -> list[list[int]]:
    path, texts = tokenizer.resolve_tokenizer_path(name), [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(texts, False, False)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    fuzz_texts = ["".join(rng.choices("aZ9 '\n.sé́ <|>", k=60)) for _ in range(50)]
    texts = [*UNUSUAL_TEXTS, *fuzz_texts, random_text(rng, 20_000), "the " * 3000]
    return [(-3, "twice"), (-3, "twice"), *enumerate(texts), (None, "without an id")]


@pytest.mark.parametrize(
    "name", [WORD_BPE_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, rows, name):
    docs = with_clashing_columns(make_docs(spark, rows))
    counts_df = count_tokens(
        docs, tokenizer.resolve_tokenizer_path(name), table_size=200
    )
    actual = counts_df.collect()
    expected = encode_with_reference_tokenizer(name, [row.text for row in actual])
    assert [row.n_tokens for row in actual] == list(map(len, expected))
    assert len(actual) == len(rows) and preserves_clashing_columns(actual)
    assert "Exchange" not in physical_plan(counts_df)


def test_word_table_finds_only_inserted_short_words():
    keys = list(
        {*words(random.Random(6), 3000), "", "a", "a\0", "é" * 7, "x" * 15, "x" * 16}
    )
    table = WordTable(len(keys))
    table.add(pa.array(keys), np.arange(len(keys)))
    expected = [i if len(word.encode()) <= 15 else -1 for i, word in enumerate(keys)]
    assert table.get(pa.array(keys)).tolist() == expected
    assert set(table.get(pa.array(["a\0\0", "x" * 14, "x" * 271, "zzz"]))) == {-1}


def test_word_table_accepts_batched_inserts_up_to_capacity():
    keys = pa.array([f"w{i}" for i in range(1500)])
    table = WordTable(1024)
    for start in range(0, 1500, 300):
        table.add(keys[start : start + 300], np.arange(start, start + 300))
    assert table.get(keys).tolist() == [*range(1024), *[-1] * 476]
    assert (
        table.get(pa.array([""])).tolist()
        == WordTable(0).get(keys[:1]).tolist()
        == [-1]
    )


def test_frequent_pretokens_are_merged_across_partitions(spark):
    docs = spark.range(100, numPartitions=10).selectExpr(
        "concat('a a b a b c w', id) AS text"
    )
    assert find_frequent_pretokens(docs, "text", 3).to_pylist() == ["a", "b", "c"]


def test_encoding_is_correct_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHED_WORDS", 10)
    encoder = tokenizer.Encoder(tokenizer.resolve_tokenizer_path(WORD_BPE_FILE))
    rng = random.Random(7)
    vocabulary = words(rng, 40)
    texts = [" ".join(rng.choices(vocabulary, k=12)) for _ in range(20)]
    actual = [encoder.encode_texts(pa.array([text]))[0].tolist() for text in texts]
    assert encoder.by_words and actual == encode_with_reference_tokenizer(
        WORD_BPE_FILE, texts
    )


@pytest.mark.parametrize("length, end_id", [(7, 1), (2048, 70_000)])
def test_token_file_round_trip_matches_reference_tokenizer(
    session_with, rows, tmp_path, length, end_id
):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = str(tmp_path / "a b")
    tokenizer_path = tokenizer.resolve_tokenizer_path(WORD_BPE_FILE)
    # Write a deliberately corrupt file to simulate partial output from a lost task.
    write_text_files(tmp_path / "a b", {"tokens-000000-lost.arrows": "cut short"})
    docs = with_clashing_columns(make_docs(spark, rows[::-1]))
    manifest = write_token_files(
        docs, folder, tokenizer_path, end_id, sequence_length=length
    ).collect()

    expected, token_stream = [], []
    for (doc_id, _), ids in zip(
        rows, encode_with_reference_tokenizer(WORD_BPE_FILE, [text for _, text in rows])
    ):
        ids.append(end_id)
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert_same_rows(read_token_documents(spark, folder), expected)
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, tokenizer_path, end_id)

    assert len(manifest) > 1
    for entry in manifest:
        allocated_bytes = pa.total_allocated_bytes()
        sequences = open_sequences(f"{folder}/{entry.file}")
        last_sequence = sequences["input_ids"][-1].values.to_numpy(zero_copy_only=True)
        assert pa.total_allocated_bytes() <= allocated_bytes
        assert len(sequences) == entry.n_sequences and len(last_sequence) == length
        file_tokens = token_stream[
            entry.first_token : entry.first_token + entry.n_tokens
        ]
        unpadded_tokens = last_sequence[sequences["attention_mask"][-1].as_py()]
        assert unpadded_tokens.tolist() == file_tokens[(len(sequences) - 1) * length :]


def test_best_fit_picks_smallest_gap_and_downsizes_sequences():
    assert best_fit_decreasing([7, 6, 3], {10: 1}) == [
        Slot(0, 10, 0),
        Slot(1, 10, 0),
        Slot(0, 10, 7),
    ]
    slots = best_fit_decreasing([5, 5, 5, 4, 3], {5: 6, 10: 10})
    assert slots[:2] == [Slot(0, 10, 0), Slot(0, 10, 5)] and slots[-1] == Slot(2, 5, 0)
    assert {slot.capacity for slot in best_fit_decreasing([5, 5], {5: 4, 10: 10})} == {
        5
    }


def pack_best_fit_brute_force(sizes: list[int], costs: dict[int, float]) -> list[tuple]:
    """Run best-fit packing, rescanning all sequences and remaining chunks for each chunk."""
    capacities, used_tokens, placements = [], [], []
    for i, size in enumerate(sizes):
        gaps = [capacity - used for capacity, used in zip(capacities, used_tokens)]
        _, best_sequence = min(
            ((g, n) for n, g in enumerate(gaps) if g >= size), default=(0, len(gaps))
        )
        if best_sequence == len(gaps):
            cost_per_token = {}
            for capacity in (
                capacity for capacity in sorted(costs) if capacity >= size
            ):
                remainder = capacity % size
                filler_tokens = sum(
                    other for other in sizes[i:] if other <= remainder
                ) - sum(gaps)
                tokens = min(
                    capacity - remainder + max(0, min(remainder, filler_tokens)),
                    sum(sizes[i:]),
                )
                cost_per_token[capacity] = costs[capacity] / tokens
            capacities.append(min(cost_per_token, key=cost_per_token.get))
            used_tokens.append(0)
        placements.append((best_sequence, used_tokens[best_sequence]))
        used_tokens[best_sequence] += size
    final_capacities = [
        min((c for c in sorted(costs) if c >= used), key=costs.get)
        for used in used_tokens
    ]
    return [
        (sequence, final_capacities[sequence], position)
        for sequence, position in placements
    ]


def test_best_fit_matches_brute_force():
    rng = random.Random(36)
    for _ in range(100):
        costs = compute_sequence_costs(
            rng.sample(range(8, 80), 3), rng.randint(0, 9), rng.randint(20, 400)
        )
        sizes = sorted(
            rng.choices(range(1, max(costs) + 1), k=rng.randint(1, 60)), reverse=True
        )
        assert best_fit_decreasing(sizes, costs) == pack_best_fit_brute_force(
            sizes, costs
        )


def test_mixed_sequence_lengths_cost_less_than_max_length_only():
    sizes = np.random.default_rng(8).lognormal(6.5, 1, 5000).clip(1, 4096).astype(int)
    costs = compute_sequence_costs([512, 1024, 2048, 4096])

    def compute_total_cost(capacity_costs) -> float:
        sequences = {
            slot[:2]
            for slot in best_fit_decreasing(
                sorted(sizes.tolist(), reverse=True), capacity_costs
            )
        }
        return sum(costs[capacity] for _, capacity in sequences)

    lower_bound = sum(
        size * min(costs[c] / c for c in costs if c >= size) for size in sizes
    )
    assert compute_total_cost(costs) < compute_total_cost({4096: costs[4096]})
    assert compute_total_cost(costs) < 1.05 * lower_bound


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(9)
    lengths = [(n, rng.randint(1, 90)) for n in range(300)] + [
        (n, 30) for n in range(300, 450)
    ]
    lengths += [(500, None), (501, 0), (502, -4), (503, 64), (504, 5000)]
    lengths += [(None, 9), (505, 7), (505, 7)]
    docs = with_clashing_columns(
        create_df(spark, "doc_id bigint, n_tokens bigint", lengths)
    )
    costs = compute_sequence_costs([16, 32, 64], overhead=1, attention_parity=200)
    actual = sorted(pack_sequences(docs, costs, shard_pieces=100).collect())
    assert_same_rows(
        pack_sequences(docs.repartition(5), costs, shard_pieces=100), actual
    )

    expected = [
        (doc_id, offset, min(n - offset, 64))
        for doc_id, n in lengths
        for offset in range(0, n or 0, 64)
    ]
    assert Counter(
        (row.doc_id, row.doc_offset, row.n_tokens) for row in actual
    ) == Counter(expected)
    used_tokens = defaultdict(int)
    for row in actual:
        assert row.position == used_tokens[row.sequence_id, row.capacity]
        used_tokens[row.sequence_id, row.capacity] += row.n_tokens
    assert all(
        capacity == min(c for c in costs if c >= n)
        for (_, capacity), n in used_tokens.items()
    )

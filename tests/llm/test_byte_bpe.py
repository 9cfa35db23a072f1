"""Test byte-level BPE against tiktoken and a linear-scan reference implementation."""

import base64
import hashlib
import random
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken

from phrasewell.llm import queries
from phrasewell.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts
from phrasewell.llm.merge_tree import ID_TYPE, BPEMerger
from phrasewell.llm.tokenizer import resolve_tokenizer_path
from tests.brute_force import read_rows
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.samples import (
    UNUSUAL_TEXTS,
    make_docs,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)


def reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def brute_force_bpe(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], n)
        for n, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


def test_merges_leftmost_lowest_rank_pair_first():
    # The vocabulary is synthetic, so a token may have a lower rank than its own parts.
    rng = random.Random(33)
    multibyte = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)}
    tokens = rng.sample(
        [*sorted(multibyte), *(bytes([n]) for n in range(256))], len(multibyte) + 256
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pieces = [bytes(rng.choices(b"aaabc", k=rng.randint(0, 40))) for _ in range(2000)]
    merger = BPEMerger(ranks)
    expected = [
        np.array(brute_force_bpe(piece, ranks), ID_TYPE).tobytes() for piece in pieces
    ]
    assert merger.encode(pieces) == expected
    assert [merger.encode([piece])[0] for piece in pieces] == expected


def test_splits_recent_unicode_letters_and_numbers_like_tiktoken(spark):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The suffix 's is one piece after a letter or number, but two after any other character.
    contractions = [
        f"{char}'s" for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    rows = [(n, " ".join(contractions[n::20])) for n in range(20)]
    encoded = encode_texts(
        make_docs(spark, rows), resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    ).collect()
    reference_encode = reference_encoding(queries.BYTE_RANKS_FILE).encode_ordinary
    assert [row.token_ids == reference_encode(row.text) for row in encoded] == [
        True
    ] * len(rows)


@pytest.mark.parametrize(
    "name", [queries.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(34)
    chars = "a's 'LL'd\t\n\r\x0b\x1c\x85\xa0\N{LINE SEPARATOR}\N{ZERO WIDTH SPACE}1²٣é_.語🙂"
    texts = [
        *UNUSUAL_TEXTS,
        random_text(rng, 150_000),
        "a" * 100_000,
        "語" * 9000,
        " " * 5000 + "x",
    ]
    texts += ["".join(rng.choices(chars, k=60)) for _ in range(300)] * 2
    docs = with_clashing_columns(make_docs(spark, [(None, text) for text in texts]))
    ranks_file = resolve_tokenizer_path(name)
    encoding = reference_encoding(name)
    actual = decode_ids(encode_texts(docs, ranks_file), ranks_file).collect()
    assert len(actual) == len(texts) and preserves_clashing_columns(actual)
    for row in actual:
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_out_of_vocabulary_ids_decode_to_null(spark):
    cases = [
        (None, b""),
        ([], b""),
        ([64, 65], b"ab"),
        ([64, None], None),
        ([-1], None),
    ]
    cases += [([50_256], None), ([2**40, 64], None), ([127], b"\xc3")]
    df = spark.createDataFrame([case[:1] for case in cases], "token_ids array<bigint>")
    assert_same_rows(
        decode_ids(df.coalesce(1), resolve_tokenizer_path(queries.BYTE_RANKS_FILE)),
        cases,
    )


def test_byte_tokens_query_encodes_each_document_once(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    encoding = reference_encoding(queries.BYTE_RANKS_FILE)
    expected = []
    for row in read_rows(data_dir, "documents"):
        ids = np.array(encoding.encode_ordinary(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    actual = queries.byte_tokens(spark, data_dir)
    assert physical_plan(actual).count("in_slices(") == 1
    assert_same_rows(actual, expected)

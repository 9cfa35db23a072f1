"""Test benchmark decontamination against a reference edit distance and check its recall."""

import random
from collections import Counter

from pyspark.sql import functions as F

from phrasewell.llm.cgk import walks_with_recall
from phrasewell.llm.decontamination import closest_run, find_benchmark_leaks
from tests.brute_force import read_rows
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    UNUSUAL_TEXTS,
    make_docs,
    edit_distance,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    words,
)
from tests.samples import create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(10)
    for _ in range(300):
        pattern, text = (rng.choices(range(4), k=rng.randint(1, 80)) for _ in range(2))
        distance, end = closest_run(pattern, text)
        assert distance == edit_distance(pattern, text, anywhere_in_b=True)
        assert distance == edit_distance(pattern, text[:end], anywhere_in_b=True)


def test_higher_target_recall_requires_more_walks():
    low, high = (
        walks_with_recall(range(40, 41), 0.2, target) for target in (0.5, 0.95)
    )
    assert low.n_walks < high.n_walks


def test_meets_target_recall_at_max_edit_distance(spark):
    rng = random.Random(11)
    vocabulary = words(rng, 400)

    def sample_words(n_words: int) -> list[str]:
        return rng.choices(
            vocabulary, [1 / (rank + 1) for rank in range(400)], k=n_words
        )

    items = [sample_words(rng.randint(5, 70)) for _ in range(38)] + [
        sample_words(150),
        sample_words(260),
    ]
    texts = []
    for doc_id in range(400):
        edited = list(items[doc_id % 40])
        for _ in range(len(edited) // (5 if doc_id < 320 else 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice(
                [[], sample_words(1), ["new", edited[pos]]]
            )
        texts.append(
            sample_words(rng.randint(0, 30)) + edited + sample_words(rng.randint(0, 30))
        )
    docs = make_docs(spark, enumerate(map(" ".join, texts)))
    benchmark = create_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    rows = find_benchmark_leaks(docs, benchmark, filter_bytes=8000).collect()

    detected = {
        (row.doc_id, leak.item_id, leak.n_edits) for row in rows for leak in row.leaks
    }
    injected = {
        (n, n % 40, edit_distance(items[n % 40], texts[n], True)) for n in range(400)
    }
    true_leaks = {leak for leak in injected if leak[2] <= len(items[leak[1]]) // 5}
    assert detected <= true_leaks < injected
    assert len(detected) >= 0.95 * len(true_leaks)


def test_meets_target_recall_for_each_edit_type(spark, data_root):
    items = [row["text"].split() for row in read_rows(data_root / "sf0.1", "benchmark")]
    edits = [lambda word: "", lambda word: "other", lambda word: f"other {word}"]
    texts = [
        " ".join(word if n % 5 else edit(word) for n, word in enumerate(item, 1))
        for edit in edits
        for item in items
    ]
    docs = make_docs(
        spark, [(n, f"It begins. {text} It ends.") for n, text in enumerate(texts)]
    )
    result = find_benchmark_leaks(
        docs, create_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    )
    hits = Counter(
        row.doc_id // len(items) for row in result.filter("contaminated").collect()
    )
    assert min(hits[edit_type] for edit_type in range(len(edits))) >= 0.95 * len(
        items
    ), hits


def test_detects_leaks_in_scripts_without_spaces(spark):
    # The questions are synthetic test data.
    chinese = "小明有三个苹果，吃了一个，还剩几个？"
    thai = "แมวมีกี่ขาและกี่หาง"
    cases = [
        (1, f"今天老师问我们{chinese}大家都答对了", [(1, 0, 22)]),
        (2, f"请问{chinese.replace('三', '五')}", [(1, 1, 17)]),
        (3, f"ถามว่า{thai}ครับ", [(2, 0, 25)]),
        (4, "小明有三个朋友，他们每天一起上学。", []),
    ]
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, chinese), (2, thai)])
    actual = find_benchmark_leaks(
        make_docs(spark, [case[:2] for case in cases]), benchmark
    )
    assert_same_rows(actual.drop("contaminated"), cases)


def test_scans_corpus_once_when_benchmark_exceeds_filter_capacity(large_scale):
    rng = random.Random(35)
    items = [random_text(rng, 40) for _ in range(3000)]
    texts = [f"{random_text(rng, 20)} {items[n * 10] * (n % 2)}" for n in range(100)]
    rows_read = large_scale.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        rows_read.add(1)
        return text

    docs = make_docs(large_scale, enumerate(texts)).withColumn(
        "text", count_reads("text")
    )
    benchmark = create_df(large_scale, ITEMS_SCHEMA, enumerate(items))
    actual = find_benchmark_leaks(docs, benchmark, filter_bytes=2**14)
    assert rows_read.value == len(texts)
    expected = [(n, [(n * 10, 0, 60)] * (n % 2)) for n in range(100)]
    assert_same_rows(actual.select("doc_id", "leaks"), expected)


def test_handles_edge_case_rows(large_scale):
    rng = random.Random(12)
    item_words = words(rng, 20)
    other_text = random_text(rng, 15)
    items = [(1, " ".join(item_words))] * 2 + [
        (2, None),
        (3, "?!"),
        (None, other_text),
        (4, "Two words"),
    ]
    cases = [
        (1, " -\n".join(item_words).upper(), [(1, 0, 20)]),
        (2, " ".join(item_words[:10]), []),
        (3, " ".join(item_words[10:]), []),
        (4, " ".join([random_text(rng, 100_000), *item_words]), [(1, 0, 100_020)]),
        *[(5, other_text, [(None, 0, 15)])] * 2,
        *[
            (None, text, [(4, 0, 2)] if text == "Two WORDS" else [])
            for text in UNUSUAL_TEXTS
        ],
    ]
    docs = with_clashing_columns(
        make_docs(large_scale, [case[:2] for case in cases]).coalesce(1)
    )
    actual = find_benchmark_leaks(
        docs, create_df(large_scale, ITEMS_SCHEMA, items)
    ).collect()
    assert_same_rows([(row.doc_id, row.text, row.leaks) for row in actual], cases)
    assert all(row.contaminated == bool(row.leaks) for row in actual)
    assert preserves_clashing_columns(actual)

    for unusable_items in ([], items[2:4]):
        result = find_benchmark_leaks(
            docs, create_df(large_scale, ITEMS_SCHEMA, unusable_items)
        )
        assert result.filter("NOT contaminated").count() == len(cases)

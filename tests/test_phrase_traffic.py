"""Test that occurrences of a common phrase are aggregated map-side, before the shuffle."""

from phrasewell.operators import phrases
from tests.comparison import assert_same_rows
from tests.samples import create_documents_df, create_df
from tests.traffic import measure_shuffle_rows


def test_common_phrase_is_not_shuffled_per_occurrence(session_with, monkeypatch):
    monkeypatch.setattr(phrases, "_TOKENS_PER_TASK", 1000, raising=False)
    spark = session_with({"spark.phrasewell.broadcastBytes": "600"})
    texts = {f"{n}.txt": "the cat the dog the cat " * 50 for n in range(20)}
    absent_phrases = [f"absent{n} {'long' * 20}" for n in range(20)]
    phrases_df = create_df(
        spark, "phrase string", [(p,) for p in ["the", "the dog the", *absent_phrases]]
    )
    completions_df = phrases.suggest_completions(
        create_documents_df(spark, texts), phrases_df
    )
    actual = []
    shuffle_row_counts = measure_shuffle_rows(
        spark, lambda: actual.extend(completions_df.collect())
    )
    expected = [
        ("the", 1, "cat", 2000),
        ("the", 2, "dog", 1000),
        ("the dog the", 1, "cat", 1000),
    ]
    assert_same_rows(actual, expected)
    assert sum(shuffle_row_counts) < 500

"""Test that subject votes are aggregated within each document's partition, without a shuffle."""

import random

from phrasewell.models import subjects
from tests.samples import create_df, create_text_index
from tests.traffic import measure_shuffle_rows


def test_classify_does_not_shuffle_votes(large_scale, monkeypatch):
    monkeypatch.setattr(subjects, "_MOST_BLOCK_POSTINGS", 3000, raising=False)
    rng = random.Random(2)
    common_terms = [f"w{n}" for n in range(40)]
    texts = {
        f"{n}.txt": " ".join([f"own{n % 4}", *rng.sample(common_terms, 19)])
        for n in range(400)
    }
    labeled_rows = [(f"{n}.txt", f"subject{n % 4}") for n in range(200)]
    examples_df = create_df(large_scale, "doc_id string, subject string", labeled_rows)
    index = create_text_index(large_scale, texts)
    predictions = []
    shuffle_row_counts = measure_shuffle_rows(
        large_scale,
        lambda: predictions.extend(subjects.classify(index, examples_df).collect()),
    )
    assert sorted(predictions) == sorted(
        (f"{n}.txt", f"subject{n % 4}", n < 200) for n in range(400)
    )
    assert max(shuffle_row_counts) < 4 * len(texts)

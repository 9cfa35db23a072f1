"""Test trained models against exact linear algebra, synthetic ground truth and held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from phrasewell.models import ranker, subjects
from phrasewell.plans import quality
from tests.brute_force import read_rows, tokenize
from tests.comparison import assert_same_rows
from tests.samples import create_df, create_text_index, generate_random_text

TOPICS = "abc"


def generate_topic_texts() -> dict[str, str | None]:
    """Generate texts whose file name and most words are prefixed by their topic, plus edge cases."""
    rng = random.Random(8)
    common_words = [f"z{n}" for n in range(10)]

    def generate_text(topic: str) -> str:
        filler = generate_random_text(rng, 4, common_words)
        return " ".join(
            ["all", filler, *(f"{topic}{rng.randrange(60)}" for _ in range(20))]
        )

    texts = {
        f"{topic}{n}.txt": generate_text(topic) for topic in TOPICS for n in range(50)
    }
    return texts | {
        "a-copy.txt": texts["a0.txt"],
        "zero.txt": "all all",
        "null.txt": None,
    }


@pytest.fixture(scope="module")
def themed(spark):
    return create_text_index(spark, generate_topic_texts())


def compute_purity(clusters: dict[str, int]) -> float:
    """Return the fraction of documents whose topic is the most common one in their cluster."""
    topic_counts = [
        Counter(n[0] for n in clusters if clusters[n] == cluster)
        for cluster in set(clusters.values())
    ]
    return sum(max(counts.values()) for counts in topic_counts) / len(clusters)


def compute_centroid_similarities(
    unit_vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's cosine similarity to its assigned centroid and to the nearest one."""
    cluster_ids, assigned_idx = np.unique(labels, return_inverse=True)
    sums = np.array(
        [unit_vectors[labels == cluster].sum(axis=0) for cluster in cluster_ids]
    )
    cosines = unit_vectors @ (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T
    return cosines[np.arange(len(unit_vectors)), assigned_idx], cosines.max(axis=1)


def test_classifier_ignores_invalid_training_examples(large_scale):
    index = create_text_index(
        large_scale, {"1.txt": "cat", "2.txt": "dog", "3.txt": "Dog!", "4.txt": "new"}
    )
    invalid_examples = [("gone.txt", "ghosts"), ("3.txt", None)]

    def classify(examples):
        labeled_df = create_df(large_scale, "doc_id string, subject string", examples)
        return subjects.classify(index, labeled_df)

    assert_same_rows(
        classify(invalid_examples), [(f"{n}.txt", None, False) for n in range(1, 5)]
    )
    assert_same_rows(
        classify([*invalid_examples, ("1.txt", "Cats"), ("2.txt", "dogs")]),
        [
            ("1.txt", "Cats", True),
            ("2.txt", "dogs", True),
            ("3.txt", "dogs", False),
            ("4.txt", "Cats", False),
        ],
    )


def test_classifier_supports_high_cardinality_labels(spark):
    index = create_text_index(
        spark, {f"{n}.txt": f"all own{n % 1001}" for n in range(2002)}
    )
    examples = [(f"{n}.txt", f"s{n}") for n in range(1001)]
    labeled_df = create_df(spark, "doc_id string, subject string", examples)
    expected = [(f"{n}.txt", f"s{n % 1001}", n < 1001) for n in range(2002)]
    assert_same_rows(subjects.classify(index, labeled_df), expected)


def test_learned_ranking_outperforms_cosine_on_held_out_topics(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    grades = defaultdict(int)
    dcg = defaultdict(float)
    for row in read_rows(data_dir, "judgments"):
        if row["grade"] in (1, 2, 3):
            key = row["topic_id"], row["file_name"]
            grades[key] = max(grades[key], row["grade"])
    for row in quality.learned_ranking(spark, data_dir).filter("rank <= 10").collect():
        dcg[row.topic_id] += grades.get((row.topic_id, row.file_name), 0) / np.log2(
            row.rank + 1
        )

    files = read_rows(data_dir, "corpus_files")
    txt_files = (file for file in files if file["file_name"].endswith(".txt"))
    top_level_files = (file for file in txt_files if "/" not in file["file_name"])
    indexed_names = {
        file["file_name"] for file in top_level_files if tokenize(file["file_text"])
    }
    held_out = {
        row["topic_id"] for row in read_rows(data_dir, "test_topics") if row["held_out"]
    }
    grades_by_topic = defaultdict(list)
    for (topic_id, name), grade in grades.items():
        if topic_id in held_out and name in indexed_names:
            grades_by_topic[topic_id].append(grade)
    learned_ndcg = [
        dcg[topic_id]
        / sum(grade / np.log2(rank + 1) for rank, grade in enumerate(ideal_grades, 1))
        for topic_id, topic_grades in grades_by_topic.items()
        for ideal_grades in [sorted(topic_grades, reverse=True)[:10]]
    ]
    baseline_metrics = quality.retrieval_evaluation(spark, data_dir).collect()
    assert len(learned_ndcg) >= 150
    cosine_ndcg = [
        row.ndcg_at_10 for row in baseline_metrics if row.topic_id in grades_by_topic
    ]
    assert np.mean(learned_ndcg) > np.mean(cosine_ndcg)


@pytest.fixture(scope="module")
def rerank(spark):
    """Return a function that reranks a fixed corpus using the given relevance judgments.

    Each topic has a long text that starts with its query term and a short one that ends with it.
    """
    texts = {}
    for n in range(12):
        texts[f"long{n}.txt"] = f"t{n} " + " ".join(f"f{n}x{i}" for i in range(20 + n))
        texts[f"short{n}.txt"] = f"s{n} t{n}"
    index = create_text_index(spark, texts)
    topic_rows = [(n, f'"t{n}"', n >= 9) for n in range(12)] + [(99, None, True)]
    topics_df = create_df(
        spark, "topic_id bigint, query_text string, held_out boolean", topic_rows
    )

    def run(judgments):
        judgments_df = create_df(
            spark, "topic_id bigint, doc_id string, grade int", judgments
        )
        return sorted(ranker.rerank(index, topics_df, judgments_df).collect())

    return run


def test_ranker_improves_on_cosine_using_only_training_topics(rerank):
    train_judgments = [(n, f"long{n}.txt", 3) for n in range(9)] + [
        (0, "short0.txt", None)
    ]
    rows = rerank(train_judgments)
    assert [(row.doc_id, row.rank) for row in rows if row.topic_id == 9] == [
        ("long9.txt", 1),
        ("short9.txt", 2),
    ]
    assert len(rows) == 6 and rows[0].cosine_score < rows[1].cosine_score
    assert (
        rerank(train_judgments + [(n, f"short{n}.txt", 3) for n in range(9, 12)])
        == rows
    )


def test_ranker_falls_back_to_cosine_without_judgments(rerank):
    assert all(row.learned_score == row.cosine_score for row in rerank([]))

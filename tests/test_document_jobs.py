"""Test version history, summaries and follow-up searches against plain Python references."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from phrasewell.operators import summaries
from phrasewell.operators.follow_ups import find_search_transitions, suggest_follow_ups
from phrasewell.operators.versions import lcs_length, build_version_history
from phrasewell.plans.indexing import document_history
from phrasewell.plans.terms import document_summaries
from phrasewell.sources.tables import FILE_CHANGES, QUERY_LOG
from tests.brute_force import DenseCorpus, read_rows, tokenize
from tests.comparison import assert_same_rows
from tests.samples import at, create_df, create_text_index


@pytest.fixture(params=["generated", "awkward"])
def inputs(request, spark, large_scale, data_root, awkward_dir):
    is_generated = request.param == "generated"
    return (
        (spark, str(data_root / "sf0.001"))
        if is_generated
        else (large_scale, awkward_dir)
    )


def compute_lcs_length(a, b) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return row[-1]


def replay_history(data_dir) -> list[tuple]:
    states = defaultdict(dict)
    for file in read_rows(data_dir, "corpus_files"):
        states[file["file_name"]][None] = None, file["file_text"]
    changes = read_rows(data_dir, "file_changes")
    for change in sorted(
        changes, key=lambda change: (change["changed_at"], change["change_id"])
    ):
        if change["change_kind"] in ("put", "delete"):
            text = change["file_text"] if change["change_kind"] == "put" else None
            states[change["file_name"]][change["changed_at"]] = (
                change["change_id"],
                text,
            )
    history = []
    for name in (name for name in states if name.endswith(".txt") and "/" not in name):
        old_tokens, versions = [], []
        for valid_from, (change_id, text) in states[name].items():
            if (new_tokens := tokenize(text)) != old_tokens:
                n_common = compute_lcs_length(old_tokens, new_tokens)
                action = (
                    "added"
                    if not old_tokens
                    else "changed" if new_tokens else "removed"
                )
                if versions:
                    versions[-1][4] = valid_from
                edits = [action, len(new_tokens) - n_common, len(old_tokens) - n_common]
                versions.append(
                    [name, len(versions) + 1, change_id, valid_from, None, *edits]
                )
            old_tokens = new_tokens
        history += versions
    return history


def summarize_brute_force(texts: dict[str, str | None]) -> list[tuple]:
    corpus, summary_rows = DenseCorpus(texts), []
    for name in corpus.names:
        sentences = re.split(r"(?<=[.!?])(?=[ \t\r\n])", texts[name])
        candidates = dict(
            enumerate((sentence for sentence in sentences if tokenize(sentence)), 1)
        )
        summary_tokens = []
        for pick_no in range(1, min(3, len(candidates)) + 1):
            coverages = {}
            for sentence_no, sentence in candidates.items():
                weights = corpus.count(summary_tokens + tokenize(sentence)) * corpus.idf
                unit_vector = weights / (np.linalg.norm(weights) or 1)
                coverages[sentence_no] = float(
                    unit_vector @ corpus.units[corpus.row[name]]
                )
            best = max(candidates, key=lambda n: (round(coverages[n], 9), -n))
            summary_rows.append(
                (
                    name,
                    pick_no,
                    best,
                    candidates[best].strip(" \t\r\n"),
                    coverages[best],
                )
            )
            summary_tokens += tokenize(candidates.pop(best))
    return summary_rows


@pytest.mark.parametrize("strip", [1, 7, 4096])
def test_lcs_length_matches_dynamic_programming_reference(strip):
    rng = random.Random(strip)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(2))
        assert lcs_length(a, b, strip) == compute_lcs_length(a, b)


def test_history_matches_change_log_replay(inputs, tmp_path):
    spark, data_dir = inputs
    assert_same_rows(
        document_history(spark, data_dir, str(tmp_path)), replay_history(data_dir)
    )
    assert (tmp_path / "document_history" / "_SUCCESS").exists()


def test_creates_new_version_only_when_tokens_change(spark):
    files_df = create_df(
        spark,
        "file_name string, file_text string",
        [("1.txt", "a b c"), ("2.txt", "?")],
    )
    changes = [
        ("put", "A, b. C!", 1),
        ("put", "lost", 2),
        ("put", "c a b d", 2),
        ("delete", "x", 3),
    ]
    changes += [("put", None, 4), ("touch", "y", 5), ("put", "c", 6)]
    log_rows = [
        (n, "1.txt", kind, text, at(days=day), at())
        for n, (kind, text, day) in enumerate(changes)
    ]
    assert_same_rows(
        build_version_history(
            files_df, create_df(spark, FILE_CHANGES.schema, log_rows * 2)
        ),
        [
            ("1.txt", 1, None, None, at(days=2), "added", 3, 0),
            ("1.txt", 2, 2, at(days=2), at(days=3), "changed", 2, 1),
            ("1.txt", 3, 3, at(days=3), at(days=6), "removed", 0, 4),
            ("1.txt", 4, 6, at(days=6), None, "added", 1, 0),
        ],
    )


def test_summaries_match_greedy_selection(inputs):
    spark, data_dir = inputs
    texts = {
        file["file_name"]: file["file_text"]
        for file in read_rows(data_dir, "corpus_files")
    }
    assert_same_rows(document_summaries(spark, data_dir), summarize_brute_force(texts))


def test_sentence_boundaries_require_whitespace_and_ties_break_by_position(spark):
    texts = {
        "1.txt": " \tAll same. All same.\r\n... ?! 3.14 is\u00a0all.\u00a0Or not?\nall end ",
        "2.txt": "All. All! All? All.",
        "3.txt": None,
    }
    files_df = create_df(spark, "id string, body string", texts.items())
    sentences_df = summaries.split_sentences(files_df, "id", "body")
    actual = summaries.summarize(
        sentences_df, create_text_index(spark, texts).vocabulary
    ).collect()
    assert_same_rows(actual, summarize_brute_force(texts))
    assert ("2.txt", 3, 3, "All?", 0.0) in actual


def test_transitions_span_time_buckets_and_skip_invalid_queries(spark):
    queries = [
        (29, '"a"'),
        (29.5, "exit"),
        (31, '"B" AND "c" AND "d"'),
        (61, '"b" AND NOT "c"'),
    ]
    queries += [(91.001, '"a"'), (92, '"A" "b"'), (92, '"gone"'), (None, '"b"')]
    log_rows = [
        (100 * (user or 0) + n, user, text, minutes and at(minutes=minutes), at())
        for user in (1, 2, None)
        for n, (minutes, text) in enumerate(queries)
    ]
    log_df = create_df(spark, QUERY_LOG.schema, log_rows + log_rows[:4])
    transitions = [
        ('"a"', '"b" AND "c"'),
        ('"b" AND "c"', '"b" AND NOT "c"'),
        ('"a"', '"gone"'),
    ]
    assert_same_rows(
        find_search_transitions(log_df),
        [(user, *pair) for user in (1, 2) for pair in transitions],
    )
    suggestions_df = suggest_follow_ups(
        create_text_index(spark, {"1.txt": "b c", "2.txt": "c b a"}), log_df
    )
    assert_same_rows(suggestions_df, [('"a"', 1, '"b" AND "c"', 2, 2)])

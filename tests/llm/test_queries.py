"""Tests for the built-in jobs and the corpus pipeline on generated, edge-case and empty tables."""

import hashlib
import html
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from phrasewell.llm import queries
from phrasewell.llm.__main__ import main
from phrasewell.llm.near_dedup import simhash
from phrasewell.llm.packing import compute_sequence_costs
from phrasewell.sources.tables import Table
from tests.brute_force import read_rows
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.samples import (
    CLASHING_COLUMNS,
    UNUSUAL_TEXTS,
    random_text,
    with_clashing_columns,
    words,
)
from tests.llm.test_near_dedup import find_cluster_representatives
from tests.llm.test_substring_dedup import dedup_substrings_brute_force
from tests.llm.test_tokens import (
    encode_with_reference_tokenizer,
    pack_best_fit_brute_force,
)
from tests.samples import write_tables

JOBS = [*queries.JOBS, corpus_pipeline.run]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(data_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
    )


def test_repeated_substrings(spark, data_dir, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (_, text), (doc_id, deduped, spans) in zip(
            rows, dedup_substrings_brute_force(rows, 200)
        )
        for size in [len(text.encode())]
    ]
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)


def test_near_duplicates(spark, data_dir, rows):
    expected = [
        (doc_id, f"{simhash(text.encode()):016x}", rows[representative][0])
        for (doc_id, text), representative in zip(
            rows, find_cluster_representatives(rows)
        )
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)


def test_token_counts_and_files(spark, data_dir, rows):
    expected_counts = []
    expected_file_rows = []
    start = 0
    for (doc_id, text), ids in zip(
        rows,
        encode_with_reference_tokenizer(queries.TOKENIZER_FILE, [t for _, t in rows]),
    ):
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        expected_file_rows.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert_same_rows(queries.token_counts(spark, data_dir), expected_counts)
    assert_same_rows(queries.token_files(spark, data_dir), expected_file_rows)


def test_packed_sequences(spark, data_dir, rows):
    costs, chunks = compute_sequence_costs(queries.SEQUENCE_LENGTHS), []
    for (doc_id, _), ids in zip(
        rows,
        encode_with_reference_tokenizer(queries.TOKENIZER_FILE, [t for _, t in rows]),
    ):
        offsets = range(0, len(ids) + 1, max(costs))
        chunks += [
            (doc_id, offset, min(len(ids) + 1 - offset, max(costs)))
            for offset in offsets
        ]
    chunks.sort(key=lambda chunk: -chunk[2])
    slots = pack_best_fit_brute_force([size for *_, size in chunks], costs)
    expected = [(*slot, *chunk) for slot, chunk in zip(slots, chunks)]
    assert_same_rows(queries.packed_sequences(spark, data_dir), expected)


def test_benchmark_leaks_flags_contaminated_documents(spark, data_dir, rows):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(item["text"]) for item in read_rows(data_dir, "benchmark")]
    expected = [
        (doc_id, any(item in normalize(text) for item in items))
        for doc_id, text in rows
    ]
    actual = queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated")
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(actual, expected)


def test_quality_verdicts_match_sql_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts = queries.quality_verdicts(spark, data_dir).toArrow()
    assert_matches_sql(
        verdicts.drop_columns(["kept", "failed_rules"]), read_statistics_sql(), data_dir
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    labeled_rows = [row for row in verdicts.to_pylist() if row["doc_id"] in labels]
    is_correct = [
        row["kept"] == labels[row["doc_id"]]
        for row in labeled_rows
        if not row["base_failed"]
    ]
    assert np.mean(is_correct) > 0.99


def read_statistics_sql() -> str:
    return (files("phrasewell.llm") / "sql" / "text_statistics.sql").read_text()


def test_language_detection_accuracy_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    langs = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    predictions = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == langs[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )


def test_page_texts_extracts_article_blocks(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write 200 clean documents, one for each stage to drop or modify, and edge-case rows."""
    rng = random.Random(21)
    texts, item, original = (
        [random_text(rng, 60) for _ in range(199)],
        random_text(rng, 20),
        words(rng, 80),
    )
    texts.append(" ".join(original))
    texts.append("### ".join(words(rng, 60)))
    texts += [f"{texts[0]}\n{random_text(rng, 60)}", texts[1].replace(" ", "  ")]
    texts.append(f"{' '.join(original[:40])}\n{' '.join(original[40:])}")
    texts.append(f"{random_text(rng, 30)} {item} {random_text(rng, 30)}")
    # A two-line benchmark item whose shorter line also appears in an earlier document.
    question = random_text(rng, 30)
    options = random_text(rng, 12)
    texts[198] += f"\n{options}"
    texts.append(f"{random_text(rng, 40)}\n{question}\n{options}")
    rows = [(n, text, None, None, None) for n, text in enumerate(texts + UNUSUAL_TEXTS)]
    rows_by_table = {
        queries.DOCUMENTS: [*rows, (-1, random_text(rng, 30_000), "xx", "long", 0)],
        queries.BENCHMARK: [(1, item), (2, f"{question}\n{options}"), (None, None)],
        queries.LABELS: [(n, int(n < 200)) for n in range(201)],
    }
    return write_tables(tmp_path_factory.mktemp("planted"), rows_by_table)


def test_text_statistics_of_unusual_texts(spark, planted_dir):
    counts = queries.quality_verdicts(spark, planted_dir).drop("kept", "failed_rules")
    assert_matches_sql(counts, read_statistics_sql(), planted_dir)


def test_each_stage_removes_expected_documents(spark, planted_dir):
    docs = queries.DOCUMENTS.read(spark, planted_dir)
    duplicates = docs.filter("doc_id = 5").union(
        docs.filter("doc_id = 6").replace(6, None, "doc_id")
    )
    docs = with_clashing_columns(docs.union(duplicates)).selectExpr(
        "*", "7 AS kept", "7 AS contaminated"
    )
    columns = docs.columns
    clean_ids = list(range(-1, 200))
    remaining_ids_by_stage = [
        [*range(201, 206), 5, None],
        [201, 203, 204, 205, 5],
        [201, 204, 205],
        [201],
    ]
    for (_, stage), remaining_ids in zip(
        corpus_pipeline.STAGES, remaining_ids_by_stage
    ):
        docs = stage(spark, docs, planted_dir).checkpoint()
        assert docs.columns == columns
        assert_same_rows(
            docs.select("doc_id"), [(doc_id,) for doc_id in clean_ids + remaining_ids]
        )
    shortened = docs.filter("doc_id = 201").first()
    assert "\n" not in shortened.text and shortened.n_chars == len(shortened.text)
    assert list(shortened[5:]) == [*CLASHING_COLUMNS, 7, 7]

    edge_case_docs = with_clashing_columns(
        duplicates.union(duplicates.withColumn("text", F.lit(None)))
    )
    packed = corpus_pipeline.pack(
        spark, edge_case_docs.selectExpr("*", "-1 AS n_tokens"), planted_dir
    )
    texts = [(row.doc_id, row.text or "") for row in edge_case_docs.collect()]
    encoded = encode_with_reference_tokenizer(
        queries.TOKENIZER_FILE, [text for _, text in texts]
    )
    expected = [
        (doc_id, len(token_ids) + 1) for (doc_id, _), token_ids in zip(texts, encoded)
    ]
    assert_same_rows(packed.select("doc_id", "n_tokens"), expected)


def test_pipeline_packs_retained_documents_and_is_resumable(
    spark, planted_dir, tmp_path
):
    packed = corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    assert {doc_id for doc_id, in collect_rows(packed.select("doc_id"))} == {
        *range(-1, 200),
        201,
    }

    output_paths = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        corpus_pipeline.run(spark, planted_dir, str(tmp_path)), collect_rows(packed)
    )
    assert sorted(tmp_path.rglob("*")) == output_paths


def test_stage_reruns_when_incomplete_or_inputs_change(spark, tmp_path, monkeypatch):
    executed_stages = []

    def make_passthrough_stage(name: str):
        return lambda spark, docs, sf_dir: executed_stages.append(name) or docs

    def run_pipeline(folder: str, doc_id: int) -> list[str]:
        executed_stages.clear()
        assert (
            corpus_pipeline.run(spark, folder, f"{tmp_path}/out").first().doc_id
            == doc_id
        )
        return executed_stages

    def write_inputs(name: str, doc_id: int) -> str:
        (tmp_path / name).mkdir(exist_ok=True)
        side_inputs = {queries.BENCHMARK: [], queries.LABELS: []}
        return write_tables(
            tmp_path / name, {queries.DOCUMENTS: [(doc_id, "text")], **side_inputs}
        )

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_passthrough_stage(name)) for name in stage_names],
    )
    first_dir = write_inputs("first", 1)
    assert (
        run_pipeline(first_dir, 1) == stage_names
        and run_pipeline(write_inputs("second", 2), 2) == stage_names
    )
    assert run_pipeline(first_dir, 1) == []

    write_tables(tmp_path / "first", {queries.BENCHMARK: [(1, "an item")]})
    assert run_pipeline(first_dir, 1) == stage_names[3:]
    monkeypatch.setitem(corpus_pipeline.SETTINGS, "near_dedup", {"max_distance": 3})
    assert run_pipeline(first_dir, 1) == stage_names[2:]
    for marker in tmp_path.glob("out/line_dedup/*/_SUCCESS"):
        marker.unlink()
    assert run_pipeline(first_dir, 1) == stage_names[1:]
    assert run_pipeline(write_inputs("first", 3), 3) == stage_names


def test_job_runs_from_cli(spark, data_dir, rows, tmp_path):
    main(["token_files", data_dir, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/token_files/result").count() == len(rows)
    assert list((tmp_path / "token_files" / "tokens").glob("*.arrows"))


def test_empty_tables_give_empty_results(spark, tmp_path):
    tables = [table for table in vars(queries).values() if isinstance(table, Table)]
    folder = write_tables(tmp_path, dict.fromkeys(tables, []))
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(lambda job: job(spark.newSession(), folder).collect(), JOBS)
        assert list(results) == [[]] * len(JOBS)

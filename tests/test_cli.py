"""Tests for the CLI and the side outputs that jobs write."""

import pytest

from phrasewell.cli import main
from phrasewell.plans.registry import JOBS
from phrasewell.sources.tables import FILE_CHANGES, QUERY_LOG
from tests.samples import VERSES, at, append_stream_file, write_text_files, read_text


@pytest.fixture
def command(spark, capsys):
    def run(*arguments, status=0) -> str:
        assert main([str(argument) for argument in arguments]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run


def test_jobs_lists_every_job_with_description(command):
    listed_jobs = [line.split(maxsplit=1) for line in command("jobs").splitlines()]
    assert [name for name, _ in listed_jobs] == list(JOBS)


def test_run_writes_reports_and_prints_query_summary(command, tmp_path):
    folder = write_text_files(tmp_path / "in", VERSES)
    output = command(
        "run", folder, tmp_path / "out", "--query", '"fools in"', "--query", "oops"
    )
    assert "doc9" in output and "no_phrase" in output
    assert "doc1 length 1.373462\n" in read_text(tmp_path / "out" / "normalized_tfidf")


def test_index_text_writes_only_positional_index_in_each_style(command, tmp_path):
    folders = write_text_files(tmp_path / "in", VERSES), tmp_path / "out"
    for style, expected_prefix in (
        ("labels", "angels doc7: 1;"),
        ("file-names", "angels 7.txt: 0;"),
    ):
        summary, *lines = command("index-text", *folders, "--style", style).splitlines()
        assert "15 terms" in summary and lines[0].startswith(expected_prefix)
        assert (
            lines == read_text(tmp_path / "out" / "positional_index").splitlines()[:10]
        )
    assert [path.name for path in folders[1].iterdir()] == ["positional_index"]


def test_report_writes_score_sheets_despite_invalid_query(command, tmp_path):
    folders = write_text_files(tmp_path / "in", VERSES), tmp_path / "out"
    assert "no_phrase" in command(
        "report", *folders, "--query", "oops", "--query", '"calpurnia"'
    )
    assert read_text(tmp_path / "out" / "score_sheets").endswith(
        "returned docs    doc2\n"
    )


def test_search_returns_top_k_results_after_sync(command, tmp_path):
    folders = write_text_files(tmp_path / "in", VERSES), tmp_path / "index"
    command("index", *folders)
    write_text_files(tmp_path / "in", {f"new{n}.txt": "fresh" for n in range(1200)})
    assert "1200" in command("sync", *folders)
    assert command("search", folders[1], '"fresh"', "--top", 1100).count(".txt") == 1100


def test_index_merge_compact_search_and_stream_end_to_end(command, tmp_path):
    index = tmp_path / "index"
    assert "No complete index" in command("search", index, '"mercy"', status=1)
    assert "10 documents with 15 terms" in command(
        "index", write_text_files(tmp_path / "in", VERSES), index
    )
    assert "no_phrase" in command("search", index, "mercy", status=1)

    append_stream_file(
        tmp_path / "changes", FILE_CHANGES, [(1, "11.txt", "put", "Mercy!", at(), at())]
    )
    command("merge", index, tmp_path / "changes")
    assert "postings-" in command("compact", index)
    output = command("search", index, '"mercy"', "--top", 2, "--explain")
    assert (
        "11.txt" in output
        and "3.txt" in output
        and "5.txt" not in output
        and "product" in output
    )

    append_stream_file(
        tmp_path / "queries", QUERY_LOG, [(1, 1, '"calpurnia"', at(), at())]
    )
    source_args = ["--queries", tmp_path / "queries", "--index", index]
    assert "2.txt" in command("stream", "answers", tmp_path / "answers", *source_args)


@pytest.mark.parametrize(
    "job, table, all_rows_have",
    [
        ("query_validation", "quarantined_queries", "status != 'ok'"),
        (
            "index_file_import",
            "quarantined_lines",
            "nvl(index_line, '') RLIKE '^(k|$)'",
        ),
        ("index_upsert", "quarantined_changes", "change_kind = 'touch'"),
    ],
)
def test_jobs_write_result_and_side_outputs(
    spark, command, awkward_dir, tmp_path, job, table, all_rows_have
):
    command("job", job, awkward_dir, tmp_path)
    quarantined_df = spark.read.parquet(str(tmp_path / job / table))
    assert quarantined_df.filter(all_rows_have).count() == quarantined_df.count() > 0
    assert spark.read.parquet(str(tmp_path / job / "result")).count() > 0

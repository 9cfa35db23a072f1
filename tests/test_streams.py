"""Tests for streaming jobs with late and duplicate rows, restarts, and mid-batch failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from phrasewell import IndexStore
from phrasewell.scale.snapshots import snapshot
from phrasewell.sources.tables import (
    CORPUS_FILES,
    FILE_CHANGES,
    QUERY_LOG,
    SAVED_SEARCHES,
)
from phrasewell.streaming.alerts import LateAnswers, SearchAlerts
from phrasewell.streaming.answers import AnswerQueries
from phrasewell.streaming.indexing import TrackTerms, UpdateIndex
from phrasewell.streaming.tables import AppendTable, KeyedTable
from phrasewell.streaming.traffic import QueryHealth, QuerySessions, TrendingPhrases
from tests.comparison import assert_same_rows, count_scanned_files
from tests.samples import at, append_stream_file, create_df, create_text_index

TEXTS = {"1.txt": "red fish", "2.txt": "blue fish", "3.txt": "boot"}


def make_query_row(query_id, text, minutes=0.0, user_id=1, delay=0):
    asked_at = None if minutes is None else at(minutes=minutes)
    return (query_id, user_id, text, asked_at, at(minutes=(minutes or 0) + delay))


def make_change_row(change_id, name, text, hours=0.0, kind="put"):
    return (change_id, name, kind, text, at(hours=hours), at(days=30))


@pytest.fixture(scope="module")
def spark(spark):
    """Use few shuffle partitions, since each stream start opens a state store per partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def saved_index(spark, tmp_path_factory):
    store = IndexStore(spark, str(tmp_path_factory.mktemp("index")), file_rows=2)
    store.save(create_text_index(spark, TEXTS))
    return store.open()


@pytest.fixture
def run(spark, tmp_path):
    """Run a job over a sequence of input batches, restarting it for each one.

    The last batch fails once after its tables are written, so that it is processed twice.
    """

    def run_batches(job_class, batches, *job_args):
        tables = list(batches[0])

        def catch_up(crash: bool):
            job = job_class(spark, str(tmp_path / "job"), *job_args)
            if crash:
                job.process = inject_failure_after(job.process)
            streams = [
                table.read_stream(spark, str(tmp_path / table.name)) for table in tables
            ]
            job.catch_up(*streams)
            return job

        for batch in batches:
            for table, rows in batch.items():
                append_stream_file(tmp_path / table.name, table, rows)
            if batch is batches[-1]:
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    catch_up(crash=True)
            job = catch_up(crash=False)
        return job

    return run_batches


def inject_failure_after(process):
    def process_then_fail(batch_df, batch_id):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        process(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    return process_then_fail


def test_deduplicates_answers_by_text_and_queries_by_id(run, saved_index):
    first = [
        make_query_row(1, '"boot"'),
        make_query_row(2, None),
        make_query_row(3, '"whale"', None, None),
    ]
    second = [
        first[0],
        make_query_row(4, '"boot"'),
        make_query_row(5, '"Boot"'),
        make_query_row(6, "boot"),
    ]
    job = run(AnswerQueries, [{QUERY_LOG: first}, {QUERY_LOG: second}], saved_index)
    assert_same_rows(
        job.result(), [('"boot"', "3.txt", 1.0, 1), ('"Boot"', "3.txt", 1.0, 1)]
    )
    valid_rows = [(1, "ok", 1), (3, "ok", 0), (4, "ok", 1), (5, "ok", 1)]
    invalid_rows = [(2, "blank", 0), (6, "no_phrase", 0)]
    assert_same_rows(job.queries().drop("query_text"), valid_rows + invalid_rows)


def test_index_update_ignores_stale_changes(spark, run, tmp_path):
    store = IndexStore(spark, str(tmp_path / "index"))
    store.save_postings(create_text_index(spark, TEXTS).postings())
    touch = make_change_row(3, "3.txt", None, 9, "touch")
    first = [
        make_change_row(1, "1.txt", None, 5, "delete"),
        make_change_row(2, "2.txt", "newer", 5),
        touch,
    ]
    second = [
        make_change_row(4, "1.txt", "ghost", 4),
        make_change_row(5, "2.txt", "older", 4),
        touch,
    ]
    second += [
        make_change_row(6, "4.txt", "tie lost", 1),
        make_change_row(7, "4.txt", "won won", 1),
    ]
    job = run(UpdateIndex, [{FILE_CHANGES: first}, {FILE_CHANGES: second}], store)
    assert_same_rows(
        job.result().drop("tf"),
        [
            ("newer", "2.txt", [1], 2),
            ("boot", "3.txt", [1], None),
            ("won", "4.txt", [1, 2], 7),
        ],
    )
    assert_same_rows(job.quarantined(), [touch])


def test_idf_uses_current_document_count_for_terms_absent_from_latest_batch(run):
    first = [
        ("1.txt", None, "old old both", None),
        ("1.md", None, "skipped", at(days=1)),
    ]
    second = [("2.txt", None, "both", at(days=-5)), ("3.txt", None, "?", at(days=-9))]
    job = run(TrackTerms, [{CORPUS_FILES: first}, {CORPUS_FILES: second}])
    expected = [("old", 1, 2, 0.301030, None), ("both", 2, 2, 0.0, at(days=-5))]
    assert_same_rows(job.result(), expected, 1e-6)


def test_alerts_once_per_matching_file_version(spark, run):
    searches = [
        (1, '"red fish"'),
        (2, '"fish" AND NOT "red"'),
        (3, "fish"),
        (4, '"RED fish"'),
    ]
    first = [
        make_change_row(1, "1.txt", "one red, fish"),
        make_change_row(2, "1.md", "red fish"),
    ]
    second = [
        first[0],
        make_change_row(3, "1.txt", None, 1, "delete"),
        make_change_row(4, "1.txt", "fish", -9),
    ]
    batches = [{FILE_CHANGES: first}, {FILE_CHANGES: second}]
    job = run(SearchAlerts, batches, create_df(spark, SAVED_SEARCHES.schema, searches))
    assert_same_rows(
        job.result(),
        [
            (1, 1, "1.txt", at(), 2),
            (4, 1, "1.txt", at(), 2),
            (2, 4, "1.txt", at(hours=-9), 1),
        ],
    )


def test_late_queries_from_new_users_update_trending_ranks(run):
    first = [
        make_query_row(1, '"a"'),
        make_query_row(2, '"a"'),
        make_query_row(3, '"a"', user_id=None),
        make_query_row(4, '"b"'),
    ]
    second = [
        first[3],
        make_query_row(5, '"B"', user_id=2),
        make_query_row(6, '"a"'),
        make_query_row(7, '"a"', None, 3),
    ]
    job = run(TrendingPhrases, [{QUERY_LOG: first}, {QUERY_LOG: second}], 1)
    assert_same_rows(job.result(), [(at(hours=-6 * n), 1, "b", 2, 2) for n in range(4)])


def test_hourly_health_counts_each_query_once(run, saved_index):
    first = [
        make_query_row(1, '"fish"', 59, delay=10),
        make_query_row(2, "q", 0),
        make_query_row(3, '"boot"', 60),
    ]
    second = [
        first[0],
        make_query_row(4, '"whale"', 1, delay=11),
        make_query_row(5, None, None, delay=130),
    ]
    job = run(QueryHealth, [{QUERY_LOG: first}, {QUERY_LOG: second}], saved_index)
    assert_same_rows(
        job.result(),
        [
            (at(), 3, 1, 1, 1, 1),
            (at(hours=1), 1, 0, 0, 1, 0),
            (at(hours=2), 1, 1, 0, 0, 0),
        ],
    )


def test_late_query_merges_two_sessions(run):
    first = [
        make_query_row(1, '"a"', 0),
        make_query_row(2, "exit", 60),
        make_query_row(3, '"a"', 90.01),
        make_query_row(4, "q", 0, 2),
    ]
    second = [
        make_query_row(5, '"a"', 0, 2),
        make_query_row(6, '"a"', None),
        make_query_row(7, '"a"', 5, None),
    ]
    third = [first[1], make_query_row(8, '"a"', 30)]
    job = run(QuerySessions, [{QUERY_LOG: rows} for rows in (first, second, third)])
    assert_same_rows(
        job.result(),
        [
            (1, at(), at(minutes=60), 3, 1),
            (1, at(minutes=90.01), at(minutes=90.01), 1, 0),
            (2, at(), at(), 2, 1),
        ],
    )


def test_keeps_earliest_answer_regardless_of_arrival_order(run, saved_index):
    batches = [
        {
            QUERY_LOG: [
                make_query_row(1, '"whale"'),
                make_query_row(2, '"fish"'),
                make_query_row(3, '"seal"', user_id=None),
            ],
            FILE_CHANGES: [
                make_change_row(1, "7.txt", "whale fish", 9),
                make_change_row(2, "8.txt", "seal crab", 0),
            ],
        },
        {
            QUERY_LOG: [
                make_query_row(4, '"crab"', -1),
                make_query_row(5, '"crab"', -168 * 60 - 1),
            ]
        },
        {
            FILE_CHANGES: [
                make_change_row(3, "9.txt", "a whale", 2),
                make_change_row(4, "9.txt", "seal", 168),
            ]
        },
    ]
    assert_same_rows(
        run(LateAnswers, batches, saved_index).result(),
        [
            (1, 1, 3, "9.txt", at(hours=2)),
            (3, None, 4, "9.txt", at(days=7)),
            (4, 1, 2, "8.txt", at()),
        ],
    )


def test_keyed_table_reads_from_latest_full_snapshot(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fold_every=2)
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        table.write(create_df(spark, schema, rows), batch_id)
    (tmp_path / "0000000003-of-4").mkdir()

    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 3)])
    assert_same_rows(table.read(before=1), [("a", 1), ("b", 1)])
    assert not any("0000000000" in path for path in table.read().inputFiles())


def test_append_table_compacts_batch_directories(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "value int", fold_every=2)
    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        table.write(
            create_df(spark, "value int", [(batch_id,)]) if batch_id != 2 else None,
            batch_id,
        )
    assert_same_rows(table.read(), [(0,), (1,), (3,), (4,), (5,)])
    assert_same_rows(table.read_batch(3), [(3,)])
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_dirs == {"0000000003-of-4", "0000000005-of-2"}


@pytest.mark.parametrize("job_class", [AnswerQueries, QueryHealth, LateAnswers])
def test_repeated_searches_skip_index_lookup(
    spark, saved_index, tmp_path, monkeypatch, job_class
):
    tables = [QUERY_LOG, FILE_CHANGES] if job_class is LateAnswers else [QUERY_LOG]
    job = job_class(spark, str(tmp_path / "job"), saved_index)
    append_stream_file(
        tmp_path / FILE_CHANGES.name,
        FILE_CHANGES,
        [make_change_row(1, "7.txt", "whale", 9)],
    )
    for first_id in (1, 3):
        queries = [
            make_query_row(first_id, '"fish"'),
            make_query_row(first_id + 1, '"whale"'),
        ]
        append_stream_file(tmp_path / QUERY_LOG.name, QUERY_LOG, queries)
        streams = (
            table.read_stream(spark, str(tmp_path / table.name)) for table in tables
        )
        result = job.catch_up(*streams)
        monkeypatch.setattr(saved_index, "match", None)
        monkeypatch.setattr(saved_index, "vocabulary", None)
    assert result.count() == (1 if job_class is QueryHealth else 2)
    assert list((tmp_path / "job" / "checkpoint" / "state").rglob("*.changelog"))


def test_history_lookup_scans_only_matching_buckets(spark, tmp_path):
    schema = "search string, seen_in int"
    table = AppendTable(spark, str(tmp_path), schema, fold_every=2, file_rows=40)
    for batch_id in [0, 1, 2, 3, 3, 4]:
        rows = [(f"{batch_id} {n}", batch_id) for n in range(110)]
        table.write(create_df(spark, schema, rows).coalesce(1), batch_id)
    lookup_keys_df = snapshot(
        create_df(spark, "search string", [("0 7",), ("4 7",), ("new",)])
    )
    matched_df = table.read_matching(lookup_keys_df, 5)
    assert_same_rows(matched_df, [("0 7", 0), ("4 7", 4)])
    assert (
        sum(count_scanned_files(matched_df)) <= 5
        and sum(count_scanned_files(table.read())) > 32
    )
    assert table.read().count() == 550 and table.read_batch(3).count() == 110


def test_answer_queries_recovers_from_failure_during_history_bucketing(
    run, saved_index, tmp_path, monkeypatch
):
    table_factory = partial(AppendTable, fold_every=2, file_rows=2)
    monkeypatch.setattr("phrasewell.streaming.job.AppendTable", table_factory)
    texts = [
        ['"boot"', '"whale"'],
        ['"red"'],
        ['"boot"', '"whale"'],
        ['"red"', '"BOOT"'],
    ]
    batches = [
        [make_query_row(*query) for query in enumerate(batch_texts, 2 * n)]
        for n, batch_texts in enumerate(texts)
    ]
    job = run(AnswerQueries, [{QUERY_LOG: rows} for rows in batches], saved_index)
    expected = [('"boot"', "3.txt"), ('"red"', "1.txt"), ('"BOOT"', "3.txt")]
    assert_same_rows(job.result().select("query_text", "doc_id"), expected)
    expected_counts = [(0, 1), (1, 0), (2, 1), (4, 1), (5, 0), (6, 1), (7, 1)]
    assert_same_rows(job.queries().select("query_id", "n_matches"), expected_counts)
    assert list((tmp_path / "job" / "texts").glob("*-of-4/n_buckets=*"))

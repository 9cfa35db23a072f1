"""Test saving, reopening and updating an index."""

import re
from pathlib import Path

import pytest

from phrasewell import IndexStore, TextIndex, search_one, tokenize
from phrasewell.operators.searches import prepare_searches, filter_searchable
from phrasewell.sources.bucketed_tables import BucketedTable, write_bucketed
from phrasewell.sources.filesystem import Folder
from phrasewell.sources.tables import FILE_CHANGES
from tests.comparison import (
    assert_same_rows,
    count_scanned_files,
    physical_plan,
    collect_rows,
)
from tests.samples import at, create_df, create_text_index, create_queries_df

TEXTS = {
    "1.txt": "red fish",
    "2.txt": "blue fish",
    "3.txt": "old boot",
    "4.txt": "old fish",
}
CHANGES = [
    (1, "1.txt", "put", "green frog frog", at(hours=2), at(hours=2)),
    (2, "1.txt", "put", "too early", at(hours=1), at(hours=3)),
    (3, "2.txt", "delete", None, at(hours=4), at(hours=4)),
    (4, "3.txt", "put", "?!", at(hours=5), at(hours=5)),
    (5, "4.txt", "touch", None, at(hours=6), at(hours=6)),
    (6, "5.txt", "put", "new fish", at(hours=7), at(hours=7)),
    (7, "6.md", "put", "never indexed", at(hours=8), at(hours=8)),
]
CHANGED_TEXTS = {"1.txt": "green frog frog", "4.txt": "old fish", "5.txt": "new fish"}


@pytest.fixture(scope="module")
def original(spark):
    return create_text_index(spark, TEXTS)


@pytest.fixture
def store(spark, original, tmp_path):
    index_store = IndexStore(spark, str(tmp_path))
    index_store.save(original)
    return index_store


def collect_weights(index):
    return collect_rows(
        index.unit_weights().select("term", "doc_id", "tf", "idf", "unit_weight")
    )


def collect_doc_ids(store):
    return {row.doc_id for row in store.postings().collect()}


def test_save_overwrites_index_and_id_type(spark, store, tmp_path):
    notes_df = create_df(
        spark, "id bigint, body string", [(7, "only this"), (8, "that")]
    )
    store.save(TextIndex(tokenize(notes_df, "id", "body")))
    reopened = IndexStore(spark.newSession(), str(tmp_path)).open()
    assert_same_rows(search_one(reopened, '"only this"'), [(7, 1.0, 1)])
    assert len(store.unused_tables()) == 3


def test_interrupted_write_is_not_visible_to_readers(
    spark, original, store, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    uncommitted_store = IndexStore(spark, str(tmp_path / "other"))
    changes_df = create_df(spark, FILE_CHANGES.schema, CHANGES)
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_note", raise_interrupt)
        for write in (
            lambda: uncommitted_store.save(original),
            lambda: store.merge(changes_df),
        ):
            with pytest.raises(KeyboardInterrupt):
                write()

    with pytest.raises(FileNotFoundError):
        uncommitted_store.open()
    assert_same_rows(collect_weights(store.open()), collect_weights(original))
    store.merge(changes_df)
    assert collect_doc_ids(store) == set(CHANGED_TEXTS)


def test_merge_matches_full_rebuild_and_is_idempotent(spark, store, tmp_path):
    changes_df = create_df(spark, FILE_CHANGES.schema, CHANGES + CHANGES[:2])
    store.merge(changes_df)
    store.refresh()
    assert_same_rows(
        collect_weights(store.open()),
        collect_weights(create_text_index(spark, CHANGED_TEXTS)),
    )

    paths_before = sorted(Path(tmp_path).iterdir())
    store.merge(changes_df)
    store.refresh()
    assert sorted(Path(tmp_path).iterdir()) == paths_before


def test_late_arriving_put_does_not_restore_deleted_file_after_compaction(spark, store):
    store.merge(create_df(spark, FILE_CHANGES.schema, CHANGES))
    store.compact()
    late_changes = [
        (8, "2.txt", "put", "ghost", at(hours=3), at(days=9)),
        (9, "3.txt", "put", "back again", at(hours=5), at(days=9)),
    ]
    store.merge(create_df(spark, FILE_CHANGES.schema, late_changes))
    assert collect_doc_ids(store) == {*CHANGED_TEXTS, "3.txt"}


def test_merges_are_compacted_without_rewriting_base_table(spark, store, tmp_path):
    base_table = {Path(path).parent.name for path in store.postings().inputFiles()}
    compacting_store = IndexStore(spark, str(tmp_path), most_merges=2)
    for changes in (CHANGES[1:2], CHANGES[:3], CHANGES[3:]):
        compacting_store.merge(create_df(spark, FILE_CHANGES.schema, changes))

    tables = {Path(path).parent.name for path in store.postings().inputFiles()}
    assert len(tables) == 2 and base_table < tables
    assert_same_rows(
        store.open().postings(),
        collect_rows(create_text_index(spark, CHANGED_TEXTS).postings()),
    )


def test_two_writers_cannot_publish_same_manifest(spark, tmp_path):
    Folder(spark, str(tmp_path)).publish_note("manifest", "first")
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).publish_note("manifest", "second")
    assert (tmp_path / "manifest").read_text() == "first"


MANY_TEXTS = {f"{n}.txt": f"all w{n:04d} x{n % 100}" for n in range(3000)}


@pytest.fixture(scope="module")
def many_files(large_scale, tmp_path_factory):
    store = IndexStore(large_scale, str(tmp_path_factory.mktemp("many")), file_rows=100)
    store.save(create_text_index(large_scale, MANY_TEXTS))
    return store


@pytest.mark.parametrize(
    "words, n_matches, most_files",
    [
        (["w0100 x0"], 1, 3),
        ([f"w{n + 1000 * (n % 3):04d}" for n in range(8)], 8, 8),
        (["all", "a", "zz"], 3000, 33),
    ],
)
def test_search_scans_only_files_for_query_terms(
    many_files, words, n_matches, most_files
):
    index = many_files.open()
    queries_df = filter_searchable(
        create_queries_df(index.spark, [f'"{word}"' for word in words])
    )
    matches_df = index.match(prepare_searches(queries_df, index.vocabulary))
    assert matches_df.count() == n_matches
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", physical_plan(matches_df))
    assert (
        0
        < max(count_scanned_files(matches_df))
        <= most_files
        < sum(count_scanned_files(index.postings())) / 4
    )


def test_bucket_pruning_applies_with_many_query_terms(many_files):
    index = many_files.open()
    queries_df = filter_searchable(
        create_queries_df(index.spark, [f'"w{33 * n:04d}"' for n in range(90)])
    )
    matches_df = index.match(prepare_searches(queries_df, index.vocabulary))
    assert matches_df.count() == 90
    assert max(count_scanned_files(matches_df)) < sum(
        count_scanned_files(index.postings())
    )


def test_statistics_lookups_push_down_key_filters(many_files):
    index = many_files.open()
    for table, key, value in (
        (index.lengths, "doc_id", "7.txt"),
        (index.vocabulary, "term", "x7"),
    ):
        keys_df = create_df(index.spark, f"{key} string", [(value,)])
        pruned_df = table.around(keys_df).rows
        assert count_scanned_files(pruned_df) == [1] and collect_rows(
            pruned_df.select(key)
        ) == [(value,)]
        assert f"GreaterThanOrEqual({key},{value})" in physical_plan(pruned_df)
        assert table.around(keys_df.limit(0)).rows.count() == 0


def test_hot_key_is_written_by_multiple_tasks(session_with, tmp_path):
    spark = session_with({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    write_bucketed(
        skewed_df, str(tmp_path), ["key", "id"], 1_600_000, file_rows=100_000
    )
    table = BucketedTable(spark, "key bigint, id bigint", str(tmp_path))
    hot_key_df = table.around(create_df(spark, "key int", [(0,)]))
    assert hot_key_df.count() == 30_000 and table.rows.count() == 90_000
    assert sum(count_scanned_files(hot_key_df)) > 1


def test_index_supports_tables_with_different_bucket_counts(large_scale, tmp_path):
    store = IndexStore(large_scale, str(tmp_path), file_rows=2)
    store.save_postings(create_text_index(large_scale, TEXTS).postings())
    store.merge(create_df(large_scale, FILE_CHANGES.schema, CHANGES))
    revision = store.revision()
    store.merge(create_df(large_scale, FILE_CHANGES.schema, CHANGES[1:3]))
    assert store.revision() == revision
    assert len({path.name for path in tmp_path.glob("postings-*/n_buckets=*")}) == 2

    expected = collect_rows(
        search_one(create_text_index(large_scale, CHANGED_TEXTS), '"fish"')
    )
    assert_same_rows(search_one(store.open(), '"fish"'), expected)
    store.compact()
    assert collect_doc_ids(store) == set(CHANGED_TEXTS)

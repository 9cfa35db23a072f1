"""Tests for reading folders of text files from local and remote storage."""

import json
import uuid

import pytest

from phrasewell import read_text_folder
from phrasewell.sources import text_folder
from phrasewell.sources.filesystem import Folder, get_arrow_options, arrow_storage
from tests.comparison import assert_same_rows
from tests.samples import VERSES, write_text_files, read_text

VERSE_INDEX = """\
angels doc7: 1; doc8: 1; doc9: 1
antony doc1: 1; doc2: 1; doc6: 1
brutus doc1: 2; doc2: 2; doc4: 1
caeser doc1: 3; doc2: 3; doc4: 2; doc5: 1; doc6: 2
calpurnia doc2: 4
cleopatra doc1: 4
fear doc10: 2; doc7: 3; doc8: 3
fools doc10: 1; doc7: 2; doc8: 2; doc9: 2
in doc10: 3; doc7: 4; doc8: 4; doc9: 3
mercy doc1: 5; doc3: 1; doc4: 3; doc5: 2; doc6: 3
rush doc10: 4; doc7: 5; doc8: 5; doc9: 4
to doc10: 5; doc7: 6; doc8: 6; doc9: 5
tread doc10: 6; doc7: 7; doc8: 7; doc9: 6
where doc10: 7; doc7: 8; doc8: 8; doc9: 7
worser doc1: 6; doc3: 2; doc4: 4; doc5: 3
"""

# Skewed corpus: all 60 documents contain "hot", alongside low-frequency terms.
SKEWED_TEXTS = {
    f"{n:02d}.txt": f"a{n % 7} hot m{n} hot {'warm' * (n % 2)} z" for n in range(60)
}


@pytest.fixture
def remote(session_with, tmp_path):
    """Return a session and a ViewFS URI that resolves to `tmp_path` only with its config."""
    mount_table = uuid.uuid4().hex
    session = session_with(
        {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    )
    return session, f"viewfs://{mount_table}/data"


@pytest.fixture(params=["mounted", "remote"])
def either_storage(request, spark, tmp_path, remote):
    return remote if request.param == "remote" else (spark, str(tmp_path))


def test_reads_only_top_level_text_files_and_preserves_names(either_storage, tmp_path):
    included = [
        "1.txt",
        "2 (1)+%20.txt",
        "[3]{a,b}*?#.txt",
        "_4.txt",
        ".5.txt",
        "6:7.txt",
    ]
    included += ["ß=\\.txt"]
    ignored = [
        "8.md",
        "9.TXT",
        "_9.md",
        "1.txt.bak",
        "old/1.txt",
        "a=1/2.txt",
        "sub.txt/3.txt",
    ]
    texts = {name: f"é\r\n{name}" for name in included + ignored} | {"0.txt": ""}
    write_text_files(tmp_path / "in [1]", texts)
    spark, base_path = either_storage
    result_df = read_text_folder(spark, f"{base_path}/in [1]", page_names=3)
    assert_same_rows(result_df, [(name, texts[name]) for name in [*included, "0.txt"]])


def test_remote_listing_is_paginated_lazily(remote, tmp_path, monkeypatch):
    write_text_files(tmp_path, VERSES)
    (tmp_path / "none").mkdir()
    listed_files, page_sizes = [], []
    files_ending = Folder.files_ending
    read_page = text_folder._read_page

    def files_ending_spy(folder, suffix):
        return (
            listed_files.append(file) or file for file in files_ending(folder, suffix)
        )

    def read_page_spy(*args):
        page_sizes.append(len(listed_files) - sum(page_sizes))
        return read_page(*args)

    monkeypatch.setattr(Folder, "files_ending", files_ending_spy)
    monkeypatch.setattr(text_folder, "_read_page", read_page_spy)
    spark, base_path = remote
    assert_same_rows(read_text_folder(spark, base_path, page_names=4), VERSES.items())
    assert page_sizes == [4, 4, 2]
    assert read_text_folder(spark, f"{base_path}/none").count() == 0


def test_arrow_filesystem_uses_session_s3a_config(session_with):
    # The credentials and endpoint are fake; no network requests are made.
    settings = {
        "access.key": "common",
        "bucket.texts.access.key": "own",
        "secret.key": "made-up",
    }
    settings |= {"endpoint": "https://store.invalid", "endpoint.region": "eu-west-1"}
    spark = session_with({f"fs.s3a.{name}": value for name, value in settings.items()})
    options = get_arrow_options(spark, "s3a://texts/a b")
    assert (
        options["access_key"] == "own"
        and options["endpoint_override"] == settings["endpoint"]
    )
    assert get_arrow_options(spark, "s3a://other")["access_key"] == "common"
    filesystem, path = arrow_storage("s3a://texts/a b", **options)
    assert (filesystem.region, path) == ("eu-west-1", "texts/a b")


def test_does_not_recurse_into_subfolders(spark, tmp_path):
    folder = write_text_files(tmp_path, {"1.txt": "top", "old/2.txt": "below"})
    for name in ("up", "again"):
        (tmp_path / "old" / name).symlink_to(tmp_path)
    assert_same_rows(read_text_folder(spark, folder), [("1.txt", "top")])


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_text_folder(spark, str(tmp_path / "absent"))

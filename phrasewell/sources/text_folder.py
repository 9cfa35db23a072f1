"""Read a directory of text files into a DataFrame with one row per file.

Spark's built-in file sources keep the full directory listing in memory, traverse every
subdirectory, skip names starting with "_" or ".", and cannot open names containing ":". This module
instead lists the top level one page at a time and distributes the file reads across tasks.

Storage that is not locally mounted is listed through Hadoop with the session's settings and read
by Spark. Only files whose names Spark does not support fall back to PyArrow on the executors.
"""

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell import session
from phrasewell.functions.names import TEXT_SUFFIX
from phrasewell.scale.snapshots import checkpoint, snapshot
from phrasewell.sources.filesystem import Folder, Opener, literal_path
from phrasewell.sources.tables import read_table

_TASK_BYTES = 128 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024
_BYTES_PER_BATCH = 4 * 1024 * 1024
_LISTING_SCHEMA = "file_name string, size long"
_CONTENTS_SCHEMA = "file_name string, content binary"
_SPARK_UNSUPPORTED_NAME_PATTERN = re.compile(r"\A[_.]|:")
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# One page of a directory listing, as (file name, size) pairs.
Page = list[tuple[str, int]]


def read_text_folder(
    spark: SparkSession, path: str, page_names: int = 50_000
) -> DataFrame:
    """Read each top-level ``.txt`` file in a directory as one ``(file_name, file_text)`` row.

    File names are preserved exactly. Files are decoded as UTF-8; invalid bytes become U+FFFD, which
    separates tokens like any other punctuation. ``page_names`` is the listing's page size.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {folder.path}")
    session.prepare(spark)
    if folder.is_mounted:
        trigger_df = spark.range(1, numPartitions=1)
        listing_df = trigger_df.mapInArrow(
            partial(_list_mounted_files, folder.opener(), page_names), _LISTING_SCHEMA
        )
        files_df = _read_in_tasks(listing_df, folder)
    else:
        pages = _paginate(folder.files_ending(TEXT_SUFFIX), page_names)
        page_dfs = [checkpoint(_read_page(spark, folder, page)) for page in pages]
        files_df = reduce(
            DataFrame.union, page_dfs, read_table(spark, _CONTENTS_SCHEMA)
        )
    file_text = F.make_valid_utf8(F.col("content").cast("string"))
    return files_df.select("file_name", file_text.alias("file_text"))


def _paginate(files: Iterator[tuple[str, int]], page_names: int) -> Iterator[Page]:
    while page := list(islice(files, page_names)):
        yield page


def _to_arrow_table(page: Page) -> pa.Table:
    return pa.table(list(zip(*page)), ["file_name", "size"])


def _list_mounted_files(
    open_folder: Opener, page_names: int, triggers: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _, root = open_folder()
    for _ in triggers:
        entries = (
            entry for entry in os.scandir(root) if entry.name.endswith(TEXT_SUFFIX)
        )
        files = (
            (entry.name, entry.stat().st_size) for entry in entries if entry.is_file()
        )
        for page in _paginate(files, page_names):
            yield from _to_arrow_table(page).to_batches()


def _read_page(spark: SparkSession, folder: Folder, page: Page) -> DataFrame:
    supported_files = []
    unsupported_files = []
    empty_files = []
    for name, size in page:
        group = (
            unsupported_files
            if _SPARK_UNSUPPORTED_NAME_PATTERN.search(name)
            else supported_files
        )
        (group if size else empty_files).append((name, size))
    dfs = []
    if supported_files:
        dfs.append(
            _read_with_spark(
                spark, [f"{folder.path}/{name}" for name, _ in supported_files]
            )
        )
    if unsupported_files:
        dfs.append(
            _read_in_tasks(
                spark.createDataFrame(_to_arrow_table(unsupported_files)), folder
            )
        )
    if empty_files:
        dfs.append(
            spark.createDataFrame(_to_arrow_table(empty_files)).select(
                "file_name", F.lit(b"")
            )
        )
    return reduce(DataFrame.union, dfs)


def _read_with_spark(spark: SparkSession, paths: list[str]) -> DataFrame:
    # Cap listing parallelism; by default Spark would launch one task per path.
    n_tasks = str(spark.sparkContext.defaultParallelism)
    with session.default_settings(spark, {_LISTING_PARALLELISM_SETTING: n_tasks}):
        files_df = spark.read.format("binaryFile").load(
            [literal_path(path) for path in paths]
        )
    return files_df.select(F.substring_index("path", "/", -1), "content")


def _read_in_tasks(listing_df: DataFrame, folder: Folder) -> DataFrame:
    read_cost = F.zeroifnull(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES))
    listing_snapshot = snapshot(listing_df, bulk=True, cost=read_cost)
    n_partitions = math.ceil(listing_snapshot.totals["cost"] / _TASK_BYTES)
    n_partitions = max(
        n_partitions, listing_df.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_df = listing_snapshot.rows.repartition(n_partitions, "file_name")
    return partitioned_df.mapInArrow(
        partial(_read_file_batches, folder.opener()), _CONTENTS_SCHEMA
    )


def _read_file_batches(
    open_folder: Opener, listed: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_folder()
    records, batch_bytes = [], 0
    for name in (name for batch in listed for name in batch["file_name"].to_pylist()):
        with filesystem.open_input_file(f"{root}/{name}") as file:
            records.append({"file_name": name, "content": file.read()})
        batch_bytes += len(records[-1]["content"]) + len(name)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records)
            records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)

"""Index storage: Parquet tables under one directory, tracked by versioned manifests.

Tables are immutable and never deleted. A save or merge writes new tables and then atomically
commits the next manifest, so readers see either the old index or the new one, never a partial
write. Only one writer is supported at a time.

Tables are hash-partitioned by term or document, so Spark scans only the buckets that contain a
query's terms.
"""

import json
import uuid
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.operators import documents
from phrasewell.operators.changes import (
    filter_indexable_puts,
    get_latest_changes,
    get_latest_per_key,
)
from phrasewell.operators.index import Index, PostingsIndex
from phrasewell.scale.concurrency import run_concurrently
from phrasewell.scale.snapshots import checkpoint, with_merge_hint, snapshot
from phrasewell.sources.bucketed_tables import (
    BucketedSnapshot,
    BucketedTable,
    write_bucketed,
)
from phrasewell.sources.filesystem import Folder

Manifest = dict[str, Any]
TableEntry = dict[str, str]
# A DataFrame to write and its estimated row count.
SizedDataFrame = tuple[DataFrame, int]

# Used to estimate the posting count of text that has not been tokenized yet.
BYTES_PER_POSTING = 8

# A posting's change_id identifies the put that produced it, or is null for the initial load.
# The versions table records applied puts and deletes, which supersede a file's older changes.
_SCHEMAS = {
    "postings": "term string, doc_id {id}, tf bigint, positions array<int>, change_id bigint",
    "versions": "doc_id {id}, changed_at timestamp, change_id bigint",
    "terms": "term string, df bigint, n_occurrences bigint, idf double",
    "documents": "doc_id {id}, n_tokens bigint, doc_length double, doc_no bigint",
}
_SORT_KEYS = {
    "postings": ["term", "doc_id"],
    "versions": ["doc_id"],
    "terms": ["term"],
    "documents": ["doc_id"],
}
_MANIFEST_GLOB = "manifest-*.json"
_EMPTY_STATISTICS: Manifest = {"terms": [], "documents": [], "statistics": {}}


class IndexStore:
    """An index persisted in a directory.

    Once there are more than ``most_merges`` delta tables, they are compacted into one. The large
    base table is only rewritten by `compact`. Each file has at most ``file_rows`` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        most_merges: int = 50,
        file_rows: int = 10_000_000,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._most_merges = most_merges
        self._file_rows = file_rows

    def exists(self) -> bool:
        """Return whether the directory contains a committed index."""
        return self._folder.last_name(_MANIFEST_GLOB) is not None

    def save(self, index: Index) -> None:
        """Save an index and its statistics, replacing any existing index."""
        sized_postings = index.postings(), index.n_postings
        manifest, statistics = run_concurrently(
            self._spark,
            lambda: self._new_manifest(*sized_postings),
            lambda: self._write_statistics(index),
        )
        self._publish(manifest | statistics)

    def save_postings(
        self, postings_df: DataFrame, estimated_rows: int | None = None
    ) -> None:
        """Save only the postings, for an index whose statistics are about to be invalidated.

        Pass ``estimated_rows`` to avoid counting the postings.
        """
        self._publish(
            self._new_manifest(
                postings_df,
                postings_df.count() if estimated_rows is None else estimated_rows,
            )
        )

    def open(self) -> PostingsIndex:
        """Open the current index. Missing statistics are computed lazily."""
        manifest, snapshots = self._manifest(), {}
        for kind, metrics in manifest["statistics"].items():
            table = self._table(manifest, kind)
            snapshots[kind] = BucketedSnapshot(table.rows, **metrics, table=table)
        postings = self._table(manifest, "postings")
        filter_live = self._live_filter(manifest)
        return PostingsIndex(
            filter_live(postings.rows),
            snapshots.get("terms"),
            snapshots.get("documents"),
            lambda terms_df: filter_live(postings.around(terms_df)),
        )

    def postings(self) -> DataFrame:
        """Return the live postings, each with the ``change_id`` that produced it, if any."""
        return self._live_postings(self._manifest())

    def versions(self) -> DataFrame:
        """Return ``(doc_id, changed_at, change_id)`` of each file's last applied put or delete."""
        return self._current_versions(self._manifest())

    def revision(self) -> int:
        """Return the current manifest number, which increases with every commit."""
        return self._manifest()["number"]

    def merge(self, changes_df: DataFrame) -> None:
        """Apply puts (upserts) and deletes, writing postings only for the changed files.

        Changes no newer than a file's last applied change are ignored, so late, duplicate and
        retried changes are safe. Stored statistics are invalidated until `refresh` is called.
        """
        manifest = self._manifest()
        text_bytes = F.zeroifnull(F.sum(F.octet_length("file_text")))
        new_changes = snapshot(
            self._newer(get_latest_changes(changes_df), manifest),
            bulk=True,
            text=text_bytes,
        )
        if not new_changes.n_rows:
            return
        tokenized_df = documents.tokenize_files(
            filter_indexable_puts(new_changes.rows), keep=["change_id"]
        )
        versions_df = new_changes.rows.selectExpr(
            "file_name AS doc_id", "changed_at", "change_id"
        )
        new_entries = self._write_each(
            postings=(
                documents.postings(tokenized_df),
                new_changes.totals["text"] // BYTES_PER_POSTING,
            ),
            versions=(versions_df, new_changes.n_rows),
        )
        manifest |= {
            kind: manifest[kind] + entries for kind, entries in new_entries.items()
        }
        if len(manifest["versions"]) > self._most_merges:
            manifest = self._rewritten(manifest, n_kept=1)
        self._publish(manifest | _EMPTY_STATISTICS)

    def refresh(self) -> None:
        """Recompute and store IDF and document lengths from the postings, if they are stale."""
        manifest = self._manifest()
        if not manifest["statistics"]:
            index = PostingsIndex(self._live_postings(manifest))
            self._publish(manifest | self._write_statistics(index))

    def compact(self) -> None:
        """Rewrite all live postings as one table, dropping superseded postings."""
        self._publish(self._rewritten(self._manifest(), n_kept=0))

    def unused_tables(self) -> list[str]:
        """Return paths of unreferenced tables, safe to delete once no job reads an older index."""
        manifest = self._manifest()
        referenced_names = {
            entry["name"] for kind in _SCHEMAS for entry in manifest[kind]
        }
        table_names = (
            name
            for name in self._folder.finished_tables()
            if name.split("-")[0] in _SCHEMAS
        )
        return [
            self._path(name) for name in table_names if name not in referenced_names
        ]

    def _rewritten(self, manifest: Manifest, n_kept: int) -> Manifest:
        """Compact the versions, and postings tables after the first ``n_kept``, into one each."""
        retained_entries = manifest["postings"][:n_kept]
        to_compact = manifest | {"postings": manifest["postings"][n_kept:]}
        compacted_entries = self._write_each(
            postings=(
                self._live_postings(to_compact),
                self._table(to_compact, "postings").rows.count(),
            ),
            versions=(
                self._current_versions(to_compact),
                self._table(to_compact, "versions").rows.count(),
            ),
        )
        return (
            manifest
            | compacted_entries
            | {"postings": retained_entries + compacted_entries["postings"]}
        )

    def _current_versions(self, manifest: Manifest) -> DataFrame:
        return get_latest_per_key(self._table(manifest, "versions").rows, "doc_id")

    def _live_postings(self, manifest: Manifest) -> DataFrame:
        return self._live_filter(manifest)(self._table(manifest, "postings").rows)

    def _live_filter(self, manifest: Manifest) -> Callable[[DataFrame], DataFrame]:
        if not manifest["versions"]:
            return lambda postings_df: postings_df
        versions_df = self._current_versions(manifest)
        current_ids = snapshot(
            versions_df.select("doc_id", F.col("change_id").alias("current_id"))
        )
        is_live = F.col("change_id").eqNullSafe(F.col("current_id"))

        def filter_live(postings_df: DataFrame) -> DataFrame:
            joined_df = postings_df.join(current_ids.lookup, "doc_id", "left")
            return joined_df.filter(is_live).select(*postings_df.columns)

        return filter_live

    def _newer(self, latest_changes_df: DataFrame, manifest: Manifest) -> DataFrame:
        if not manifest["versions"]:
            return latest_changes_df
        checkpointed_df = checkpoint(latest_changes_df)
        changed_doc_ids = snapshot(
            checkpointed_df.select(F.col("file_name").alias("doc_id"))
        )
        last_applied_df = (
            self._table(manifest, "versions")
            .around(changed_doc_ids.rows)
            .join(changed_doc_ids.lookup, "doc_id", "left_semi")
            .groupBy(F.col("doc_id").alias("file_name"))
            .agg(F.max(F.struct("changed_at", "change_id")).alias("applied"))
        )
        is_newer = F.isnull("applied") | (
            F.struct("changed_at", "change_id") > F.col("applied")
        )
        return (
            checkpointed_df.join(with_merge_hint(last_applied_df), "file_name", "left")
            .filter(is_newer)
            .drop("applied")
        )

    def _new_manifest(self, postings_df: DataFrame, estimated_rows: int) -> Manifest:
        base_df = postings_df.withColumn("change_id", F.lit(None).cast("long"))
        return {
            "number": self.revision() if self.exists() else 0,
            "id_type": postings_df.schema["doc_id"].dataType.simpleString(),
            "postings": [self._write("postings", base_df, estimated_rows)],
            "versions": [],
        } | _EMPTY_STATISTICS

    def _write_statistics(self, index: Index) -> Manifest:
        tables = {"terms": index.vocabulary, "documents": index.lengths}
        metrics = {
            kind: {
                "n_rows": table.n_rows,
                "n_bytes": table.n_bytes,
                "totals": table.totals,
            }
            for kind, table in tables.items()
        }
        sized_dfs = {kind: (table.rows, table.n_rows) for kind, table in tables.items()}
        return self._write_each(**sized_dfs) | {"statistics": metrics}

    def _write_each(self, **tables: SizedDataFrame) -> Manifest:
        write_jobs = (
            partial(self._write, kind, *table) for kind, table in tables.items()
        )
        return {
            kind: [entry]
            for kind, entry in zip(tables, run_concurrently(self._spark, *write_jobs))
        }

    def _write(self, kind: str, df: DataFrame, estimated_rows: int) -> TableEntry:
        name = f"{kind}-{uuid.uuid4().hex}"
        write_bucketed(
            df, self._path(name), _SORT_KEYS[kind], estimated_rows, self._file_rows
        )
        return {"name": name}

    def _table(self, manifest: Manifest, kind: str) -> BucketedTable:
        schema = _SCHEMAS[kind].format(id=manifest["id_type"])
        paths = (self._path(entry["name"]) for entry in manifest[kind])
        return BucketedTable(self._spark, schema, *paths)

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def _manifest(self) -> Manifest:
        name = self._folder.last_name(_MANIFEST_GLOB)
        if name is None:
            raise FileNotFoundError(
                f"No complete index has been saved in {self._folder.path}"
            )
        return json.loads(self._folder.read_note(name))

    def _publish(self, manifest: Manifest) -> None:
        """Commit ``manifest`` as the next revision. Fails if another writer committed it first."""
        next_revision = manifest["number"] + 1
        content = json.dumps(manifest | {"number": next_revision})
        self._folder.publish_note(f"manifest-{next_revision:010d}.json", content)

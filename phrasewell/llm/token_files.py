"""Token ids stored as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A dataset is a folder of ``.arrows`` files and a Parquet table, ``manifest``, that lists them in
order. Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``documents``: the ``doc_id`` and ``end`` position of each document that ends in the sequence.

Each task attempt writes to a unique file name and the manifest is written last, so files from
failed or duplicate attempts are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell import session
from phrasewell.llm.batches import slice_by_bytes
from phrasewell.llm.corpus import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    select_with_key,
    text_or_empty,
)
from phrasewell.llm.tokenizer import encoder_for
from phrasewell.scale.ranking import with_running_totals
from phrasewell.scale.snapshots import checkpoint
from phrasewell.sources.filesystem import Folder, arrow_storage
from phrasewell.sources.tables import read_table

_FILES_SCHEMA = "shard long, file string, n_sequences long, n_tokens long"
_MANIFEST_SCHEMA = f"{_FILES_SCHEMA}, first_sequence long, first_token long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TEXT_BYTES_PER_BATCH = 2**22


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the tokens in ascending document id order.

    Returns the manifest. ``folder`` must be accessible to both Spark and pyarrow from every
    executor, and must not already contain a manifest. Files from an aborted run are ignored.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as
    needed. Null ids sort last, texts with the same id are ordered by hash, and duplicate rows
    are preserved. Empty input produces an empty manifest.
    """
    if sequence_length < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "sequence_length must be positive, and end_id an unsigned 32-bit number"
        )
    folder = Folder(docs.sparkSession, folder).path
    manifest_folder = Folder(docs.sparkSession, f"{folder}/manifest")
    if manifest_folder.exists():
        raise FileExistsError(f"{folder} already holds a dataset")
    writer = _ShardWriter(folder, tokenizer_path, end_id, sequence_length)
    texts = select_with_key(docs, id_col, text_col, text=text_or_empty(text_col))
    sorted_texts = texts.repartitionByRange(*KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS
    )
    files = checkpoint(sorted_texts.mapInArrow(writer.write, _FILES_SCHEMA))
    sizes = {"first_sequence": F.col("n_sequences"), "first_token": F.col("n_tokens")}
    totals = with_running_totals(files, ["shard"], **sizes)
    manifest = totals.withColumns(
        {name: F.col(name) - size for name, size in sizes.items()}
    )
    manifest.write.parquet(manifest_folder.path)
    return read_table(docs.sparkSession, _MANIFEST_SCHEMA, manifest_folder.path)


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the dataset, excluding padding. ``ids`` holds the
    token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    session.prepare(spark)
    folder = Folder(spark, folder).path
    manifest = read_table(spark, _MANIFEST_SCHEMA, f"{folder}/manifest")
    manifest_by_shard = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    return manifest_by_shard.mapInArrow(
        partial(_read_documents, folder), _DOCUMENTS_SCHEMA
    )


def open_sequences(path: str) -> pa.Table:
    """Read one file's sequences. Local files are memory-mapped for zero-copy random access."""
    return _open(path).read_all()


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    tokenizer_path: str
    end_id: int
    length: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = self._sequences(batches)
        first_batch = next(sequences, None)
        if first_batch is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.arrows"
        entry = {"shard": shard, "file": file_name, "n_sequences": 0, "n_tokens": 0}
        filesystem, folder = arrow_storage(self.folder)
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(f"{folder}/{file_name}") as sink:
            with pa.ipc.new_stream(sink, first_batch.schema) as stream:
                for batch in chain([first_batch], sequences):
                    stream.write_batch(batch)
                    entry["n_sequences"] += len(batch)
                    entry["n_tokens"] += batch["attention_mask"].values.true_count
        yield pa.RecordBatch.from_pylist([entry])

    def _sequences(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(self.tokenizer_path)
        pending_ids = np.empty(
            0, np.promote_types(encoder.id_type, np.min_scalar_type(self.end_id))
        )
        doc_ids = ends = np.empty(0, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids, offsets = encoder.encode_texts(batch["text"][chunk])
                terminated_ids = np.insert(
                    ids.astype(pending_ids.dtype, copy=False), offsets[1:], self.end_id
                )
                ends = np.append(
                    ends, len(pending_ids) + offsets[1:] + np.arange(1, len(offsets))
                )
                doc_ids = np.append(doc_ids, batch["doc"][chunk].to_numpy())
                pending_ids = np.append(pending_ids, terminated_ids)
                if flush_size := len(pending_ids) // self.length * self.length:
                    is_complete = ends <= flush_size
                    yield self._batch(
                        pending_ids[:flush_size],
                        doc_ids[is_complete],
                        ends[is_complete],
                    )
                    pending_ids = pending_ids[flush_size:]
                    doc_ids = doc_ids[~is_complete]
                    ends = ends[~is_complete] - flush_size
        if len(pending_ids):
            yield self._batch(pending_ids, doc_ids, ends)

    def _batch(
        self, ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        padding = (0, -len(ids) % self.length)
        padded = np.pad(ids, padding)
        mask = np.pad(np.ones(len(ids), bool), padding)
        positions = ((ends - 1) % self.length + 1).astype(np.int32)
        documents = pa.StructArray.from_arrays(
            [pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL), positions],
            ["doc_id", "end"],
        )
        list_offsets = np.searchsorted(
            ends, np.arange(0, len(padded) + 1, self.length), "right"
        )
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(
                    pa.array(padded), self.length
                ),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    pa.array(mask), self.length
                ),
                "documents": pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), documents
                ),
            }
        )


def _read_documents(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        pending_ids = np.empty(0, "<u4")
        start = entry["first_token"]
        for batch in _open(f"{folder}/{entry['file']}"):
            doc_ids, positions = batch["documents"].flatten().flatten()
            row_idx = batch["documents"].value_parent_indices().to_numpy()
            ends = (
                len(pending_ids)
                + row_idx * batch["input_ids"].type.list_size
                + positions.to_numpy()
            )
            offsets = np.append(0, ends)
            n_tokens = batch["attention_mask"].values.true_count
            pending_ids = np.append(
                pending_ids, batch["input_ids"].values.to_numpy()[:n_tokens]
            )
            buffers = [
                None,
                pa.py_buffer(offsets * pending_ids.itemsize),
                pa.py_buffer(pending_ids),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).cast(
                pa.binary()
            )
            columns = [doc_ids, start + offsets[:-1], np.diff(offsets), ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            pending_ids = pending_ids[offsets[-1] :]
            start = start + offsets[-1]


def _open(path: str) -> pa.RecordBatchStreamReader:
    filesystem, fs_path = arrow_storage(path)
    if isinstance(filesystem, pa.fs.LocalFileSystem):
        return pa.ipc.open_stream(pa.memory_map(fs_path))
    return pa.ipc.open_stream(filesystem.open_input_stream(fs_path))

"""Near-duplicate document detection using SimHash and a Gray-order hierarchical index.

Fingerprints are deduplicated first, then partitioned into cells of bounded size so that every
close pair shares a cell. Each task indexes its cells and returns a spanning forest of its matches
rather than all pairs, and Spark merges the forests into connected components.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from phrasewell.llm.batches import make_text_udf, rebatch_by_key
from phrasewell.llm.corpus import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    bytes_or_empty,
    select_with_key,
    unpack_row_struct,
    row_struct,
)
from phrasewell.llm.gray_index import GrayIndex
from phrasewell.llm.hamming import assign_pigeonhole_cells
from phrasewell.scale.components import connected_components
from phrasewell.scale.scratch import scratch_tables
from phrasewell.scale.snapshots import checkpoint, with_merge_hint, snapshot

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_BYTE_BIN_OFFSETS = 256 * np.arange(8, dtype=np.uint16)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a 64-bit SimHash: the bitwise strict majority of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lower-cased. Repeated shingles count each
    time. A text shorter than a shingle is treated as one shingle, and a text with no words gives 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_BIN_OFFSETS
    bit_counts = (
        np.bincount(bins.ravel(), minlength=8 * 256).reshape(8, 256) @ _BYTE_TO_BITS
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_capacity: int = 50_000,
) -> DataFrame:
    """Add each text's `simhash` as a signed ``fingerprint``, and its ``component_id``.

    Fingerprints match if they differ in at most ``max_distance`` bits. Each connected component is
    labelled with its smallest id, or null if it has none. Null texts and texts with no words get
    fingerprint 0, which matches like any other. Every row is returned, including duplicates, and
    empty input gives empty output. ``cell_capacity`` limits the size of each index and does not
    affect the result.
    """
    groups = _compute_groups(
        docs, id_col, text_col, shingle_words, max_distance, cell_capacity
    )
    rows = select_with_key(docs, id_col, text_col, row=row_struct()).join(
        with_merge_hint(groups), KEY_COLUMNS
    )
    component_id = F.nullif(F.col("leader.doc"), F.lit(NULL_ID_SENTINEL))
    return unpack_row_struct(
        rows, fingerprint=F.col("fingerprint"), component_id=component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_capacity: int = 50_000,
) -> DataFrame:
    """Keep one row with the smallest id from each group found by `group_near_duplicates`."""
    groups = _compute_groups(
        docs, id_col, text_col, shingle_words, max_distance, cell_capacity
    )
    leaders = groups.filter(F.struct(*KEY_COLUMNS) == F.col("leader"))
    rows = select_with_key(docs, id_col, text_col, row=row_struct())
    deduplicated = rows.join(
        with_merge_hint(leaders.filter("n_rows = 1")), KEY_COLUMNS, "left_semi"
    )
    duplicate_keys = snapshot(leaders.filter("n_rows > 1").select(*KEY_COLUMNS))
    if duplicate_keys.n_rows:
        deduplicated = deduplicated.union(
            rows.join(duplicate_keys.lookup, KEY_COLUMNS, "left_semi").dropDuplicates(
                KEY_COLUMNS
            )
        )
    return unpack_row_struct(deduplicated)


def _compute_groups(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    distance: int,
    capacity: int,
) -> DataFrame:
    """Return each distinct key with its ``n_rows``, ``fingerprint`` and group ``leader`` key."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint_udf = make_text_udf(
        partial(_compute_fingerprints, shingle_words), "long"
    )
    texts = select_with_key(docs, id_col, text_col, data=bytes_or_empty(text_col))
    with scratch_tables(docs.sparkSession) as store:
        hashed = texts.select(
            *KEY_COLUMNS, fingerprint_udf("data").alias("fingerprint")
        )
        fingerprints = store(
            hashed.groupBy(*KEY_COLUMNS, "fingerprint").agg(
                F.count("*").alias("n_rows")
            )
        )
        distinct_fingerprints = store(fingerprints.select("fingerprint").distinct())
        cells = assign_pigeonhole_cells(
            distinct_fingerprints, distance, capacity, store
        )
        by_cell = cells.repartition("cell").sortWithinPartitions("cell")
        edges = by_cell.mapInArrow(
            partial(_find_spanning_edges, distance), "a long, b long"
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled = fingerprints.join(with_merge_hint(components), "fingerprint", "left")
        members = store(
            labelled.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        leaders = store(
            members.groupBy("component").agg(
                F.min(F.struct(*KEY_COLUMNS)).alias("leader")
            )
        )
        return checkpoint(
            members.join(with_merge_hint(leaders), "component").drop("component")
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    unsigned = np.array(
        [simhash(text, shingle_words) for text in texts.to_pylist()], np.uint64
    )
    return pa.array(unsigned.view(np.int64))


def _find_spanning_edges(
    distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_key(batches, "cell"):
        index = GrayIndex(cells["fingerprint"].to_numpy().view(np.uint64))
        signed = index.fingerprints.view(np.int64)
        roots = signed[_find_component_roots(len(signed), index.close_pairs(distance))]
        yield pa.record_batch(
            {"a": signed[signed != roots], "b": roots[signed != roots]}
        )


def _find_component_roots(
    n_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using union-find."""
    roots = np.arange(n_nodes)
    for a, b in edges:
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots

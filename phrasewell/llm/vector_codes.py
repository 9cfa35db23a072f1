"""Product quantisation: encode each vector as one byte per subvector.

Each subspace has a codebook, trained on all vectors with Lloyd's algorithm in integer arithmetic
so the result does not depend on partitioning. Each iteration is one pass that rewrites the vectors
with their assignments and bounds to shared storage; only per-task sums are shuffled, and only the
codebooks reach the driver. `phrasewell.llm.code_bounds` prunes most nearest-centroid searches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasewell.llm.batches import make_batch_udf, flatten_bytes
from phrasewell.llm.code_bounds import Bounds, cast_to_exact_dtype, squared_distances
from phrasewell.llm.corpus import (
    with_derived_columns,
    quoted_col,
    unpack_row_struct,
    row_struct,
    drop_struct_field,
)
from phrasewell.scale.scratch import scratch_tables
from phrasewell.scale.snapshots import checkpoint

_BOUNDS_SCHEMA = (
    "entries array<bigint>, upper array<double>, upper_round array<bigint>,"
    " lower array<double>, lower_round array<bigint>"
)
_TALLY_SCHEMA = "tally array<decimal(38, 0)>"


@dataclass(frozen=True)
class CompressedVectors:
    """Encoded ``rows`` and ``codebooks`` (subspace, centroid, dimension), multiplied by ``scale``.

    ``n_rescans`` counts the subvectors that needed a full codebook scan in each assignment step.
    """

    rows: DataFrame
    codebooks: np.ndarray
    scale: int
    n_rescans: list[int]


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
    scale: int = 4096,
) -> CompressedVectors:
    """Replace each vector with its ``code`` and squared reconstruction ``error``.

    Each component x becomes floor(``scale`` * x), limited to the 64-bit range. Codebooks are
    initialised from the rows with the smallest ids. Each iteration assigns every subvector to its
    nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid
    to the floor of its mean. A final assignment gives the codes. ``error`` is null on 64-bit overflow.

    Rows whose vector is null or has a null or non-finite component are dropped. Remaining rows
    keep their other columns, and vectors are zero-padded to a common length divisible by
    ``n_parts``. Null ids sort last, equal ids are ordered by vector, and duplicate rows all count.
    Fewer than ``n_entries`` rows give smaller codebooks, and empty input gives empty codebooks.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256 or n_rounds < 0:
        raise ValueError(
            "n_parts must be positive, n_entries from 1 to 256, n_rounds not negative"
        )
    with scratch_tables(vectors.sparkSession) as store:
        state = store(_scale_to_integers(vectors, vector_col, scale))
        subvector_dim = -(
            -(state.agg(F.max(F.size("vector"))).first()[0] or 1) // n_parts
        )
        padding = F.array_repeat(
            F.lit(0).cast("long"), n_parts * subvector_dim - F.size("vector")
        )
        df = state.withColumn("vector", F.concat("vector", padding))
        sorted_vectors = df.orderBy(
            F.col("row")[id_col].asc_nulls_last(), "vector"
        ).select("vector")
        seeds = [vector for vector, in sorted_vectors.take(n_entries)]
        history = [
            np.array(seeds, np.int64).reshape(-1, n_parts, subvector_dim).swapaxes(0, 1)
        ]

        schema = StructType(
            [*df.schema, *StructType.fromDDL(f"{_BOUNDS_SCHEMA}, {_TALLY_SCHEMA}")]
        )
        n_rescans = []
        for iteration in range(n_rounds + 1):
            assigned = store(
                df.mapInArrow(partial(_assign_to_centroids, np.array(history)), schema)
            )
            store.release(state)
            state, df = assigned, assigned.drop("tally")
            totals = _totals(assigned)
            n_rescans.append(int(totals[-1]) if seeds else 0)
            if seeds and iteration < n_rounds:
                history.append(_update_centroids(history[-1], totals[:-1]))

        encode_udf = make_batch_udf(
            partial(_compute_codes_and_errors, history[-1]), "code binary, error long"
        )
        encoded_df = checkpoint(
            df.select("row", encode_udf("vector", "entries").alias("coded"))
        )
    df = unpack_row_struct(
        encoded_df, code=F.col("coded.code"), error=F.col("coded.error")
    )
    return CompressedVectors(df, history[-1], scale, n_rescans)


def restore_vectors(
    encoded_df: DataFrame,
    codebooks: np.ndarray,
    scale: int,
    vector_col: str = "embedding",
) -> DataFrame:
    """Add the vector reconstructed from each ``code``, or null if the code is null."""

    def decode(codes: pa.Array) -> pa.Array:
        centroid_ids, offsets = flatten_bytes(codes)
        subvectors = (
            codebooks[np.arange(len(centroid_ids)) % len(codebooks), centroid_ids]
            / scale
        )
        vectors = pa.ListArray.from_arrays(
            offsets * codebooks.shape[2], subvectors.ravel(), mask=codes.is_null()
        )
        return pa.StructArray.from_arrays([vectors], [vector_col])

    return_type = StructType().add(vector_col, StructType.fromDDL("array<double>"))
    return with_derived_columns(
        encoded_df, F.arrow_udf(decode, return_type), F.col("code")
    )


def _scale_to_integers(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    vector = quoted_col(vector_col).cast("array<double>")
    finite_df = vectors.filter(F.forall(vector, lambda x: F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x * scale))
    return finite_df.select(drop_struct_field(row_struct(), vector_col), scaled).toDF(
        "row", "vector"
    )


def _assign_to_centroids(
    history: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update assignments and bounds, storing each batch's aggregates in its first row's ``tally``.

    ``tally`` holds each centroid's sums followed by its count, and ends with the number of rescans.
    """
    _, n_parts, n_entries, subvector_dim = history.shape
    for batch in filter(len, batches):
        subvectors = _lists_to_matrix(batch["vector"]).reshape(
            -1, n_parts, subvector_dim
        )
        if len(history) == 1:
            bounds = Bounds.unknown(subvectors.shape[:2])
        else:
            bounds = Bounds(
                *(_lists_to_matrix(batch[name]).copy() for name in Bounds._fields)
            )
        subvectors, codebooks = cast_to_exact_dtype(subvectors, history)
        n_rescans = bounds.update(subvectors, codebooks)

        sums = np.zeros((n_parts * n_entries, subvector_dim + 1), subvectors.dtype)
        with_counts = np.pad(subvectors, [(0, 0), (0, 0), (0, 1)], constant_values=1)
        np.add.at(sums, bounds.entries + n_entries * np.arange(n_parts), with_counts)
        batch_totals = [
            [*map(int, sums.ravel()), n_rescans],
            *[None] * (len(batch) - 1),
        ]
        columns = {name: batch[name] for name in ("row", "vector")}
        columns |= {
            name: _matrix_to_lists(values) for name, values in bounds._asdict().items()
        }
        yield pa.record_batch(
            columns | {"tally": pa.array(batch_totals, pa.list_(pa.decimal128(38)))}
        )


def _totals(assigned: DataFrame) -> np.ndarray:
    sums = assigned.select(F.posexplode("tally")).groupBy("pos").agg(F.sum("col"))
    return np.array([int(total) for _, total in sorted(sums.collect())], object)


def _update_centroids(codebooks: np.ndarray, totals: np.ndarray) -> np.ndarray:
    centroid_totals = totals.reshape(*codebooks.shape[:2], -1)
    sums = centroid_totals[..., :-1]
    counts = centroid_totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _compute_codes_and_errors(
    codebooks: np.ndarray, vectors: pa.Array, assigned: pa.Array
) -> pa.Array:
    centroid_ids = _lists_to_matrix(assigned)
    reconstructed = codebooks[np.arange(len(codebooks)), centroid_ids].reshape(
        len(centroid_ids), -1
    )
    errors = squared_distances(
        *cast_to_exact_dtype(_lists_to_matrix(vectors), reconstructed)
    ).tolist()
    codes = pa.array(map(bytes, centroid_ids.astype(np.uint8)), pa.binary())
    nullable_errors = pa.array(
        [error if error < 2**63 else None for error in errors], pa.int64()
    )
    return pa.StructArray.from_arrays([codes, nullable_errors], ["code", "error"])


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )

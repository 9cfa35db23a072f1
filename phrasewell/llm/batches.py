"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and its ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(values: pa.Array, n_bytes: int) -> list[slice]:
    """Split a string array into slices that exceed ``n_bytes`` by at most one string."""
    starts = flatten_bytes(values)[1][:-1]
    boundaries = [*find_run_starts(starts // n_bytes).tolist(), len(values)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str | DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with a full batch of each input column."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(apply_to_batch, return_type)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int = 2**21
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on small slices of texts to bound memory use."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        # Workers are reused, and Arrow's pool would retain memory freed by earlier batches and jobs.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_by_bytes(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_to_slices, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        last_group_start = find_run_starts(combined[key].to_numpy())[-1]
        if last_group_start:
            yield combined[:last_group_start]
        buffered = [combined[last_group_start:]]
    yield from buffered


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand each range ``start .. start + size - 1`` and concatenate the results."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])

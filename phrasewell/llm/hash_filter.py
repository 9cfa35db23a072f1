"""A size-bounded Bloom filter, built with Spark and queried by tasks in batches."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELLS_PER_HASH = 4
# A hash's top bits select a 64-bit cell; the six bits at each of these offsets select a bit in it.
_PROBE_SHIFTS = (24, 30)


class HashFilter:
    """A Bloom filter of 64-bit hashes, with possible false positives but no false negatives.

    Uses at most ``max_bytes``, regardless of the number of rows in the ``hash`` column.
    """

    def __init__(self, hashes: DataFrame, max_bytes: int):
        n_cells = min(_CELLS_PER_HASH * hashes.count(), max_bytes // 8)
        index_bits = max(n_cells.bit_length() - 1, 1)
        mask_sql = " | ".join(
            f"1L << int(hash >> {shift} & 63)" for shift in _PROBE_SHIFTS
        )
        by_cell = hashes.groupBy(F.shiftrightunsigned("hash", 64 - index_bits))
        cell_ids, masks = by_cell.agg(F.bit_or(F.expr(mask_sql))).toArrow().columns
        self._shift = np.uint64(64 - index_bits)
        self._cells = np.zeros(1 << index_bits, np.uint64)
        self._cells[cell_ids.to_numpy()] = masks.to_numpy().view(np.uint64)

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be in the filter."""
        cells = self._cells.take((hashes >> self._shift).view(np.int64))
        is_match = np.uint64(1)
        for shift in _PROBE_SHIFTS:
            is_match = is_match & cells >> (hashes >> shift & 63)
        return np.flatnonzero(is_match.astype(bool))

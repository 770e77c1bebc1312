"""NumPy and Arrow helpers for processing record batches on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DataType

SLICE_BYTES = 2**19

# An odd constant (2^64 divided by the golden ratio) that spreads small counters over 64 bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    text: Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow function to whole texts, passed as UTF-8 bytes, and any extra columns.

    Null text is treated as empty. Each call receives about ``slice_bytes`` of text, or one longer
    text, so memory usage is independent of Spark's batch size.
    """

    @arrow_udf(return_type)
    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_weight(
                pc.binary_length(columns[0]).to_numpy(), slice_bytes
            ):
                yield func(*(column[row_slice] for column in columns))

    text_bytes = coalesce(text.cast("string"), lit("")).cast("binary")
    return apply(text_bytes, *extra_cols)


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``budget`` by at most their last row."""
    slice_ids = counts_to_offsets(weights)[:-1] // budget
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's contiguous byte buffer and its row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column without copying. Inverse of ``flatten_binary_column``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values

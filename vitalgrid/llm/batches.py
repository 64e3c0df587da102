"""Helpers for passing text and token id columns to NumPy in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct

CHUNK_BYTES = 2 * 2**20
TOKEN_ID_DTYPE = np.dtype("<u4")


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as the empty string."""
    return coalesce(F.col(text_col).cast("string"), lit("")).cast("binary")


def flatten(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy NumPy view of a binary array, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def unflatten(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat items and offsets. This is the inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with up to ``chunk_size`` items. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rechunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``CHUNK_BYTES`` of ``text`` each."""
    for batch in batches:
        for row_slice in iter_chunk_slices(flatten(batch["text"])[1], CHUNK_BYTES):
            yield batch[row_slice]


def map_chunks(
    func: Callable[..., pa.Array], result_type: str, text: Column, *other_cols: Column
) -> Column:
    """Apply ``func`` in an Arrow UDF to each chunk of the binary ``text`` and the matching rows of ``other_cols``."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in rechunk_text_batches(
            map(pa.RecordBatch.from_struct_array, batches)
        ):
            yield func(*chunk.columns)

    inputs = struct(
        text.alias("text"),
        *[col.alias(f"other_{i}") for i, col in enumerate(other_cols)],
    )
    return arrow_udf(apply_to_chunks, result_type)(inputs)


def find_sorted(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted, non-empty ``keys``. Return an in-bounds index and a match flag for each query key."""
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return positions, keys[positions] == query_keys

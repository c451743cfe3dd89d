"""Arrow and NumPy helpers for executor-side batch processing."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

Built = TypeVar("Built")

# Approximate bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
_SLICE_BYTES = 4 << 20


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the data. Inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of all lists and their offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def equal_value_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each maximal run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
        if start < stop
    )


def bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a batch, each exceeding ``_SLICE_BYTES`` by at most one text."""
    for row_slice in equal_value_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // _SLICE_BYTES
    ):
        yield row_slice
        # Workers are reused across tasks, and Arrow and NumPy cannot use memory cached by each other's allocator.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of ``text``, passed as binary with nulls as empty bytes."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(texts):
                yield func(texts[row_slice].fill_null(b""))

    return arrow_udf(process_batches, return_type)(col("text").cast("binary"))


def broadcast_per_worker(
    spark: SparkSession, data: bytes, factory: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a getter that lazily builds and caches ``factory(data)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create

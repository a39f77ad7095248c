"""Helpers for processing Arrow batches in bounded-size chunks on executors."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Target chunk size. Vectorized code uses many times its input size in memory.
CHUNK_BYTES = 1 << 19

ArrowTransform = Callable[[pa.Array], pa.Array]


def apply_arrow_udf(
    transform: ArrowTransform,
    values: Column,
    result_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply `transform` to a string, binary or array column, splitting Arrow batches into chunks."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch, chunk_size):
                yield transform(batch[row_slice])
            # Workers are reused, so release Arrow's pooled memory to leave room for the next job.
            pa.default_memory_pool().release_unused()

    return arrow_udf(evaluate, result_type)(values)


def apply_text_udf(
    transform: ArrowTransform,
    text: Column,
    result_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Call `apply_arrow_udf` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return apply_arrow_udf(
        transform, make_valid_utf8(null_to_empty(text)), result_type, chunk_size
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `size` bytes or elements. An oversized row gets its own slice."""
    offsets, start = _offsets(values), 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def _offsets(values: pa.Array) -> np.ndarray:
    is_large = values.type in (pa.large_string(), pa.large_binary())
    raw_offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return raw_offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes and their n + 1 offsets."""
    offsets = _offsets(values)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n segment lengths to n + 1 cumulative offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return mask


def group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values))


def make_struct_array(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def cache_per_worker(
    spark: SparkSession, factory: Callable, *args: Any
) -> Callable[[], Any]:
    """Return a getter for tasks that lazily calls `factory(*args)` once per Python worker.

    The arguments are broadcast, so they must be plain values of a fixed size, like a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create

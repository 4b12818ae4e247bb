"""Helpers for processing Arrow batches on executors in size-bounded chunks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
IDS_PER_CHUNK = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a non-null column in chunks of roughly `limit` bytes or list elements."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in chunk_slices(value_lengths(batch), limit):
                yield func(batch[chunk_slice])

    return F.arrow_udf(process_batches, return_type)(column)


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast `args` (bounded, plain data) and lazily cache `factory(*args)` per worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_build


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to `CHUNK_BYTES` for the rest of the session."""
    spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to `CHUNK_BYTES` for jobs run inside the `with` block."""
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    use_small_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group whole rows into slices by size. Only a slice's last row can push it over `limit`."""
    starts = run_starts(offsets_from_lengths(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list, or the byte length of each string."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy().astype(np.int64)


def flatten_list_columns(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Flatten each of the given list columns into a NumPy array."""
    return [pc.list_flatten(table[column]).to_numpy() for column in columns]


def to_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_binary_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Inverse of `to_binary_buffers`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_ids(id_lists: pa.Array, bytes_per_id: int = 4) -> pa.Array:
    """Pack id lists as little-endian unsigned integers, the binary format that trainers read."""
    data = id_lists.flatten().to_numpy().astype(f"<u{bytes_per_id}")
    return from_binary_buffers(
        data, bytes_per_id * offsets_from_lengths(value_lengths(id_lists))
    )


def unpack_ids(packed_ids: pa.Array, bytes_per_id: int = 4) -> pa.Array:
    """Unpack binary values into id lists. Inverse of `pack_ids`."""
    data, offsets = to_binary_buffers(packed_ids)
    return to_list_array(data.view(f"<u{bytes_per_id}"), offsets // bytes_per_id)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - offsets_from_lengths(lengths)[run_ids]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)

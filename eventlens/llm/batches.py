"""Helpers for running NumPy and Arrow code in Spark tasks on chunks of bounded byte size.

Unless the session has configured the Arrow batch size, it is lowered here for the rest of the
session, because several copies of each batch are held off-heap in both the JVM and Python.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from eventlens.sources.tasks import ship_package

Columns = Mapping[str, np.ndarray | pa.Array | list]

CHUNK_SIZE = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``; empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def slices_by_size(sizes: np.ndarray, limit: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return consecutive slices totaling about ``limit`` each; oversized elements get their own."""
    oversized = sizes > limit
    is_boundary = (
        (np.diff(sizes_to_offsets(sizes)[:-1] // limit) > 0)
        | oversized[1:]
        | oversized[:-1]
    )
    boundaries = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)


def chunk_by_bytes(values: pa.Array, limit: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Split a string or binary array into chunks of about ``limit`` bytes."""
    return (values[span] for span in slices_by_size(byte_sizes(values) + 1, limit))


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each element of a string or binary array, or zero for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, along with the element offsets."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary element; the inverse of ``flatten_bytes``."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary element."""
    return segments_to_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning integer codes and the distinct values they index."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def apply_arrow_udf(
    column: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    limit: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to chunks of a string or binary column, returning one struct per row.

    Only this column is sent to Python; the rest of the row stays in the JVM.
    """
    _configure_session(SparkSession.active())
    return_type = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _configure_worker_memory()
        for batch in batches:
            for chunk in chunk_by_bytes(batch, limit):
                yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()

    return arrow_udf(process_batches, return_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per task on that task's record batches. It must be idempotent."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _configure_worker_memory()
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        yield from (
            batch[span] for span in slices_by_size(byte_sizes(batch[column]) + 1, limit)
        )


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups, along with their group offsets.

    The input must be sorted in ascending order by the integer column ``key``.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        _, group_starts = np.unique(combined[key].to_numpy(), return_index=True)
        pending = [combined[group_starts[-1] :]]
        if group_starts[-1]:
            yield combined[: group_starts[-1]], group_starts
    yield from ((group, np.array([0, len(group)])) for group in pending)


def _configure_session(spark: SparkSession) -> None:
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _configure_worker_memory() -> None:
    """Make Arrow share NumPy's allocator and release memory freed by the worker's earlier tasks."""
    pa.set_memory_pool(pa.system_memory_pool())
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def build_array(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.RecordBatch.from_arrays(
        [build_array(field) for field in schema], schema=schema
    )

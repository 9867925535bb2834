"""Run Python functions on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.errors import SizeLimitError

T = TypeVar("T")

# Target batch size. Kept small because kernels need tens of times their input size in working memory.
BATCH_BYTES = 2**20

MAX_MODEL_BYTES = 2**27

_CELL_BYTES = 16


def _estimate_value_sizes(column: pa.Array) -> np.ndarray:
    data_type = column.type
    if pa.types.is_list(data_type):
        lengths = pc.multiply(pc.list_value_length(column).cast(pa.int64()), 8)
    elif data_type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        lengths = pc.binary_length(column).cast(pa.int64())
    else:
        return np.full(len(column), _CELL_BYTES)
    return lengths.fill_null(0).to_numpy() + _CELL_BYTES


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that exceed `BATCH_BYTES` by at most their last row."""
    for batch in batches:
        row_sizes = sum(_estimate_value_sizes(column) for column in batch.columns)
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // BATCH_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def _rows_to_column_batches(rows: Iterable[Sequence[Any]]) -> Iterator[list[list[Any]]]:
    """Buffer rows into columnar batches of about `BATCH_BYTES`."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            _CELL_BYTES + (len(cell) if hasattr(cell, "__len__") else 0) for cell in row
        )
        if buffer_bytes >= BATCH_BYTES:
            yield [list(column) for column in zip(*buffer, strict=True)]
            buffer, buffer_bytes = [], 0
    if buffer:
        yield [list(column) for column in zip(*buffer, strict=True)]


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition's batches. It must yield the columns of `schema` as arrays or lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(_split_batches(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, so the memory pools would otherwise retain this task's peak allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def _column_to_list(column: pa.Array) -> list[Any]:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return split_by_offsets(*flatten_list_column(column))
    return column.to_pylist()


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple[Any, ...]]], Iterable[Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through `transform` as tuples. Integer lists are passed as NumPy arrays."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[list[Any]]]:
        rows = chain.from_iterable(
            zip(*map(_column_to_list, batch.columns), strict=True) for batch in batches
        )
        return _rows_to_column_batches(transform(rows))

    return map_batches(df, transform_batches, schema)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's concatenated bytes and value offsets, including the final end offset."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from `data` and value offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a numeric list column's flattened values and offsets, like `flatten_binary_column`."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def build_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flattened `values` and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split `values` into views between consecutive offsets."""
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


class BroadcastModel(Generic[T]):
    """A model that is broadcast as bytes, built once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, source: bytes, build: Callable[[bytes], T]):
        if len(source) > MAX_MODEL_BYTES:
            raise SizeLimitError(
                f"Expected a model of at most {MAX_MODEL_BYTES:,} bytes."
            )
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = build

    def get(self) -> T:
        """Return this worker's cached model, building it on first use."""
        cache = self._shared.value
        if "model" not in cache:
            cache["model"] = self._build(cache["source"])
        return cache["model"]

"""Helpers for running this package's NumPy code inside Spark tasks, on Arrow batches of bounded size."""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from readmeter.session import override_config
from readmeter.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

MAX_SLICE_ROWS = 4096


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""

    @wraps(func)
    def run(batches: Batches) -> Batches:
        _freeze_imports(len(sys.modules))
        return func(batches)

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


@cache
def _freeze_imports(module_count: int) -> None:
    """Exempt a worker's modules from the full garbage collection after each task. Reruns if ``module_count`` grows."""
    gc.collect()
    gc.freeze()


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this library to the executors and run ``func`` with ``applyInArrow``. The caller must bound group sizes."""

    # Spark inspects the type hints, which a partial function lacks.
    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply, schema)


def limit_batch_size(spark: SparkSession, slice_bytes: int) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to one slice, with headroom for each batch's last row.

    Without the limit, Spark's buffers double repeatedly until they hold thousands of texts, in every task.
    """
    return override_config(
        spark,
        {
            "spark.sql.execution.arrow.maxBytesPerBatch": str(
                slice_bytes - slice_bytes // 16
            )
        },
    )


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Batches:
    """Split batches into slices with at most ``max_bytes`` in ``column``. An oversized value gets its own slice."""
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            max_rows = (
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + max_bytes, side="right"
                    )
                )
                - 1
                - start
            )
            length = min(max(max_rows, 1), MAX_SLICE_ROWS)
            yield batch.slice(start, length)
            start += length
        # Otherwise Arrow's pool retains the memory freed by the slices, and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    range_offsets = offsets(lengths)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], lengths
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit input to a pseudorandom 64-bit value with the SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_binary(values: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value. Spark transfers these much faster than numeric arrays."""
    byte_offsets = pa.array(value_offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(value_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets. Inverse of ``to_binary``."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, offsets(pc.binary_length(column).to_numpy()) // values.itemsize


def view_binary(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Zero-copy version of ``from_binary`` for a single array without nulls."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype),
        (byte_offsets - byte_offsets[0]) // dtype.itemsize,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets. Null yields no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pieces.flatten().cast(pa.string())
    text_offsets = pieces.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, text_offsets
    return words.filter(is_word), text_offsets - np.searchsorted(
        np.flatnonzero(~is_word), text_offsets
    )

"""Utilities for operators that process batches of texts with NumPy inside Spark tasks."""

import itertools
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Limit how much a task processes at once, to bound its memory. A single larger text is still processed whole.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast arguments and caches across tasks.

    The arguments must be bounded in size. Caching affects performance only, never results.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., Any], *arguments: object
    ):
        limit_arrow_batch_size(spark)
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class Ragged(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ending_in(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def as_uint32_bytes(self) -> pa.Array:
        """Serialize each row as little-endian unsigned 32-bit integers."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64) * 4),
            pa.py_buffer(self.values.astype("<u4")),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Convert a string or binary array to a ragged byte array. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(counts)[row_indices],
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at about one slice, since the JVM and Python both hold copies of a batch."""
    max_bytes = SLICE_BYTES * 3 // 2
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > max_bytes:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)


def split_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into roughly equal slices, limited by ``SLICE_BYTES`` and ``SLICE_ROWS``."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + SLICE_BYTES // SLICE_ROWS // 4,
        dtype=np.int64,
    )
    total_bytes = int(end_offsets[-1]) if len(end_offsets) else 0
    target_bytes = total_bytes // (total_bytes // SLICE_BYTES + 1) + 1
    for start, stop in itertools.pairwise(
        [0, *np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1, len(texts)]
    ):
        yield from (
            slice(offset, min(offset + SLICE_ROWS, stop))
            for offset in range(start, stop, SLICE_ROWS)
        )


def map_text_batches(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF. Its inputs are always non-null, valid UTF-8."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in split_batch(texts)]
            or [func(texts)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batch, result_type)(to_valid_utf8(text))


def to_valid_utf8(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))

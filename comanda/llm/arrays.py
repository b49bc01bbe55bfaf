"""Arrow columns of texts in slices small enough to work on as arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Working arrays hold eight bytes or more for each byte of text.
SLICE_BYTES = 1_000_000
BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m"):
    """Tables written inside this block pass rows to Python in batches of about ``size``.

    Spark's own batches hold up to 10,000 texts, which every task keeps twice,
    in the executor and in Python.  The session's setting is restored afterwards.
    """
    before = spark.conf.get(BATCH_SIZE_KEY)
    spark.conf.set(BATCH_SIZE_KEY, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SIZE_KEY, before)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.LargeStringArray]:
    """The texts, nulls as empty ones, in runs of about ``size`` bytes.

    A text is never cut; one that is longer makes a run of its own.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = text_bytes(texts)[1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts on end, and where each starts, with the end."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def in_groups(arrays: Iterator[np.ndarray], size: int, measure: Callable = len) -> Iterator[list[np.ndarray]]:
    """The arrays in lists that hold ``size`` values, or what ``measure`` tells, or little more."""
    group, held = [], 0
    for array in arrays:
        group.append(array)
        held += measure(array)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def binary_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs of values on end as an Arrow column of their bytes."""
    offsets = np.append(0, np.cumsum(lengths) * values.itemsize)
    kind, offsets = ((pa.binary(), offsets.astype(np.int32)) if offsets[-1] < 2**31
                     else (pa.large_binary(), offsets))
    return pa.Array.from_buffers(kind, len(lengths), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])

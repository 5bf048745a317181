"""Small helpers for functions that run over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def memory_returned(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, a function for ``mapInArrow``, which hands Arrow's free memory back to the system once it has
    ended and holds no batch any more. The worker process lives on for later tasks and would keep it."""

    @wraps(run)
    def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return lean


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The named column as large strings, null read as the empty text.

    Copied to start at offset 0: Arrow's case functions misread a slice that starts later."""
    column = pc.fill_null(batch.column(name).cast(pa.large_string()), "")
    return pa.concat_arrays([column, pa.array([], pa.large_string())])


def text_slices(batches: Iterator[pa.RecordBatch], name: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text. A longer text comes alone and whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, whatever characters its name has."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name in df.columns:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. Sorts, as hashing, which ``np.unique`` prefers for
    integers, takes many times as long on values with such packed bits."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]

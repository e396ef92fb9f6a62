"""Helpers shared by the text operators: byte views of Arrow columns, bounded slices, samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.execution import shared_folder

#: Text bytes handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 8 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and its ``n + 1`` offsets; null counts as empty."""
    kind = pa.large_binary()
    column = column.cast(pa.binary() if pa.types.is_string(column.type) else kind).cast(kind)
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliced(batches: Iterable[pa.RecordBatch], text: int = 0, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that column ``text`` holds at most ``max_bytes`` in each (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def strings(column: pa.Array) -> list[str]:
    """The texts of a column as Python strings; null counts as empty."""
    return column.fill_null("").to_pylist()


def uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends only on the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by the hash of ``key``, so that every run takes the same rows."""
    rows = df.count()
    return df if rows <= max_rows else df.where(uniform(key) < max_rows / rows)


def held_out(key: str) -> Column:
    """True for the quarter of the rows that models never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, so that lost executors cost no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class Numbered(dict):
    """Numbers new keys in the order they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number

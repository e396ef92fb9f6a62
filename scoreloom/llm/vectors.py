"""Helpers of the vector operators: usable vectors, blocks of rows against blocks of queries, best pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import checkpointed


def usable_vectors(rows: DataFrame, id: str, vector: str, more: Column | None = None) -> DataFrame:
    """``_id``, ``_vector`` (doubles) and ``_more``, one row per id, kept in the checkpoint folder.

    Rows without an id or vector, or with a null or non-finite component, are left
    out.  Of rows that share an id, the one with the smallest vector counts.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    content = F.struct(F.col(vector).cast("array<double>").alias("_vector"), (F.lit(None).cast("int") if more is None else more).alias("_more"))
    rows = rows.where(F.col(id).isNotNull() & F.col(vector).isNotNull() & sound).select(F.col(id).cast("long").alias("_id"), content.alias("_content"))
    return checkpointed(rows.groupBy("_id").agg(F.min("_content").alias("_content")).select("_id", "_content.*"))


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """One matrix per column of vectors; all get the width of the longest vector, filled up with zeros."""
    lists = [column.combine_chunks() for column in columns]
    lengths = [np.asarray(c.value_lengths(), np.int64) for c in lists]
    width = max([int(n.max()) for n in lengths if len(n)], default=0)
    out = []
    for c, n in zip(lists, lengths):
        full = np.zeros((len(n), width))
        full[np.arange(width) < n[:, None]] = c.flatten().to_numpy(zero_copy_only=False)
        out.append(full)
    return out


def search_in_blocks(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                     row_block: int = 8192, query_block: int = 1024) -> DataFrame:
    """Run ``search`` on every block of ``rows`` with every block of ``queries`` (both with a unique ``_id``).

    Blocks hold about ``row_block`` and ``query_block`` rows at any size of the
    tables, so a task's memory is bounded; their number grows instead.
    """
    row_blocks, query_blocks = max(1, -(-rows.count() // row_block)), max(1, -(-queries.count() // query_block))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("_id"), F.lit(blocks).cast("long")).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)
        return table.select("*", block, every).repartition(min(row_blocks * query_blocks, 20_000), "_rows", "_queries").groupBy("_rows", "_queries")

    right = dealt(queries, "_queries", query_blocks, "_rows", row_blocks)
    return dealt(rows, "_rows", row_blocks, "_queries", query_blocks).cogroup(right).applyInArrow(search, schema)


def pair_scores(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of ``left[i]`` and ``right[j]``, summed from the first component to the last, so that equal vectors tie."""
    total = np.zeros(len(i), left.dtype)
    for a, b in zip(np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)):
        total += a[i] * b[j]
    return total


def best_pairs(query: np.ndarray, score: np.ndarray, id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((id, -score, query))
    sorted_query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query) < k]

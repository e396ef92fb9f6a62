"""Nearest neighbours by inner product, with a vantage-point tree for each shard of the rows.

Inner products become distances by giving every row one more component, so that all
rows have the length of the longest one.  In a tree, each node keeps how near and how
far the rows of its two halves lie from its vantage point.  By the triangle inequality
a half is skipped if it cannot hold anything nearer than what a query has found.
``relax`` above one skips halves earlier and may miss neighbours; one is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .vectors import best_pairs, matrices, pair_scores, search_in_blocks, usable_vectors

#: Rows of a tree's leaf.
LEAF = 512
#: Queries that go through a tree together.
ASKED = 512
#: Pairs that may wait until they are reduced to the best of each query.
WAITING = 100_000


class VantageTree:
    """A tree over the rows of a matrix."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        squares = (rows**2).sum(1)
        self.length = float(np.sqrt(squares.max(initial=0)))
        self.lifted = np.column_stack([rows, np.sqrt(np.maximum(self.length**2 - squares, 0))])
        self.root = self._node(np.arange(len(rows)))

    def _node(self, members: np.ndarray):
        """The members of a leaf, or a vantage row and two halves: (least distance, greatest distance, node)."""
        if len(members) <= LEAF:
            return members
        here = self.lifted[members]
        vantage = members[np.argmin(here @ here[0])]  # the row farthest from the first one
        away = np.sqrt(np.maximum(2 * self.length**2 - 2 * here @ self.lifted[vantage], 0))
        order = np.argpartition(away, len(members) // 2)
        halves = [order[: len(members) // 2], order[len(members) // 2 :]]
        return int(vantage), [(away[h].min(), away[h].max(), self._node(members[h])) for h in halves]

    def visit(self, queries: np.ndarray, worst: Callable[[np.ndarray], np.ndarray], scan: Callable[[np.ndarray, np.ndarray], None], relax: float) -> None:
        """Call ``scan(query numbers, row numbers)`` for every leaf that may hold scores above the queries' ``worst``."""
        lengths = np.sqrt((queries**2).sum(1))
        slack = 1e-7 * (self.length + lengths)  # distances of near copies lose half of their digits
        distance = lambda who, score: np.sqrt(np.maximum(lengths[who] ** 2 + self.length**2 - 2 * score, 0))

        def descend(node, who: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                scan(who, node)
                return
            vantage, halves = node
            away = distance(who, queries[who] @ self.rows[vantage])
            nearer = (away > (halves[0][1] + halves[1][0]) / 2).astype(int)  # each query goes to its own half first
            for turn in (0, 1):
                for half, (least, greatest, child) in enumerate(halves):
                    going = np.flatnonzero((nearer == half) == (turn == 0))
                    gap = np.maximum(least - away[going], away[going] - greatest)
                    going = going[relax * gap <= distance(who[going], worst(who[going])) + slack[who[going]]]
                    if len(going):
                        descend(child, who[going])

        for start in range(0, len(queries) if len(self.rows) else 0, ASKED):
            descend(self.root, np.arange(start, min(start + ASKED, len(queries))))


def tree_search(rows: np.ndarray, queries: np.ndarray, row_id: np.ndarray, query_id: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, ...]:
    """Query number, row number and score of each query's ``k`` best rows other than itself, all found through a tree."""
    tree = VantageTree(rows)
    best = np.full((len(queries), k), -np.inf)
    # products of a matrix differ in their last digits, so near ties are kept and scored again
    blur = 1e-12 * np.sqrt((queries**2).sum(1)) * (tree.length + 1e-300)
    floor = lambda who: best[who, 0] - blur[who]
    pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

    def settle() -> tuple[np.ndarray, ...]:
        """Reduce ``pairs`` to the ``k`` best of each query."""
        i, j, rough = (np.concatenate(side) for side in zip(*pairs))
        near = rough >= floor(i)
        i, j, rough = i[near], j[near], rough[near]
        score = pair_scores(queries, rows, i, j)
        kept = best_pairs(i, score, row_id[j], k)
        pairs[:] = [(i[kept], j[kept], rough[kept])]
        return i[kept], j[kept], score[kept]

    def improve(who: np.ndarray, members: np.ndarray) -> None:
        found = queries[who] @ rows[members].T
        found[query_id[who][:, None] == row_id[members]] = -np.inf
        both = np.concatenate([best[who], found], 1)
        best[who] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        i, j = np.nonzero((found >= floor(who)[:, None]) & (found > -np.inf))
        pairs.append((who[i], members[j], found[i, j]))
        if sum(len(new[0]) for new in pairs[1:]) > max(WAITING, len(pairs[0][0])):
            settle()

    tree.visit(queries, floor, improve, relax)
    return settle()


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's id in ``vec_id``, and ``score``, its inner product with the query.

    Each query gets its ``k`` best rows, fewer if there are fewer; ties go to the
    smaller id, and a row is no neighbour of itself.  Vectors that are null, zero or
    hold a null or non-finite component take no part, nor do rows without an id; of
    rows that share an id, one counts.  Shorter vectors are filled up with zeros.
    """
    nonzero = F.exists("_vector", lambda x: x != 0)
    rows, queries = (usable_vectors(t, id, vector).where(nonzero).select("_id", "_vector") for t in (rows, queries))

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        row_id, query_id = shard["_id"].to_numpy(), asked["_id"].to_numpy()
        found = (np.empty(0, int), np.empty(0, int), np.empty(0))
        if len(row_id) and len(query_id):
            found = tree_search(*matrices(shard["_vector"], asked["_vector"]), row_id, query_id, k, relax)
        return pa.table({"query_id": query_id[found[0]], "vec_id": row_id[found[1]], "score": found[2]})

    found = search_in_blocks(rows, queries, search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, as a sample to judge an embedding by."""
    rows = load_table(spark, source, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0))

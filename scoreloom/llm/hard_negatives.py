"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Both searches, for positives and for negatives, are threshold joins over an inverted
index of groups of components.  A row is listed under its leading groups only: the rest
is left out where its norm shows that it cannot lift any product to the threshold.
Products grow group by group, and a pair is dropped once the norms of what is missing
cannot close the gap.  Thresholds start high and fall until every window is full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import checkpointed
from .vectors import best_pairs, matrices, pair_scores, search_in_blocks, usable_vectors

#: Components of the first group; each further group goes on to twice as many.
GROUP = 8


def _rest_norms(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per row, the norm of the components from each group on, and 0 at the end."""
    squares = np.add.reduceat(x**2, starts, axis=1)
    return np.sqrt(np.column_stack([np.cumsum(squares[:, ::-1], 1)[:, ::-1], np.zeros(len(x), x.dtype)]))


class ThresholdIndex:
    """An inverted index over the rows of a matrix, in single precision; callers compute exact scores."""

    def __init__(self, rows: np.ndarray) -> None:
        self.order = np.argsort(-(rows**2).sum(0), kind="stable")  # heavy components first
        self.rows = rows[:, self.order].astype(np.float32)
        width = rows.shape[1]
        self.starts = np.array([0] + [GROUP << k for k in range(32) if GROUP << k < width])
        self.ends = np.append(self.starts[1:], width)
        self.rest = _rest_norms(self.rows, self.starts)

    def at_least(self, queries: np.ndarray, least: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Query and row numbers of all ``wanted`` pairs (a matrix) whose product may reach the query's ``least``, and few others."""
        queries = queries[:, self.order].astype(np.float32)
        query_rest = _rest_norms(queries, self.starts)
        least = (least - 1e-5 * (query_rest[:, 0] * self.rest[:, 0].max(initial=0) + 1)).astype(np.float32)[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            covered = np.where(query_rest > 0, least / query_rest, np.where(least > 0, np.inf, -np.inf)).min(0)
        listed = (self.rest[:, :-1] >= covered[:-1]).sum(1)  # leading groups under which a row is listed
        live = np.argsort(-listed, kind="stable")
        live = live[: np.count_nonzero(listed)]
        partial = np.zeros((len(queries), len(live)), np.float32)
        for group, (start, end) in enumerate(zip(self.starts, self.ends)):
            posted = np.count_nonzero(listed[live] > group)  # a group's list is a stretch at the front
            partial[:, :posted] += queries[:, start:end] @ self.rows[live[:posted], start:end].T
            missing = query_rest[:, group + 1].max() * self.rest[live[:posted], group + 1]
            kept = np.append((partial[:, :posted] - least).max(0, initial=-np.inf) >= -missing, np.ones(len(live) - posted, bool))
            if not kept.all():
                live, partial = live[kept], partial[:, kept]
        missing = query_rest[:, listed[live]] * self.rest[live, listed[live]] if listed[live].min(initial=len(self.starts)) < len(self.starts) else 0
        query, at = np.nonzero(partial + missing >= least)
        chosen = wanted[query, live[at]]
        return query[chosen], live[at[chosen]]


def fill_windows(index: ThresholdIndex, rows: np.ndarray, row_id: np.ndarray, queries: np.ndarray, top: np.ndarray, floor: np.ndarray,
                 wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and score of the first ``k`` wanted rows per query whose score lies from ``floor`` to ``top``.

    ``rows`` and ``queries`` hold integers; scores are exact.
    """
    out, waiting, fall = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.int64))], np.arange(len(queries)), 0.125
    while len(waiting):
        reach = top[waiting] - fall * np.maximum(np.abs(top[waiting]), 1)  # each round falls twice as far
        least = np.where(fall < 4, np.maximum(reach, floor[waiting]), floor[waiting])
        i, j = index.at_least(queries[waiting].astype(float), least, wanted[waiting])
        score = pair_scores(queries, rows, waiting[i], j)
        inside = (score >= least[i]) & (score <= top[waiting[i]])
        i, j, score = i[inside], j[inside], score[inside]
        full = (np.bincount(i, minlength=len(waiting)) >= k) | (least <= floor[waiting])
        kept = best_pairs(i, score, row_id[j], k)
        kept = kept[full[i[kept]]]
        out.append((waiting[i[kept]], j[kept], score[kept]))
        waiting, fall = waiting[~full], fall * 2
    return tuple(np.concatenate(side) for side in zip(*out))


def _search(positive: bool, k: int, window: float):
    """The search of a block: rows of the query's label, or those of other labels in the window below the query's ``_top``."""

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        row_id, query_id = block["_id"].to_numpy(), asked["_id"].to_numpy()
        if not len(row_id) or not len(query_id):
            return pa.table({"_anchor": query_id[:0], "_top": query_id[:0], "_row": query_id[:0], "_score": query_id[:0]})
        rows, queries = (m.astype(np.int64) for m in matrices(block["_vector"], asked["_vector"]))
        number = {label: n for n, label in enumerate(set(block["_more"].to_pylist()) | set(asked["_more"].to_pylist()))}
        row_label, query_label = (np.array([number[label] for label in t["_more"].to_pylist()]) for t in (block, asked))
        if positive:
            wanted = (query_label[:, None] == row_label) & (query_id[:, None] != row_id)
            top = np.ceil(np.sqrt((queries.astype(float) ** 2).sum(1) * (rows.astype(float) ** 2).sum(1).max())) + 1
            floor, anchor, given = np.full(len(top), -np.inf), query_id, np.zeros(len(top), np.int64)
        else:
            wanted, given, anchor = query_label[:, None] != row_label, asked["_top"].to_numpy(), asked["_anchor"].to_numpy()
            top, floor = given.astype(float), np.ceil(given * window)
        i, j, score = fill_windows(ThresholdIndex(rows.astype(float)), rows, row_id, queries, top, floor, wanted, k)
        return pa.table({"_anchor": anchor[i], "_top": given[i], "_row": row_id[j], "_score": score})

    return search


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, window: float = 0.8, scale: int = 256,
                        id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For every anchor and each of its first ``positives``, the first ``negatives`` rows of other labels in the window below it.

    ``anchors`` are rows of ``rows``.  Components are rounded down to multiples of ``1 / scale``, and scores are
    integer inner products of the multiples, so they are exact (they must fit in a
    long).  Higher scores come first, ties by the smaller id.  The positives are other
    rows of the anchor's label; a negative scores at least ``window`` times the positive's
    score and no more than that.  Rows with a null label or id, or whose vector is null
    or holds a null or non-finite component, take no part; of rows that share an id, one
    counts.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """

    def whole(table: DataFrame) -> DataFrame:
        table = usable_vectors(table.where(F.col(label).isNotNull()), id, vector, F.col(label))
        return table.withColumn("_vector", F.transform("_vector", lambda x: F.floor(x * scale).cast("double")))

    def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_score"), "_row"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    rows, anchors = whole(rows), whole(anchors)
    shape = "_anchor long, _top long, _row long, _score long"
    near = first(search_in_blocks(rows, anchors, _search(True, positives, window), shape, query_block=512), ["_anchor"], positives)
    near = near.where("_score >= 0").select("_anchor", F.col("_row").alias("positive_id"), F.col("_score").alias("_top"))
    near = checkpointed(near)
    # positives of one anchor that tie have the same negatives
    asked = near.select("_anchor", "_top").distinct().join(anchors.withColumnRenamed("_id", "_anchor"), "_anchor").withColumn("_id", F.xxhash64("_anchor", "_top"))
    below = first(search_in_blocks(rows, asked, _search(False, negatives, window), shape, query_block=512), ["_anchor", "_top"], negatives)
    return below.join(near, ["_anchor", "_top"]).select(
        F.col("_anchor").alias("anchor_id"), "positive_id", "rank", F.col("_row").alias("negative_id"),
        F.col("_top").alias("positive_score"), F.col("_score").alias("negative_score"))

"""Finding benchmark passages in training documents, also after small edits.

A passage of ``m`` bytes that reappears with at most ``k`` edits keeps at least
``m - q + 1 - k * q`` of its q-grams (the q-gram lemma), and the kept ones lie on
at most ``k + 1`` neighbouring diagonals: position in the document minus position
in the passage.  So the q-grams a document shares with a passage are counted in
overlapping diagonal bands, bands that reach the bound are retained, and a banded
alignment of the passage with that region decides.

The benchmark is the query set.  It goes to the tasks in blocks of bounded size,
and every document meets every block in a map without a shuffle.  Letter case (by
the Unicode case folding) and kinds of white space are not told apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructField, StructType

from ..sources.tables import load_table
from .texts import sliced, utf8

#: Length of the shared byte strings; eight bytes fill one machine word and are compared exactly.
Q = 8
#: Edits allowed per byte of a passage.
EDIT_RATE = 0.08
#: Benchmark bytes a task holds at once.
BLOCK_BYTES = 8 << 20

BLANKS = np.arange(256, dtype=np.uint8)
BLANKS[9:14] = 32


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")


#: Characters that take more or fewer bytes without their letter case; there is none beyond the first two planes.
RESIZED = re.compile("([" + "".join(c for c in map(chr, (*range(0x80, 0xD800), *range(0xE000, 0x20000))) if len(_bytes(c.casefold())) != len(_bytes(c))) + "])")


def fold(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes without letter case and kinds of white space, and places in ``data`` with their places there.

    Between neighbouring places of the two lists, bytes match one to one, or a
    single character has another length.  Bytes that are not UTF-8 stay as they are.
    """
    parts = [p for p in RESIZED.split(data.tobytes().decode("utf-8", "surrogateescape")) if p]
    folded = [_bytes(p.casefold()) for p in parts]
    after = np.cumsum([0, *map(len, folded)])
    before = after if len(parts) < 2 and after[-1] == len(data) else np.cumsum([0, *(len(_bytes(p)) for p in parts)])
    return BLANKS[np.frombuffer(b"".join(folded), np.uint8)], before, after


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram starting at each byte, as a number."""
    code = data.astype(np.uint64)
    for n in (1, 2, 4):
        code = code[: max(0, len(code) - n)] | (code[n:] << np.uint64(8 * n))
    return code


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int] | None:
    """Fewest edits between ``passage`` and a part of ``region``, and where that part ends; None beyond ``budget``.

    Only diagonals 0 to ``len(region) - len(passage)`` are computed.
    """
    diagonals = np.arange(len(region) - len(passage) + 1)
    cost = np.zeros(len(diagonals), int)
    for i, c in enumerate(passage.tolist()):
        new = cost + (region[i : i + len(cost)] != c)
        np.minimum(new[:-1], cost[1:] + 1, out=new[:-1])
        cost = np.minimum.accumulate(new - diagonals) + diagonals
        if i % 16 == 0 and cost.min() > budget:
            return None
    best = int(cost.argmin())
    return (int(cost[best]), best + len(passage)) if cost[best] <= budget else None


class PassageIndex:
    """Every q-gram of some passages, with the places it occurs at."""

    def __init__(self, passages: list[bytes], edit_rate: float) -> None:
        self.passages = [fold(np.frombuffer(t, np.uint8))[0] for t in passages]
        sizes = np.array([len(t) for t in self.passages])
        self.budget = np.minimum((sizes * edit_rate).astype(int), (sizes - Q) // Q)
        self.bound = sizes - Q + 1 - self.budget * Q
        codes = [_grams(t) for t in self.passages]
        order = np.argsort(code := np.concatenate(codes), kind="stable")
        self.grams, first = np.unique(code[order], return_index=True)
        self.first = np.append(first, len(order))
        self.item = np.repeat(np.arange(len(codes)), sizes - Q + 1)[order]
        self.place = np.concatenate([np.arange(len(c)) for c in codes])[order]
        self.bits = np.uint64(64 - min(26, max(18, len(code).bit_length() + 5)))
        self.known = np.zeros(1 << (64 - int(self.bits)), bool)
        self.known[self._slot(self.grams)] = True

    def _slot(self, code: np.ndarray) -> np.ndarray:
        return (code * np.uint64(0x9E3779B97F4A7C15)) >> self.bits

    def _shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places whose q-gram is in the index, and its number there; none that lie too thinly for any passage."""
        code = _grams(data)
        hits = np.flatnonzero(self.known[self._slot(code)])
        at = np.searchsorted(self.grams, code[hits]).clip(max=len(self.grams) - 1)
        same = self.grams[at] == code[hits]
        hits, at = hits[same], at[same]
        least, reach = int(self.bound.min()), max(map(len, self.passages)) + int(self.budget.max())
        dense = np.flatnonzero(hits[least - 1 :] - hits[: max(0, len(hits) - least + 1)] <= reach)
        opened = np.zeros(len(hits) + 1, int)
        opened[dense] += 1
        opened[dense + least] -= 1
        keep = np.cumsum(opened[:-1]) > 0
        return hits[keep], at[keep]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, passage, start, end, edits) of each passage in each text, at its best place there."""
        data, before, after = fold(data)
        origin, offsets = offsets, np.interp(offsets, before, after).astype(np.int64)
        hits, gram = self._shared(data)
        times = self.first[gram + 1] - self.first[gram]
        entry = np.repeat(self.first[gram] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, spot = self.item[entry], np.repeat(hits, times)
        text = np.searchsorted(offsets, spot, "right") - 1
        # a band is two cells wide and starts at every cell, so k + 1 neighbouring diagonals always share one
        cell = (spot - self.place[entry] + (lead := max(map(len, self.passages)))) // (self.budget[item] + 1)
        keys, first, count = np.unique((text * len(self.passages) + item) * (len(data) + lead + 2) + cell, return_index=True, return_counts=True)
        both = count + np.append(np.where(np.diff(keys) == 1, count[1:], 0), 0)[: len(count)]
        both = np.maximum(both, np.append(0, both)[: len(count)] * np.append(False, np.diff(keys) == 1)[: len(count)])
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for f in first[both >= self.bound[item[first]]].tolist():
            t, i = int(text[f]), int(item[f])
            passage, k = self.passages[i], int(self.budget[i])
            low = (int(cell[f]) - 1) * (k + 1) - lead - k  # either band that this cell belongs to
            high = low + 3 * (k + 1) + 2 * k + len(passage)
            a, b = max(low, int(offsets[t])), min(high, int(offsets[t + 1]))
            exact = data[a:b].tobytes().find(passage.tobytes())
            if exact >= 0:
                best = (0, a + exact + len(passage))
            else:
                region = np.full(high - low, -1, np.int16)
                region[a - low : b - low] = data[a:b]
                if not (best := align(passage, region, k)):
                    continue
                best = (best[0], min(b, low + best[1]))
            end = best[1]
            found[t, i] = min(found.get((t, i), (k + 1, 0, 0)), (best[0], max(int(offsets[t]), end - len(passage)), end))
        places = np.interp([f[1:] for f in found.values()] or np.empty((0, 2)), after, before)
        spans = zip(np.floor(places[:, 0]).astype(int).tolist(), np.ceil(places[:, 1]).astype(int).tolist())
        return sorted((t, i, start - int(origin[t]), end - int(origin[t]), f[0]) for ((t, i), f), (start, end) in zip(found.items(), spans))


def passage_blocks(benchmark: DataFrame, id: str, text: str, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """The passages, in blocks of about ``block_bytes``; those under ``Q`` bytes, also without letter case, are too short to recognise."""
    usable = benchmark.where(F.octet_length(text) >= Q).select(F.col(id).alias("i"), F.col(text).cast("binary").alias("t"))
    blocks = max(1, -(-(usable.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // block_bytes))
    for block in range(blocks):
        rows = [r for r in usable.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).collect() if len(fold(np.frombuffer(r["t"], np.uint8))[0]) >= Q]
        if rows:
            yield [r["i"] for r in rows], [bytes(r["t"]) for r in rows]


def find_passages(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  edit_rate: float = EDIT_RATE) -> DataFrame:
    """One row per document and benchmark passage found in it: both ids, the byte range, and the edits.

    Null and empty texts hold no passage.  Repeated documents or passages each
    give their own rows.  An empty benchmark finds nothing.
    """
    schema = StructType([StructField(id, documents.schema[id].dataType), StructField("item_id", benchmark.schema[item_id].dataType),
                         *(StructField(c, IntegerType()) for c in ("start_byte", "end_byte", "edits"))])
    item_type = to_arrow_type(schema["item_id"].dataType)
    documents = documents.select(id, text)
    found = documents.sparkSession.createDataFrame([], schema)
    for ids, passages in passage_blocks(benchmark, item_id, item_text):

        def compute(batches: Iterable[pa.RecordBatch], ids=ids, passages=passages) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(passages, edit_rate)
            for batch in sliced(batches, 1):
                rows = index.search(*utf8(batch.column(1)))
                own = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array([ids[r[1]] for r in rows], item_type), *(pa.array([r[k] for r in rows], pa.int32()) for k in (2, 3, 4))], schema.names)

        found = found.unionByName(documents.mapInArrow(compute, schema))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", edit_rate: float = EDIT_RATE) -> DataFrame:
    """The documents, with all their columns, that hold no passage of the benchmark."""
    at = documents.columns.index(text)
    for _, passages in passage_blocks(benchmark, item_id, item_text):

        def clean(batches: Iterable[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(passages, edit_rate)
            for batch in sliced(batches, at):
                keep = np.ones(batch.num_rows, bool)
                keep[[r[0] for r in index.search(*utf8(batch.column(at)))]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks_job(spark: SparkSession, source: str) -> DataFrame:
    """Every benchmark passage found in the documents; documents without one give no row."""
    return find_passages(load_table(spark, source, "documents"), load_table(spark, source, "benchmark"))

"""What each filter of a text corpus removes, in every order in which the filters can run.

For each part of the corpus and each range of its rows, every filter has a sorted list
of the rows that fail it.  The rows removed by a set of filters are the union of their
lists, merged by galloping: only the shorter list is walked, its places in the longer
one are found by binary search.  What a step removes is the difference of two unions.
Sizes add up over the ranges, so no task sees a whole part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from ..sources.tables import load_table
from .texts import checkpointed, sliced, utf8

#: Single-text filters of the corpus, and the filter for copies of an earlier text.
TEXT_FILTERS = ("A", "B", "C", "D")
COPY_FILTER = "E"
MARKS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes of a character after its first


def text_failures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Per text whether it fails each of ``TEXT_FILTERS``, and its digest.

    A: under 50 words.  B: under 65 % of the words are distinct.  C: over 5 % of the
    characters are capitals A-Z.  D: holds one of the marks ``#$%&*|``.
    """

    def per_text(which: np.ndarray) -> np.ndarray:
        before = np.append(0, np.cumsum(which[data]))
        return before[offsets[1:]] - before[offsets[:-1]]

    failing = np.zeros((len(offsets) - 1, len(TEXT_FILTERS)), bool)
    digests = []
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        raw = data[a:b].tobytes()
        words = raw.split()
        failing[i, :2] = len(words) < 50, 100 * len(set(words)) < 65 * len(words)
        digests.append(hashlib.sha256(raw).digest())
    characters = np.diff(offsets) - per_text(CONTINUES)
    failing[:, 2] = 100 * per_text(CAPITALS) > 5 * characters
    failing[:, 3] = per_text(MARKS) > 0
    return failing, digests


def failing_texts(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add a boolean column per filter (A to E, replaced if present): true where the row's text fails it.

    A null text is an empty one.  A text fails E if a row with a smaller id has the same text.
    """
    documents = documents.drop(*TEXT_FILTERS, COPY_FILTER)
    others = documents.drop(text)
    at = documents.columns.index(text)
    flags = [StructField(name, BooleanType()) for name in TEXT_FILTERS]
    schema = StructType([*others.schema.fields, *flags, StructField("_digest", BinaryType())])

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, at):
            failing, digests = text_failures(*utf8(batch.column(at)))
            columns = [c for i, c in enumerate(batch.columns) if i != at] + [pa.array(f) for f in failing.T] + [pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = checkpointed(documents.mapInArrow(compute, schema))
    # joined on the id as well, so that a text with very many copies meets one row only
    first = rows.groupBy("_digest").agg(F.min(id).alias(id)).withColumn("_first", F.lit(True))
    return rows.join(first, [id, "_digest"], "left").withColumn(COPY_FILTER, F.col("_first").isNull()).drop("_digest", "_first")


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The merged sorted lists, without repeats."""
    short, long = (a, b) if len(a) < len(b) else (b, a)
    at = np.searchsorted(long, short)
    new = np.ones(len(short), bool)
    inside = at < len(long)
    new[inside] = long[at[inside]] != short[inside]
    return np.insert(long, at[new], short[new])


def union_sizes(lists: list[np.ndarray]) -> np.ndarray:
    """The size of the union of every set of lists; bit ``i`` of its number stands for list ``i``."""
    unions = [np.empty(0, np.int64)]
    for i, members in enumerate(lists):
        unions += [union(unions[subset], members) for subset in range(1 << i)]
    return np.array([len(u) for u in unions])


def audit_filters(rows: DataFrame, filters: str, part: str, lost: dict[str, str], order_by: str) -> DataFrame:
    """Count per ``part``, order of the ``filters`` and step what the step's filter does.

    ``filters`` names boolean columns of one letter, true where a row fails; null counts
    as not failing.  ``lost`` maps output columns to boolean columns of ``rows``: of the
    rows with true, those are counted that the step removes.  Null parts count as the
    empty one.  Returns ``part``, ``filter_order``, ``step`` (from 1), ``kept``, ``removed``,
    ``redundant`` (failing, but removed before), ``unique_fails`` (failing no other
    filter), the columns of ``lost``, and ``shapley``: the rows that the filter removes,
    summed over all orders.
    """
    kinds = ["removed", *lost]
    flag = lambda name: F.coalesce(F.col(name), F.lit(False))
    # ranges of part and id split large parts; ids only order the lists, so repeated ones do no harm
    ranged = rows.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(order_by).alias("_id"), *[flag(f).alias(f"_{f}") for f in filters],
                         *[flag(c).alias(f"_lost{i}") for i, c in enumerate(lost.values())]).repartitionByRange("part", "_id").sortWithinPartitions("part", "_id")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            code = parts.indices.to_numpy()
            failing = np.column_stack([batch.column(2 + i).to_numpy(zero_copy_only=False) for i in range(len(filters))])
            counted = [np.ones(len(code), bool)] + [batch.column(2 + len(filters) + i).to_numpy(zero_copy_only=False) for i in range(len(lost))]
            for number, name in enumerate(parts.dictionary.to_pylist()):
                here = code == number
                sizes = [union_sizes([np.flatnonzero(here & among & failing[:, i]) for i in range(len(filters))]) for among in counted]
                columns = [pa.array([name] * len(sizes[0])), pa.array(np.arange(len(sizes[0]))), pa.array([int(here.sum())] * len(sizes[0])), *map(pa.array, sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "subset", "n", *[f"u{i}" for i in range(len(kinds))]])

    sizes = ranged.mapInArrow(count, "part string, subset long, n long, " + ", ".join(f"u{i} long" for i in range(len(kinds))))
    totals = sizes.groupBy("part", "subset").agg(F.sum("n").alias("n"), *[F.sum(f"u{i}").alias(f"u{i}") for i in range(len(kinds))])
    unions = totals.groupBy("part").agg(F.max("n").alias("_n"), F.array_sort(F.collect_list(F.struct("subset", *[f"u{i}" for i in range(len(kinds))]))).alias("_u"))

    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append((len(steps), "".join(filters[i] for i in order), step, 1 << f, before, before | 1 << f))
            before |= 1 << f
    plan = rows.sparkSession.createDataFrame(steps, "_at int, filter_order string, step int, _own int, _before int, _after int")
    told = unions.withColumn("_at", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(F.broadcast(plan), "_at")

    everything = (1 << len(filters)) - 1
    size = lambda subset, kind=0: F.get("_u", subset)[f"u{kind}"]
    removed = [size(F.col("_after"), i) - size(F.col("_before"), i) for i in range(len(kinds))]
    return told.select(
        "part", "filter_order", "step", "_own", (F.col("_n") - size(F.col("_after"))).alias("kept"), removed[0].alias("removed"),
        (size(F.col("_own")) - removed[0]).alias("redundant"),
        (size(F.lit(everything)) - size(F.lit(everything) - F.col("_own"))).alias("unique_fails"),
        *[c.alias(name) for name, c in zip(lost, removed[1:])],
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "_own"))).drop("_own")


def filter_audit_job(spark: SparkSession, source: str) -> DataFrame:
    """What each quality filter costs per source of the documents: good texts lost, toxic ones removed."""
    documents = failing_texts(load_table(spark, source, "documents").select("doc_id", "text", F.col("source").alias("part")))
    labels = load_table(spark, source, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))
    return audit_filters(documents.join(labels, "doc_id", "left"), "ABCDE", "part", {"good_lost": "_good", "toxic_lost": "_toxic"}, "doc_id")

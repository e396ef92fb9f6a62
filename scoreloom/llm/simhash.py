"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are cut into just enough segments that two of them within the
allowed distance agree in one segment up to a single bit.  Each fingerprint is
indexed under every variant of its segments with one bit left out; linked
fingerprints then meet under an equal variant, and comparing all 64 bits decides.
Equal fingerprints are merged first, and where many meet, only links that
connect them further are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.tables import load_table
from .components import connected_components
from .texts import checkpointed, sliced, utf8

BITS = 64
SEED = 42
#: Up to so many fingerprints under a variant are compared pair by pair.
FEW = 8


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles, repeats included; a text without words has 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist())], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` and ``bits`` (the fingerprint as a long) of every row; a null text counts as empty."""
    schema = StructType([documents.schema[id], StructField("bits", LongType())])

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            data, offsets = utf8(batch.column(1))
            raw, cuts = data.tobytes(), offsets.tolist()
            bits = [fingerprint(raw[a:b], shingle) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], schema.names)

    return documents.select(id, text).mapInArrow(compute, schema)


def variants(bits: str, distance: int) -> F.Column:
    """Every segment with one of its bits left out, as (number of the bit, rest of the segment)."""
    segments = distance // 2 + 1
    cuts = [BITS * k // segments for k in range(segments + 1)]
    masks = [(bit, sum(1 << b for b in range(low, high) if b != bit)) for low, high in zip(cuts, cuts[1:]) for bit in range(low, high)]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    return F.array(*[F.struct(F.lit(bit).alias("bit"), F.col(bits).bitwiseAND(F.lit(signed(mask)).cast("long")).alias("rest")) for bit, mask in masks])


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _connect(group: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected in ``group``: each found fingerprint leaves the search."""
    links, rest = [], group
    while len(rest) > 1:
        near, rest = rest[:1], rest[1:]
        while len(near) and len(rest):
            close = _apart(near[:64, None], rest[None]) <= distance
            hit = close.any(0)
            links.append((near[close.argmax(0)[hit]], rest[hit]))
            near, rest = np.append(near[64:], rest[hit]), rest[~hit]
    return links


def links_of_sorted(key: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``key``."""
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(starts, len(key)))
    small = np.repeat(sizes <= FEW, sizes)
    found = [link for s, n in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()) for link in _connect(bits[s : s + n], distance)]
    for step in range(1, min(FEW, len(key))):
        close = small[step:] & (key[step:] == key[:-step])
        if not close.any():
            break
        close &= _apart(bits[step:], bits[:-step]) <= distance
        found.append((bits[:-step][close], bits[step:][close]))
    return tuple(np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found)) if found else (bits[:0], bits[:0])


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between the distinct ``bits`` of ``prints`` that connect all within ``distance`` differing bits."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bits = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            new = tuple(batch.column(k).to_numpy() for k in (0, 1))
            if not len(new[0]):
                continue
            waiting.append(new)
            if new[0][-1] == waiting[0][0][0]:  # the run goes on
                continue
            key, bits = (np.concatenate(x) for x in zip(*waiting))
            whole = int(np.flatnonzero(key != key[-1])[-1]) + 1
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links_of_sorted(key[:whole], bits[:whole], distance)], ["a", "b"])
            waiting = [(key[whole:], bits[whole:])]
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links_of_sorted(*(np.concatenate(x) for x in zip(*waiting)), distance)], ["a", "b"])

    index = prints.select("bits").distinct().select("bits", F.explode(variants("bits", distance)).alias("v"))
    # the rest has the left-out bit free; a hash of both is one number to sort by, and all 64 bits are compared anyway
    index = index.select(F.xxhash64("v.bit", "v.rest").alias("key"), "bits")
    return index.repartition("key").sortWithinPartitions("key").mapInArrow(compute, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``id``, ``bits`` and ``component_id`` (the smallest id reachable over links) of every row.

    Texts without words, null ones included, have fingerprint 0 and are linked
    like any other.  Rows without an id can connect others but lend no id.
    """
    prints = checkpointed(fingerprints(documents, id, text, shingle))
    by_bits = checkpointed(prints.groupBy("bits").agg(F.min(id).alias("least")))
    roots = connected_components(near_links(by_bits, distance)).withColumnRenamed("node", "bits")
    groups = by_bits.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    groups = groups.join(groups.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("bits", "component_id")
    return prints.join(groups, "bits").select(id, "bits", "component_id")


def drop_near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents, with all their columns, without those linked to one of a smaller id; rows without an id stay."""
    extra = near_duplicates(documents, id, text, shingle, distance).where(F.col(id) != F.col("component_id")).select(id)
    return documents.join(extra, id, "left_anti").select(documents.columns)


def near_duplicates_job(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load_table(spark, source, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")

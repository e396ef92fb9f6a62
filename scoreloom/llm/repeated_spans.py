"""Removing long byte strings that an earlier document already holds.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  The comparison sorts the suffixes of many strings at
once, column by column: each round puts one more symbol in front of every string,
and the order of the new suffixes and their common prefixes follow from those of
the round before and the symbols just read in that order (the column's
Burrows-Wheeler transform).

Only strings that can recur are compared.  Every window of ``LENGTH`` bytes has an
anchor, its ``ANCHOR``-byte string of lowest hash, so equal windows have equal
anchors at the same place.  Documents travel in packs of bounded size: packs first
exchange the hashes of their anchors, then the fragments around anchors that
several documents share, and at last the spans to remove.  Fragments lie in
columns counted from their anchor, so equal windows start in the same column.
Each pack sends equal fragments once, whatever the number of its copies.

Fragments of one anchor meet in one bucket.  Anchors that very many packs hold would
crowd it, so their windows are dealt by a longer string instead: windows that start in
one of STEP neighbouring columns all cover the same LENGTH - STEP + 1 columns, and equal
windows agree in these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ..sources.tables import load_table
from .texts import utf8

LENGTH = 50
ANCHOR = 16
#: Windows of one anchor start in this many columns; their bytes lie in WIDTH columns.
STARTS = LENGTH - ANCHOR + 1
WIDTH = STARTS - 1 + LENGTH
#: Start columns of a piece of a common anchor's fragment; STARTS is a multiple of it.
STEP = 7
#: An anchor is common if more packs than this hold it.
CROWD = 64
#: Text bytes of a pack, and of the part of it whose anchors are found at once.
PACK_BYTES = 6 << 20
PART_BYTES = 1 << 20
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9))


def _hash(words: np.ndarray, more: np.ndarray) -> np.ndarray:
    code = (words * MIX[0]) ^ ((more + MIX[2]) * MIX[1])
    return (code ^ (code >> np.uint64(32))) * MIX[2]


def _digests(strings: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A hash of every row of bytes and its ``code``."""
    words = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8))).view(np.uint64)
    for k in range(words.shape[1]):
        code = _hash(words[:, k], code)
    return code


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first and last window, the anchor's place and its hash."""
    usable = np.ones(len(data), bool)
    start, end = offsets[:-1], offsets[1:]
    start, end = start[end > start], end[end > start]
    for back in range(1, LENGTH):  # no window starts in the last bytes of a text
        usable[np.maximum(end - back, start)] = False
    found = []
    for low in range(0, len(data) - LENGTH + 1, PART_BYTES):
        part = data[low : low + PART_BYTES + LENGTH - 1]
        words = part.astype(np.uint64)
        for n in (1, 2, 4):
            words = words[:-n] | (words[n:] << np.uint64(8 * n))
        code = _hash(words[:-8], words[8:])
        best = (code & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(code), dtype=np.uint64)
        size = 1
        while 2 * size <= STARTS:
            best = np.minimum(best[:-size], best[size:])
            size *= 2
        if size < STARTS:
            best = np.minimum(best[: size - STARTS], best[STARTS - size :])
        place = np.where(usable[low : low + len(best)], (best & np.uint64(0xFFFFFFFF)).astype(np.int64), -1)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        last = np.append(first[1:], len(place)) - 1
        first, last = first[keep := place[first] >= 0], last[keep]
        place = place[first]
        found.append((first + low, last + low, place + low, _hash(words[place + 8], words[place])))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3 + (np.empty(0, np.uint64),)


def find_repeats(columns: np.ndarray, first: np.ndarray, last: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every start column and string: is its window also in a string of a smaller owner?

    ``columns`` holds one string per column of the array and one symbol per row;
    windows of string ``i`` start in rows ``first[i]`` to ``last[i]``.
    """
    repeated = np.zeros((STARTS, columns.shape[1]), bool)
    order, common = np.arange(columns.shape[1]), np.zeros(columns.shape[1] + 1, np.uint8)
    for row in range(WIDTH - 1, -1, -1):
        transform = columns[row][order]
        to = np.argsort(transform, kind="stable")
        order, symbol = order[to], transform[to]
        shared = np.minimum.reduceat(common, to + 1)[:-1] + np.uint8(1)
        common[1:-1] = np.where(symbol[1:] == symbol[:-1], shared, 0)
        common[0] = common[-1] = 0
        if row < STARTS:
            inside = ((first <= row) & (row <= last))[order]
            owners = owner[order]
            starts = np.flatnonzero(common[:-1] < LENGTH)
            least = np.minimum.reduceat(np.where(inside, owners, np.iinfo(np.int64).max), starts)
            repeated[row, order] = inside & (owners > np.repeat(least, np.diff(np.append(starts, len(order)))))
    return repeated


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of a text as one."""
    order = np.lexsort((start, text))
    text, start, end = text[order], start[order], end[order]
    reach = np.maximum.accumulate(end + text * (1 << 32)) if len(text) else end
    new = np.append(True, (start + text * (1 << 32))[1:] > reach[:-1])[: len(text)]
    first = np.flatnonzero(new)
    return text[first], start[first], (reach[np.append(first[1:], len(text)) - 1] if len(first) else end) - text[first] * (1 << 32)


def _pack(table: pa.Table, id: str, text: str) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A pack's rows in an order that is always the same, their ids, and their bytes; a row without an id has none."""
    table = table.take(pc.sort_indices(table.select([id, text]).rename_columns(["i", "t"]), [("i", "ascending"), ("t", "ascending")])).combine_chunks()
    ids = table[id].cast(pa.int64())
    texts = pc.if_else(ids.is_valid(), table[text].cast(pa.binary()).cast(pa.large_binary()), pa.scalar(None, pa.large_binary())).combine_chunks()
    return table, ids.fill_null(0).to_numpy(), *utf8(texts if isinstance(texts, pa.Array) else texts.chunk(0))


def _table(schema: StructType | str, *columns) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.values())], names=list(schema))


ANCHORS = {"bucket": pa.int32(), "pack": pa.int64(), "hashes": pa.binary(), "several": pa.binary()}
SHARED = {"bucket": pa.int32(), "pack": pa.int64(), "shared": pa.binary(), "common": pa.binary()}
FRAGMENTS = {"bucket": pa.int32(), "pack": pa.int64(), "bytes": pa.binary(), "at": pa.binary(), "removed": pa.binary()}
SPANS = {"pack": pa.int64(), "spans": pa.binary()}
AT = np.dtype([("owner", "<i8"), ("text", "<i4"), ("origin", "<i4"), ("first", "u1"), ("last", "u1")])
SPAN = np.dtype([("text", "<i4"), ("start", "<i4"), ("end", "<i4")])


def _ddl(columns: dict) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in columns.items())


def _by_bucket(hashes: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Places of the hashes of each bucket that has any."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    return list(zip(present.tolist(), np.split(order, first[1:])))


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", pack_bytes: int = PACK_BYTES, characters: bool = False,
                   crowd: int = CROWD) -> DataFrame:
    """Add ``kept`` (the remaining bytes) and ``n_spans`` (removed runs) to every row; columns of these names are replaced.

    ``id`` is a whole number.  Null texts count as empty.  Rows with the same id
    take nothing from each other, and a row without an id neither loses bytes nor
    makes others lose any.  With ``characters``, a character goes as a whole if any
    of its bytes does, so that ``kept`` stays readable text.
    """
    documents = documents.drop("kept", "n_spans")
    own = "_pack"
    while own in documents.columns:
        own += "_"
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    packs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // pack_bytes))
    packed = documents.withColumn(own, F.pmod(F.xxhash64(id), F.lit(packs))).repartition(packs, own)

    def send_anchors(table: pa.Table) -> pa.Table:
        _, _, data, offsets = _pack(table, id, text)
        _, _, place, hashes = anchors(data, offsets)
        hashes, several = distinct_hashes(hashes, np.searchsorted(offsets, place, "right"))
        rows = [(b, table[own][0].as_py(), (hashes[k] // np.uint64(packs)).astype("<u4").tobytes(), np.packbits(several[k]).tobytes()) for b, k in _by_bucket(hashes, packs)]
        return _table(ANCHORS, *(zip(*rows) if rows else [[]] * 4))

    def find_shared(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, "<u4") for x in table["hashes"].to_pylist()]
        several = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(h)) for x, h in zip(table["several"].to_pylist(), hashes)])
        _, number, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        shared = (count + np.bincount(number, several, len(count)) > 1)[number]
        ends = np.cumsum([len(h) for h in hashes])[:-1]
        flags = ([np.packbits(p).tobytes() for p in np.split(which, ends)] for which in (shared, (count > crowd)[number]))
        return _table(SHARED, table["bucket"], table["pack"], *flags) if table.num_rows else _table(SHARED, *[[]] * 4)

    def send_fragments(table: pa.Table, flags: pa.Table) -> pa.Table:
        if not table.num_rows or not flags.num_rows:
            return _table(FRAGMENTS, *[[]] * 5)
        _, ids, data, offsets = _pack(table, id, text)
        first, last, place, hashes = anchors(data, offsets)
        owner = np.searchsorted(offsets, place, "right") - 1
        known, _ = distinct_hashes(hashes, owner)
        shared, common = np.zeros((2, len(known)), bool)
        bits = dict(zip(flags["bucket"].to_pylist(), zip(flags["shared"].to_pylist(), flags["common"].to_pylist())))
        for b, k in _by_bucket(known, packs):
            shared[k], common[k] = (np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)) for x in bits[b])
        number = np.searchsorted(known, hashes)
        use = shared[number]
        first, last, place, hashes, owner, split = (x[use] for x in (first, last, place, hashes, owner, common[number]))
        whole, first, last, hashes = pieces(data, first, last, place, hashes, split)
        place, owner = place[whole], owner[whole]
        at = np.zeros(len(place), AT)
        at["owner"], at["text"], at["origin"] = ids[owner], owner, place - offsets[owner] - STARTS + 1
        at["first"], at["last"] = first - place + STARTS - 1, last - place + STARTS - 1
        strings = fragments(data, place, at)
        alone = first_copies(strings, at)
        copies = np.flatnonzero(alone != np.arange(len(at)))
        known_spans = spans_of(at["text"][copies], at["origin"][copies] + at["first"][copies], at["origin"][copies] + at["last"][copies] + LENGTH)
        keep = np.flatnonzero(alone == np.arange(len(at)))
        rows = [(b, table[own][0].as_py(), strings[keep[k]].tobytes(), at[keep[k]].tobytes(), None) for b, k in _by_bucket(hashes[keep], packs)]
        if rows:
            rows[0] = (*rows[0][:4], known_spans.tobytes())
        return _table(FRAGMENTS, *(zip(*rows) if rows else [[]] * 5))

    def find_spans(table: pa.Table) -> pa.Table:
        at = [np.frombuffer(x, AT) for x in table["at"].to_pylist()]
        sizes = np.cumsum([len(x) for x in at])
        every = np.concatenate(at)
        columns = np.concatenate([np.frombuffer(x, np.uint8).reshape(-1, WIDTH) for x in table["bytes"].to_pylist()])
        repeated = find_repeats(np.ascontiguousarray(columns.T), every["first"], every["last"], every["owner"]).T
        edge = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        string, low = np.nonzero(edge == 1)
        high = np.nonzero(edge == -1)[1]
        spans = np.zeros(len(string), SPAN)
        spans["text"], spans["start"], spans["end"] = every["text"][string], every["origin"][string] + low, every["origin"][string] + high - 1 + LENGTH
        parts = np.split(spans, np.searchsorted(string, sizes[:-1]))
        return _table(SPANS, table["pack"], [(r or b"") + p.tobytes() for r, p in zip(table["removed"].to_pylist(), parts)])

    schema = StructType([*documents.schema.fields, StructField("kept", BinaryType()), StructField("n_spans", LongType())])

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table, _, _, _ = _pack(table, id, text)
        data, offsets = utf8(table[text].combine_chunks() if table.num_rows else pa.array([], pa.string()))
        spans = np.frombuffer(b"".join(found["spans"].to_pylist()), SPAN)
        owner, start, end = _merged(*(spans[c].astype(np.int64) for c in ("text", "start", "end")))
        count = np.int32 if len(data) < 1 << 31 else np.int64
        lost = np.zeros(len(data) + 1, np.int8)
        lost[offsets[owner] + start] += 1
        lost[offsets[owner] + end] -= 1
        stays = np.cumsum(lost[:-1], dtype=np.int8) == 0
        if characters and len(data):
            character = np.cumsum((data & 0xC0) != 0x80, dtype=count)
            broken = np.zeros(character[-1] + 1, bool)
            broken[character[~stays]] = True
            stays = ~broken[character]
        kept = np.append(count(0), np.cumsum(stays, dtype=count))[offsets]
        values = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[stays])]).cast(pa.binary())
        return table.drop_columns(own).append_column("kept", values).append_column("n_spans", pa.array(np.bincount(owner, minlength=len(offsets) - 1).astype(np.int64)))

    shared = packed.groupBy(own).applyInArrow(send_anchors, _ddl(ANCHORS)).groupBy("bucket").applyInArrow(find_shared, _ddl(SHARED))
    sent = packed.groupBy(own).cogroup(shared.groupBy("pack")).applyInArrow(send_fragments, _ddl(FRAGMENTS))
    spans = sent.groupBy("bucket").applyInArrow(find_spans, _ddl(SPANS))
    return packed.groupBy(own).cogroup(spans.groupBy("pack")).applyInArrow(cut, schema)


def distinct_hashes(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and whether several owners have each."""
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    found, first = np.unique(hashes, return_index=True)
    last = np.append(first[1:], len(hashes)) - 1
    return found, owner[first] != owner[last] if len(found) else np.empty(0, bool)


def pieces(data: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray, hashes: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows, those to ``split`` in pieces of STEP columns: number of the run, first and last window, and the hash to deal it by."""
    origin = place - STARTS + 1
    low, high = (first - origin) // STEP, (last - origin) // STEP
    count = np.where(split, high - low + 1, 1)
    run = np.repeat(np.arange(len(first)), count)
    piece = low[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    cut, start = split[run], origin[run] + piece * STEP
    first, last, hashes = np.where(cut, np.maximum(first[run], start), first[run]), np.where(cut, np.minimum(last[run], start + STEP - 1), last[run]), hashes[run]
    if cut.any():
        strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH - STEP + 1)[start[cut] + STEP - 1]
        hashes[cut] = _digests(strings, piece[cut].astype(np.uint64))
    return run, first, last, hashes


def fragments(data: np.ndarray, place: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The bytes of each fragment's windows, in their columns; zero elsewhere."""
    padded = np.concatenate([np.zeros(STARTS, np.uint8), data, np.zeros(WIDTH, np.uint8)])
    strings = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[place + 1]
    column = np.arange(WIDTH, dtype=np.uint8)
    strings[(column < at["first"][:, None]) | (column >= (at["last"] + LENGTH)[:, None])] = 0
    return strings


def first_copies(strings: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each fragment, the equal one with the smallest owner, or itself if that one has the same owner."""
    code = _digests(strings, at["first"].astype(np.uint64) * MIX[0] + at["last"].astype(np.uint64))
    order = np.lexsort((at["owner"], code))
    code = code[order]
    first = order[np.maximum.accumulate(np.where(np.append(True, code[1:] != code[:-1])[: len(code)], np.arange(len(code)), 0))]
    same = (strings[order] == strings[first]).all(1) & (at["first"][order] == at["first"][first]) & (at["last"][order] == at["last"][first])
    out = np.empty(len(order), np.int64)
    out[order] = np.where(same & (at["owner"][order] > at["owner"][first]), first, order)
    return out


def spans_of(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    text, start, end = _merged(*(x.astype(np.int64) for x in (text, start, end)))
    out = np.zeros(len(text), SPAN)
    out["text"], out["start"], out["end"] = text, start, end
    return out


def repeated_spans_job(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the hash of what remains."""
    cut = remove_repeats(load_table(spark, source, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

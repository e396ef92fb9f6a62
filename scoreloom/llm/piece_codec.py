"""Encoding texts as the pieces of a trained SentencePiece model, and decoding them.

A batch's text is indexed once with a suffix array.  Every piece of the vocabulary
is looked up there by binary search, which gives all places it occurs at; these
are the edges of the batch's segmentation graph, sorted by position.  Relaxation
then joins neighbouring segments along the best edge, first the best-scored one
and among equals the leftmost, until none is left, which is the segmentation the
model was trained for.  Characters without a piece become their bytes.

Words recur, and no piece spans two words, so the batch's text is indexed as its
distinct words.  Decoding is a lookup of the pieces' bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ..sources.tables import load_table
from .texts import Numbered, sliced, strings

#: File name of the vocabulary in the tokenizer folder.
MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Distinct words whose pieces a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Text bytes encoded at once; their graph takes about a hundred times as much memory.
GRAPH_BYTES = 2 << 20
NONE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: the bytes and score of every ordinary piece, and the ids that stand for single bytes."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray
    ordinary: np.ndarray
    byte_ids: np.ndarray
    unknown: int

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file; it must have byte pieces and take text as it is."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        single = {names[i]: i for i in ids if model.is_byte(i)}
        if len(single) != 256 or model.normalize("A  Ａ ") != f"{SPACE}A{SPACE * 2}Ａ{SPACE}":
            raise ValueError("only models with byte fallback and no text normalization are supported")
        special = np.array([model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids])
        raw = tuple(bytes([int(n[3:5], 16)]) if model.is_byte(i) else b"" if special[i] else n.encode() for i, n in enumerate(names))
        return cls(raw, np.array([model.get_score(i) for i in ids]), ~special, np.array([single[f"<0x{b:02X}>"] for b in range(256)]), model.unk_id())

    @cached_property
    def words(self) -> re.Pattern[str]:
        """Splits text where no piece can span: before a run of blanks, and around line ends."""
        names = [p.decode() for p, o in zip(self.pieces, self.ordinary) if o]
        if any(re.search(f"[^{SPACE}]{SPACE}", n) or "\n" in n for n in names):
            return re.compile("(?s).+")
        return re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and lengths of the ordinary pieces, their bytes as big-endian words, and which bits of those count."""
        ids = np.flatnonzero(self.ordinary)
        length = np.array([len(self.pieces[i]) for i in ids])
        size = -(-int(length.max()) // 8) * 8
        as_words = lambda rows: np.frombuffer(b"".join(r.ljust(size, b"\0") for r in rows), ">u8").astype(np.uint64).reshape(len(ids), -1)
        return ids, length, as_words(self.pieces[i] for i in ids), as_words(b"\xff" * n for n in length.tolist())


def edges(data: np.ndarray, vocabulary: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and id of every occurrence of every piece in ``data``, sorted by position.

    Suffixes are sorted by their first eight bytes; what a longer piece has
    beyond them is confirmed at each suffix that the search returns.
    """
    ids, length, words, bits = vocabulary.keys
    key = np.append(data, np.zeros(8 * words.shape[1] + 7, np.uint8)).astype(np.uint64)
    for n in (1, 2, 4):
        key = (key[:-n] << np.uint64(8 * n)) | key[n:]
    suffixes = np.argsort(key[: len(data)])
    ordered = key[suffixes]
    begin = np.searchsorted(ordered, words[:, 0], "left")
    times = np.searchsorted(ordered, words[:, 0] | ~bits[:, 0], "right") - begin
    start = suffixes[np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())]
    piece = np.repeat(np.arange(len(ids)), times)
    keep = start + length[piece] <= len(data)
    for w in range(1, words.shape[1]):
        long = np.flatnonzero(keep & (length > 8 * w)[piece])
        keep[long] = (key[start[long] + 8 * w] & bits[piece[long], w]) == words[piece[long], w]
    start, piece = start[keep], piece[keep]
    order = np.argsort(start * (int(length.max()) + 1) + length[piece])
    return start[order], length[piece[order]], ids[piece[order]]


def _joins(hit: np.ndarray, lead: np.ndarray, stop: np.ndarray, owner: np.ndarray, rank: np.ndarray, rank_of) -> np.ndarray:
    """Which of the equally good pairs ``hit`` join now: all of a word that do not overlap, from the left.

    If joining one of them opens a pair with a neighbour that is as good or better, that word joins
    only its leftmost one, so that the new pair gets its turn.
    """
    follows = np.append(False, (np.diff(hit) == 1) & (owner[hit[1:]] == owner[hit[:-1]]))
    run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(hit))))
    hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
    leftmost = np.append(True, owner[hit[1:]] != owner[hit[:-1]])
    if leftmost.all():
        return hit
    joined_before = np.append(False, np.diff(hit) == 2)
    left = np.maximum(hit - 1 - joined_before, 0)
    right = np.minimum(hit + 2, len(lead) - 1)
    opened = (owner[left] == owner[hit]) & (left < hit) & (rank_of(lead[left], stop[hit + 1]) <= rank[hit])
    opened |= (owner[right] == owner[hit]) & (right > hit + 1) & (rank_of(lead[hit], stop[right]) <= rank[hit])
    return hit[leftmost | ~np.isin(owner[hit], owner[hit[opened]])]


def segment(words: list[str], vocabulary: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words one after another, and how many each word has."""
    raw = [w.encode() for w in words]
    data = np.frombuffer(b"".join(raw), np.uint8)
    start, length, piece = edges(data, vocabulary)
    stride = int(length.max(initial=1)) + 1
    code = start * stride + length

    def edge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that covers bytes ``a`` to ``b``, or -1."""
        wanted = np.where(b - a < stride, a * stride + (b - a), -1)
        at = np.searchsorted(code, wanted).clip(max=max(len(code) - 1, 0))
        return np.where(code[at] == wanted, piece[at], -1) if len(code) else np.full(len(a), -1)

    lead = np.flatnonzero((data & 0xC0) != 0x80)  # segments start as single characters
    word_ends = np.cumsum([len(r) for r in raw])
    owner = np.searchsorted(word_ends, lead, "right")
    stop = np.append(lead[1:], len(data))
    # scores as whole numbers, lower is better; ties go to the left
    ranks = np.append(np.unique(-vocabulary.scores, return_inverse=True)[1], NONE)
    final_start, final_stop = [], []
    joined = edge(lead[:-1], stop[1:])
    rank = np.where(owner[:-1] == owner[1:], ranks[joined], NONE)
    rank = np.append(rank, NONE)[: len(lead)]
    while len(lead):
        firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        best = np.minimum.reduceat(rank, firsts)
        counts = np.diff(np.append(firsts, len(owner)))
        done = np.repeat(best == NONE, counts)
        if done.any():
            final_start.append(lead[done])
            final_stop.append(stop[done])
            lead, stop, owner, rank = lead[~done], stop[~done], owner[~done], rank[~done]
            best, counts = best[best != NONE], counts[best != NONE]
            if not len(lead):
                break
            firsts = np.cumsum(counts) - counts
        at = _joins(np.flatnonzero(rank == np.repeat(best, counts)), lead, stop, owner, rank, lambda a, b: ranks[edge(a, b)])
        stop[at] = stop[at + 1]
        keep = np.ones(len(lead), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))  # its place once the joined neighbours are gone
        lead, stop, owner, rank = lead[keep], stop[keep], owner[keep], rank[keep]
        for k in (at[at + 1 < len(lead)], at[at > 0] - 1):  # only pairs beside a join changed
            rank[k] = np.where(owner[k] == owner[k + 1], ranks[edge(lead[k], stop[k + 1])], NONE)
        rank[-1] = NONE
    lead, stop = (np.concatenate(x) if x else np.empty(0, int) for x in (final_start, final_stop))
    order = np.argsort(lead, kind="stable")
    lead, stop = lead[order], stop[order]
    found = edge(lead, stop)
    width = np.where(found >= 0, 1, stop - lead)
    ids = np.repeat(found, width)
    spelled = ids < 0
    ids[spelled] = vocabulary.byte_ids[data[(np.repeat(lead - np.cumsum(width) + width, width) + np.arange(len(ids)))[spelled]]]
    return ids.astype(np.int32), np.bincount(np.searchsorted(word_ends, lead, "right"), width, len(words)).astype(np.int64)


class Encoder:
    """Encodes batches of texts, remembering the pieces of words it has met."""

    def __init__(self, vocabulary: Pieces) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.seen = Numbered()
        self.ids, self.first, self.count = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> pa.Array:
        """The piece ids of each text, as an Arrow list array."""
        if len(self.seen) > REMEMBERED_WORDS:
            self.forget()
        split, number, known = self.vocabulary.words.findall, self.seen.__getitem__, len(self.seen)
        words = [split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        parts = [np.fromiter(map(number, w), np.int32, len(w)) for w in words]
        if len(self.seen) > known:
            ids, count = segment(list(islice(self.seen, known, None)), self.vocabulary)
            self.first = np.append(self.first, len(self.ids) + np.cumsum(count) - count)
            self.ids, self.count = np.append(self.ids, ids), np.append(self.count, count)
        word = np.concatenate([np.empty(0, np.int32), *parts])
        first, times = self.first[word], self.count[word]
        total = np.append(0, np.cumsum(times))
        flat = self.ids[np.repeat(first - total[:-1], times) + np.arange(total[-1])]
        return pa.ListArray.from_arrays(pa.array(total[np.cumsum([0, *map(len, words)])], pa.int32()), pa.array(flat, pa.int32()))


def decode_ids(column: pa.Array, vocabulary: Pieces) -> pa.Array:
    """The text of each list of ids; broken byte runs become U+FFFD."""
    lengths = np.array([len(p) for p in vocabulary.pieces])
    starts = np.cumsum(lengths) - lengths
    store = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
    ids = column.flatten().to_numpy(zero_copy_only=False)
    size = lengths[ids]
    total = np.append(0, np.cumsum(size))
    data = store[np.repeat(starts[ids] - total[:-1], size) + np.arange(total[-1])].tobytes()
    offsets = column.offsets.to_numpy()
    cuts = total[offsets - offsets[0]].tolist()
    return pa.array([data[a:b].decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ") for a, b in zip(cuts, cuts[1:])], pa.string())


def encode(documents: DataFrame, vocabulary: Pieces, text: str = "text", ids: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """Add the column ``ids`` with the pieces of ``text``; a column of that name is replaced.

    Null and empty texts have no pieces.  With ``decoded``, a column of that name
    gets the text that the pieces spell, from the same pass over the rows.
    """
    documents = documents.drop(ids, *filter(None, [decoded]))
    at = documents.columns.index(text)
    schema = StructType([*documents.schema.fields, StructField(ids, ArrayType(IntegerType())), *(StructField(c, StringType()) for c in (decoded,) if c)])

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in sliced(batches, at, GRAPH_BYTES):
            found = encoder.encode(strings(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found, *([decode_ids(found, vocabulary)] if decoded else [])], schema.names)

    return documents.mapInArrow(compute, schema)


def decode(encoded: DataFrame, vocabulary: Pieces, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` spelled out from ``ids``; a column of that name is replaced.

    A null list gives an empty text.  Texts come back as they were, except that
    the model writes the character U+2581 for blanks and so returns it as one.
    """
    encoded = encoded.drop(text)
    at = encoded.columns.index(ids)
    schema = StructType([*encoded.schema.fields, StructField(text, StringType())])

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_ids(batch.column(at), vocabulary)], schema.names)

    return encoded.mapInArrow(compute, schema)


def default_vocabulary(folder: str | None = None) -> Pieces:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Pieces.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return encode(load_table(spark, source, "documents").select("doc_id", "text"), default_vocabulary(), decoded="decoded").drop("text")

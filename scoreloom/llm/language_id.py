"""Language of whole texts, and of the spans of mixed-language texts.

Every word gets a log-likelihood under each learned language from its character
n-grams.  The word's script (from Unicode ranges) first narrows the candidates to
languages written in it.  A Viterbi pass with a penalty for switching then labels
the words, so that a span changes language only where several words agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .texts import Numbered, checkpointed, held_out, sliced, strings, uniform

#: Letters with their combining marks; other numbers than digits are no letters.
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
BUCKETS = 1 << 16
#: First code points of the blocks told apart, and the script of each block.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x1100, 0x1E00, 0x1F00, 0x3040, 0x3100, 0xAC00, 0xD7B0])
SCRIPTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 0, 1, 9, 10, 8, 11])
#: Added to the score of a language that is not written in the word's script.
WRONG_SCRIPT = -1e4


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the 1- to 4-grams of each word (with its edges), the word of each, and each word's script."""
    joined = "".join(f"\x02{w}\x03" for w in words)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(ends, lengths) - np.arange(len(points))  # characters up to the word's end
    code, found, owner = np.zeros(len(points), np.uint64), [], []
    for n in range(1, 5):
        code = code[: len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :] + np.uint64(n)
        whole = left[: len(code)] >= n
        found.append((((code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48))[whole].astype(np.int32))
        owner.append(word[: len(code)][whole])
    script = SCRIPTS[np.searchsorted(SCRIPT_STARTS, points[ends - lengths + 1], "right") - 1]
    return np.concatenate(found), np.concatenate(owner), script


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram bucket and language, and which scripts each language uses."""

    languages: tuple[str, ...]
    table: np.ndarray
    written: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        bucket, owner, script = _grams(words)
        scores = np.stack([np.bincount(owner, self.table[bucket, k], len(words)) for k in range(len(self.languages))], 1)
        fits = self.written[script]
        return np.where(fits | ~fits.any(1, keepdims=True), scores, scores + WRONG_SCRIPT).astype(np.float32)


def fit_languages(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", max_rows: int = 20_000) -> LanguageModel:
    """Learn from rows that are not held out and have a language; about ``max_rows`` of each language at most.

    A language is learned only if one of its sampled texts has a letter.
    """
    known = documents.where(~held_out(id) & F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("_text"), F.col(lang).cast("string").alias("_lang"), F.col(id).alias("_id"))
    sizes = {r["_lang"]: r["count"] for r in known.groupBy("_lang").count().collect()}
    large = [(k, max_rows / n) for k, n in sizes.items() if n > max_rows]
    if large:
        shares = F.broadcast(documents.sparkSession.createDataFrame(large, "_lang string, _share double"))
        known = known.join(shares, "_lang", "left").where(F.col("_share").isNull() | (uniform("_id") < F.col("_share")))
    sample = known.select("_text", "_lang", F.pmod(F.xxhash64("_id", "_text"), F.lit(4)).alias("_part"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in sliced(batches, max_bytes=1 << 20):  # n-grams take many times the text's bytes
            by_lang: dict[str, list[str]] = {}
            for t, k in zip(strings(batch.column(0)), batch.column(1).to_pylist()):
                by_lang.setdefault(k, []).extend(WORDS.findall(t.lower()))
            for k, words in by_lang.items():
                if words:
                    grams, scripts = seen.setdefault(k, (np.zeros(BUCKETS), np.zeros(SCRIPTS.max() + 1)))
                    bucket, _, script = _grams(words)
                    grams += np.bincount(bucket, minlength=BUCKETS)
                    scripts += np.bincount(script, minlength=len(scripts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array([g.tobytes() for g, _ in seen.values()], pa.binary()), pa.array([s.tobytes() for _, s in seen.values()], pa.binary())],
            ["lang", "grams", "scripts"])

    counts: dict[str, list[np.ndarray]] = {}
    # the sample of a language is bounded, so four parts do; each sends one table
    tables = sample.repartition(4 * max(1, len(sizes)), "_lang", "_part").mapInArrow(count, "lang string, grams binary, scripts binary")
    for r in checkpointed(tables).toLocalIterator():  # all parts are counted at once, then fetched one by one
        total = counts.setdefault(r["lang"], [np.zeros(BUCKETS), np.zeros(SCRIPTS.max() + 1)])
        total[0] += np.frombuffer(r["grams"])
        total[1] += np.frombuffer(r["scripts"])
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros((SCRIPTS.max() + 1, 0), bool))
    grams = np.stack([counts[k][0] / counts[k][0].sum() for k in languages], 1)
    grams = 0.95 * grams + 0.05 * grams.mean(1, keepdims=True) + 1e-7  # n-grams unseen in all languages favour none
    scripts = np.stack([counts[k][1] for k in languages], 1)
    return LanguageModel(languages, np.log(grams).astype(np.float32), scripts > 0.01 * scripts.sum(0))


def label_words(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word of many texts at once; ``scores`` holds the texts' words one after another.

    All texts advance together, one word per step, longest texts first, so that
    the texts still running are always a prefix.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")  # texts with more than t words
    number = np.min_scalar_type(scores.shape[1])
    came = np.zeros(scores.shape, number)
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for t, n in enumerate(running.tolist()):
        at, now = starts[:n] + t, best[:n]
        top = now.argmax(1)
        moved = now[np.arange(n), top] - penalty
        stays = now >= moved[:, None]
        came[at] = np.where(stays, np.arange(scores.shape[1]), top[:, None])
        now[:] = np.where(stays, now, moved[:, None]) + scores[at]
    labels = np.zeros(len(scores), number)
    state = best.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return labels


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``; columns of these names are replaced.

    ``lang_pred`` is the language of most words (the first in name order on a
    tie), ``score`` the share of such words times their probability of being in that
    language and no other, ``spans`` the runs of words in one language.  Texts without a letter,
    null and empty ones get ``und``, score 0 and no spans.
    """
    documents = documents.drop("lang_pred", "score", "spans")
    at = documents.columns.index(text)
    schema = documents.limit(0).selectExpr("*", "'' lang_pred", "0D score", "cast(null as array<struct<lang: string, words: int>>) spans").schema

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for batch in sliced(batches, at):
            seen = Numbered()
            ids, lengths = [], np.zeros(batch.num_rows, np.int64)
            for i, t in enumerate(strings(batch.column(at))):
                words = WORDS.findall(t.lower()) if len(model.languages) else []
                ids.append(np.fromiter(map(seen.__getitem__, words), np.int32, len(words)))
                lengths[i] = len(words)
            pred, score = np.full(len(lengths), len(names) - 1), np.zeros(len(lengths))
            runs, run_lengths, per_text = np.zeros(0, int), np.zeros(0, int), np.zeros(len(lengths), int)
            if seen:
                scores = model.word_scores(list(seen))[np.concatenate(ids)]
                labels = label_words(scores, lengths, penalty)
                full = np.flatnonzero(lengths)
                starts = (np.cumsum(lengths) - lengths)[full]
                owner = np.repeat(np.arange(len(full)), lengths[full])
                votes = np.bincount(owner * len(model.languages) + labels, minlength=len(full) * len(model.languages)).reshape(len(full), -1)
                pred[full] = votes.argmax(1)
                total = np.add.reduceat(scores * (labels == pred[full][owner])[:, None].astype(float), starts, 0)
                share = np.exp(total - total.max(1, keepdims=True))
                score[full] = (votes * share / share.sum(1, keepdims=True))[np.arange(len(full)), pred[full]] / lengths[full]
                new = np.append(True, (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1]))
                first = np.flatnonzero(new)
                runs, run_lengths = labels[first], np.diff(np.append(first, len(labels)))
                per_text[full] = np.bincount(owner[first], minlength=len(full))
            spans = pa.StructArray.from_arrays([pa.array(names[runs], pa.string()), pa.array(run_lengths, pa.int32())], ["lang", "words"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[pred], pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), spans)],
                schema.names)

    return documents.mapInArrow(compute, schema)


def language_job(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = load_table(spark, source, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents)
    return identify(documents.select("doc_id", "text"), model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")

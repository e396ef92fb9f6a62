"""Text quality scores from positive-unlabelled learning.

Only texts known to be good are trusted as labels; the other class is never
labelled, it is inferred from unlabelled text.  A linear model on character-shape
statistics minimises the non-negative unbiased risk

    prior * E_good[l(g)] + max(0, E_unlabelled[l(-g)] - prior * E_good[l(-g)])

with the logistic loss ``l``, so its sigmoid estimates the probability that a
text is good.  Trusted texts may be sampled (``max_rows``); all other texts enter the
fit.  It starts from a sample's solution and is then corrected by the slope of the risk
over all texts, which every task sums for its own.  Scoring is a map without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from ..sources.tables import load_table
from .texts import bounded_sample, checkpointed, held_out, sliced, utf8

#: Texts scoring at least this are kept.
KEEP_SCORE = 0.7
#: Weight of the squared weights in the risk.
DECAY = 1e-5


def _shapes() -> np.ndarray:
    """Byte to one of 16 shapes: letters, digits, white space, and kinds of marks."""
    shape = np.full(256, 15, np.uint8)
    for k, chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "\t\r\v\f",
                               ".", ",;:", "!?", "'\"`", "()[]{}", "-_/\\", "#*$%&@", "<>|=+~^")):
        shape[np.frombuffer(chars.encode(), np.uint8)] = k
    shape[128:] = 14
    return shape


SHAPES = _shapes()
FEATURES = 256 + 4


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: roots of the shares of neighbouring shape pairs, and repetition and length measures."""
    shape = SHAPES[data]
    pairs = (shape[:-1] << 4) | shape[1:]
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b - a > 1:
            out[i, :256] = np.bincount(pairs[a : b - 1], minlength=256) / (b - a - 1)
        raw = data[a:b].tobytes()
        words, lines = raw.split(), raw.split(b"\n")
        n = max(len(words), 1)
        out[i, 256:] = len(set(words)) / n, len(set(lines)) / len(lines), min((b - a) / n, 40) / 40, np.log1p(n) / 12
    np.sqrt(out[:, :256], out=out[:, :256])
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the linear model, its bias, and the class prior it was fitted with."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30).astype(float)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def minimise_risk(p: np.ndarray, u: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = DECAY) -> np.ndarray:
    """Weights and bias that minimise the non-negative risk of standardised good and unlabelled rows, by gradient steps."""
    w = np.zeros(p.shape[1] + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        gp, gu = p @ w[:-1] + w[-1], u @ w[:-1] + w[-1]
        negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        if negative >= 0:
            of_good, of_rest = np.full(len(p), -prior / len(p)), _sigmoid(gu) / len(u)
        else:  # the estimate of the other class's risk fell below zero: step back from over-fitting it
            of_good, of_rest = prior * _sigmoid(gp) / len(p), -_sigmoid(gu) / len(u)
        slope = np.append(p.T @ of_good + u.T @ of_rest + decay * w[:-1], of_good.sum() + of_rest.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return w


def _summed(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all feature rows of ``terms`` (a vector per batch); only one vector leaves each task."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + terms(_matrix(batch.column(0).to_pylist()))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    found = rows.select("x").mapInArrow(compute, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    return np.array([r["value"] for r in found])


def correct_by_all(w: np.ndarray, p: np.ndarray, u: np.ndarray, rows: DataFrame, mean: np.ndarray, spread: np.ndarray, prior: float,
                   rounds: int = 6, decay: float = DECAY) -> np.ndarray:
    """Move a sample's solution ``w`` to that of all ``rows``.

    Each round follows the rule of ``minimise_risk`` with the slope over all rows; the
    sample's curvature only sets the length of the steps, which get shorter.
    """
    full = np.column_stack([u, np.ones(len(u))])
    for step in range(1, rounds + 1):

        def terms(x: np.ndarray) -> np.ndarray:
            z = (x - mean) / spread
            g = z @ w[:-1] + w[-1]
            pull = _sigmoid(g)
            return np.concatenate([[len(g), np.logaddexp(0, g).sum()], pull @ z, [pull.sum()]])

        n, loss, *pull = _summed(rows, terms)
        of_rest, gp = np.array(pull) / n, p @ w[:-1] + w[-1]
        if loss / n >= prior * np.logaddexp(0, gp).mean():
            slope = of_rest - prior * np.append(p.mean(0), 1.0)
        else:
            of_good = _sigmoid(gp) * prior / len(p)
            slope = np.append(p.T @ of_good, of_good.sum()) - of_rest
        slope += decay * np.append(w[:-1], 0.0)
        own = _sigmoid(full @ w)
        curve = (full * (own * (1 - own))[:, None]).T @ full / len(u) + np.eye(len(w)) * 0.01
        w = w - np.linalg.solve(curve, slope) / (2 * step)
    return w


def _matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float16).reshape(-1, FEATURES).astype(np.float32)


def _feature_rows(texts: DataFrame) -> DataFrame:
    """The features ``x`` of column ``_text``, in half precision, next to ``_id``."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            x = features(*utf8(batch.column(0))).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column(1)], ["x", "_id"])

    return texts.select("_text", "_id").mapInArrow(compute, StructType([StructField("x", BinaryType()), texts.schema["_id"]]))


def fit_quality(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
                max_rows: int = 10_000, prior: float | None = None) -> QualityModel:
    """Fit on the rows of ``documents`` and ``labels`` that are not held out.

    Trusted positives are rows with ``label`` 1; everything else in ``documents``
    is unlabelled text.  At most about ``max_rows`` positives are used, and all of the
    other texts.  Without a
    ``prior`` the share of good texts is estimated from the labelled rows.  With
    no positives or no text, every text gets the prior (0.5 if unknown).
    """
    known = labels.where(~held_out(id) & F.col(label).isNotNull()).select(F.col(id).alias("_id"), F.col(label).alias("_y")).distinct()
    if prior is None:
        prior = known.agg(F.avg(F.col("_y").cast("double"))).first()[0]
        prior = 0.5 if prior is None else min(max(prior, 0.01), 0.99)
    good = F.broadcast(bounded_sample(known.where("_y = 1").select("_id"), max_rows, "_id"))
    usable = documents.where(~held_out(id)).select(F.col(text).alias("_text"), F.col(id).alias("_id"))
    rows = checkpointed(_feature_rows(usable))
    positives = _matrix([r["x"] for r in rows.join(good, "_id", "left_semi").select("x").collect()])
    sample = _matrix([r["x"] for r in bounded_sample(rows, max_rows, "_id").select("x").collect()])
    if not len(positives) or not len(sample):
        return QualityModel(np.zeros(FEATURES, np.float32), float(np.log(prior / (1 - prior))), prior)
    n, *sums = _summed(rows, lambda x: np.concatenate([[len(x)], x.sum(0, dtype=float), (x.astype(float) ** 2).sum(0)]))
    mean, squares = np.array(sums).reshape(2, -1) / n
    spread = np.sqrt(np.maximum(squares - mean**2, 0)) + 0.01
    p, u = (positives - mean) / spread, (sample - mean) / spread
    w = minimise_risk(p, u, prior)
    if len(sample) < n:
        w = correct_by_all(w, p, u, rows, mean, spread, prior)
    weights = w[:-1] / spread
    return QualityModel(weights.astype(np.float32), float(w[-1] - mean @ weights), prior)


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score", at_least: float | None = None) -> DataFrame:
    """Add the column ``score`` (0 to 1); a column of that name is replaced.

    With ``at_least``, only rows scoring that much are returned.  Null and empty
    texts are scored like any other, by the model's value for no text.
    """
    documents = documents.drop(score)
    at = documents.columns.index(text)
    schema = StructType([*documents.schema.fields, StructField(score, DoubleType())])

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, at):
            found = model.score(features(*utf8(batch.column(at))))
            out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, score])
            yield out if at_least is None else out.filter(pa.array(found >= at_least))

    return documents.mapInArrow(compute, schema)


def quality_scores_job(spark: SparkSession, source: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 where the text is good enough to train on."""
    documents = load_table(spark, source, "documents").select("doc_id", "text")
    model = fit_quality(documents, load_table(spark, source, "labels"))
    return score_quality(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))

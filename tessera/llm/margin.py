"""Scores texts with a linear support vector machine over character n-grams weighted by class.

Each n-gram that a text holds counts once, scaled by how much likelier it is under one label
than under the other; a hinge-loss model over these is fitted by dual coordinate descent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import and_, eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import labelled_sample, read, whole_text

BUCKETS = 1 << 15  # n-grams are hashed to this many features
ORDERS = (1, 2, 3)  # bytes in an n-gram
SAMPLE = 8_000  # labelled documents at most, of 4 KB each, which bounds the fit and what the driver holds
SMOOTHING = 1.0
COST = 1.0
BLOCK = 1 << 20  # bytes of a text whose n-grams are held at once


def ngrams(text: bytes) -> np.ndarray:
    """Which features the whole text holds, as booleans.

    The last two stand for all word pairs and triples that say one word again.
    """
    held = np.zeros(BUCKETS + 2, bool)
    words = text.split()
    again = list(map(eq, words, words[1:]))
    held[BUCKETS] = any(again)
    held[BUCKETS + 1] = any(map(and_, again, again[1:]))
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK + max(ORDERS) - 1].astype(np.uint32)
        code = np.zeros(len(block), np.uint32)
        for k in range(max(ORDERS)):
            code = code[: len(block) - k] * np.uint32(257) + block[k:] + np.uint32(1)
            if k + 1 in ORDERS:
                held[(code * np.uint32(2654435769)) >> np.uint32(32 - 15)] = True
    return held


class Model(NamedTuple):
    """Per feature, the scale and the scaled weight; slope and offset turn margins into chances."""

    scale: np.ndarray
    weight: np.ndarray
    slope: float
    offset: float

    def margin(self, held: np.ndarray) -> float:
        at = np.flatnonzero(held)
        length = np.sqrt((self.scale[at] ** 2).sum())
        return float(self.weight[at].sum() / length) if length else 0.0

    def chance(self, held: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(held) + self.offset, -30, 30))))


def _hinge(texts: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, passes: int = 20) -> np.ndarray:
    """Weights of the hinge-loss model: each step solves the dual problem for one text alone."""
    weight = np.zeros(len(scale))
    rows = []
    for at in texts:
        x = scale[at]
        rows.append((at, x / (np.sqrt((x**2).sum()) or 1.0)))
    dual = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            after = min(max(dual[i] + 1 - signs[i] * (weight[at] @ x), 0.0), COST)
            if after != dual[i]:
                weight[at] += (after - dual[i]) * signs[i] * x
                moved = max(moved, abs(after - dual[i]))
                dual[i] = after
        if moved < 1e-3:
            break
    return weight


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (margin, label), by Newton's method."""
    x = np.c_[margins, np.ones(len(margins))]
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2, x.T @ (labels - p) - 1e-2 * fit)
        fit = fit + step
        if np.abs(step).max() < 1e-9:
            break
    return float(fit[0]), float(fit[1])


def fit_model(texts: list[np.ndarray], labels: np.ndarray) -> Model:
    """A model from texts (their features' numbers) and labels 0 and 1; every fourth text only calibrates."""
    counted = np.arange(len(texts)) % 4 != 3
    if len(set(labels[counted])) < 2 or len(set(labels[~counted])) < 2:
        counted[:] = True
    held = np.full((2, BUCKETS + 2), SMOOTHING)
    for i in np.flatnonzero(counted):
        held[labels[i], texts[i]] += 1
    scale = np.log(held[1] / held[1].sum()) - np.log(held[0] / held[0].sum())
    weight = _hinge([texts[i] for i in np.flatnonzero(counted)], scale, 2.0 * labels[counted] - 1) * scale
    model = Model(scale, weight, 1.0, 0.0)
    judged = np.flatnonzero(~counted) if not counted.all() else np.arange(len(texts))
    flags = np.zeros(BUCKETS + 2, bool)
    margins = []
    for i in judged:
        flags[texts[i]] = True
        margins.append(model.margin(flags))
        flags[texts[i]] = False
    slope, offset = _calibrate(np.array(margins), labels[judged])
    return model._replace(slope=slope, offset=offset)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Model | None:
    """A model of ``docs`` labelled by ``labels`` (id, label 0 or 1), from at most ``sample`` of them, chosen by hash.

    Only the sampled documents' features reach Spark's driver. Texts with equal features and label count once.
    Returns None unless both labels occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.packbits(ngrams(text.as_buffer().to_pybytes())).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(held, pa.binary())], ["id", "label", "held"])

    rows = labelled_sample(docs, labels, sample, id_col, text_col).mapInArrow(run, "id long, label int, held binary")
    known = rows.groupBy("id").agg(F.min("label").alias("label"), F.min("held").alias("held")).drop("id")
    found = sorted({(bytes(r["held"]), r["label"]) for r in known.collect()}, key=lambda r: zlib.crc32(r[0]))
    if len({label for _, label in found}) < 2:
        return None
    features = [np.flatnonzero(np.unpackbits(np.frombuffer(held, np.uint8), count=BUCKETS + 2)).astype(np.uint16) for held, _ in found]
    return fit_model(features, np.array([label for _, label in found]))


def score_texts(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row: the chance of label 1, by the whole text.

    NULL texts are empty; those, and all texts without a model, score what a text without any
    n-gram does: by the calibration's offset, or 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitted = shared.value
            scores = [fitted.chance(ngrams(t.as_buffer().to_pybytes())) if fitted else 0.5 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality; a third of the ids, by their hash, is held out from training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

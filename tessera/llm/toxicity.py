"""Scores texts for toxicity with two Kneser-Ney language models, one of each class.

A word counts by the different words it follows. What a class has rarely seen is left to the
counts of the whole corpus, which both classes share.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, labelled_sample, read, stored, whole_text

WORDS = re.compile(r"[^\W\d_]+")
PASSAGE = 3  # words; insults are few within long ordinary texts, and whole texts drown them
DISCOUNT = 3  # contexts that a class must exceed before its own count of a word says anything
SAMPLE = 12_000  # labelled documents at most, which bounds the models and what the driver holds


class ClassModels:
    """Continuation counts of both classes over a shared lower order.

    ``contexts`` gives, per word, how many different words it follows in ordinary and in toxic
    texts and in the whole corpus; ``totals`` are the sums over all words, and ``freed`` what the
    discount takes from each class. Each class hands that weight to the shared counts.
    """

    def __init__(self, contexts: dict[str, tuple[int, int, int]], totals: tuple[int, int, int], freed: tuple[int, int]):
        def likelihood(c: int, counts: tuple[int, int, int]) -> float:
            return (max(counts[c] - DISCOUNT, 0) + freed[c] * counts[2] / totals[2]) / totals[c]

        self.word = {w: math.log(likelihood(1, n) / likelihood(0, n)) for w, n in contexts.items()}
        self.other = math.log(freed[1] / totals[1] / (freed[0] / totals[0]))  # only the shared counts know the word

    def ratio(self, text: str) -> float:
        """The log-likelihood ratio per word of the most toxic passage, 0 without words."""
        ratios = np.array([self.word.get(w, self.other) for w in WORDS.findall(text.lower())])
        if not len(ratios):
            return 0.0
        passage = min(PASSAGE, len(ratios))
        total = np.r_[0.0, np.cumsum(ratios)]
        return float((total[passage:] - total[:-passage]).max() / passage)


class Calibration:
    """Turns ratios into chances of the label: the closest rising curve through held-back texts."""

    def __init__(self, ratios: np.ndarray, labels: np.ndarray):
        blocks: list[tuple[float, float, float, int]] = []  # least and largest ratio, sum of labels, texts
        for x, y in sorted(zip(ratios, labels)):
            low, high, toxic, n = x, x, y, 1
            while blocks and blocks[-1][2] * n >= toxic * blocks[-1][3]:
                before = blocks.pop()
                low, toxic, n = before[0], toxic + before[2], n + before[3]
            blocks.append((low, high, toxic, n))
        self.at = np.array([x for low, high, _, _ in blocks for x in (low, high)])
        # Half a text of either kind keeps small blocks from certainty.
        self.chance = np.maximum.accumulate([(toxic + 0.5) / (n + 1) for _, _, toxic, n in blocks for _ in (0, 1)])

    def __call__(self, ratios: np.ndarray) -> np.ndarray:
        order = 1 / (1 + np.exp(-np.clip(ratios, -30, 30)))  # tells equal chances apart
        return 0.99 * np.interp(ratios, self.at, self.chance) + 0.01 * order


def followed(texts: DataFrame, *keep: str) -> DataFrame:
    """Each word of ``text`` with the word before it, empty for the first, beside the columns to ``keep``."""
    words = texts.select(*keep, F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "").alias("words"))
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"))
    return words.select(*keep, F.inline(pairs).alias("before", "word")).where("word IS NOT NULL")


def corpus_contexts(docs: DataFrame, words: list[str]) -> list[int]:
    """How many different words each of ``words`` follows in all ``docs``; last, how many all other words do together.

    All words outside ``words`` count as one, also where another follows them. ``words`` is
    broadcast and must be bounded, as those of a sample are.
    """
    most = len(words)
    numbers = F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(words)), "number long, word string"))
    after = numbers.toDF("after", "before")
    number, before = F.coalesce("number", F.lit(most)), F.coalesce("after", F.lit(most))
    starts = F.col("before") == ""
    pairs = followed(docs).join(numbers, "word", "left").join(after, "before", "left")
    pairs = pairs.select((F.when(starts, most + 1).otherwise(before) * (most + 1) + number).alias("pair")).distinct()
    found = dict(pairs.groupBy(F.col("pair") % (most + 1)).count().collect())
    return [found.get(i, 0) for i in range(most + 1)]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[ClassModels, Calibration] | None:
    """Models of ``docs`` (id and text) labelled by ``labels`` (id, label); None unless both labels occur.

    At most ``sample`` labelled documents are used, chosen by hash; only these are fetched, and
    stored once. Three quarters of their texts are counted, the others calibrate the scores.
    Repeated texts count once, as toxic if any is labelled so. The shared counts cover all ``docs``.
    """
    chosen = labelled_sample(docs, labels, sample).groupBy("text").agg(F.max("label").alias("label"))
    texts = stored(chosen.select("text", "label", (F.pmod(F.xxhash64("text"), F.lit(4)) > 0).alias("counted")))
    by_class = [F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)]
    counts = cut(followed(texts.where("counted"), "label").distinct().groupBy("word").agg(*by_class))
    sums = [F.coalesce(F.sum(n), F.lit(0)) for c in ("n0", "n1") for n in (F.col(c), F.least(c, F.lit(DISCOUNT)))]
    total0, freed0, total1, freed1 = counts.agg(*sums).first()
    if not total0 or not total1:
        return None
    known = counts.where(F.greatest("n0", "n1") > DISCOUNT).collect()
    shared = corpus_contexts(docs, [r["word"] for r in known])
    contexts = {r["word"]: (r["n0"], r["n1"], n) for r, n in zip(known, shared)}
    models = ClassModels(contexts, (total0, total1, sum(shared)), (freed0, freed1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [models.ratio(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], ["x", "label"])

    rows = texts.where("NOT counted").select("text", "label").mapInArrow(measure, "x double, label int").collect()
    labels = np.array([r["label"] for r in rows], float)
    if len(set(labels)) < 2:
        return None
    return models, Calibration(np.array([r["x"] for r in rows]), labels)


def score_texts(docs: DataFrame, trained: tuple[ClassModels, Calibration] | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row, 0 to 1; without trained models every score is 0. NULL text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(trained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value is None or not len(batch):
                scores = np.zeros(len(batch))
            else:
                models, calibration = shared.value
                scores = calibration(np.array([models.ratio(t) for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long"), whole_text(text_col))
    return rows.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a third of the ids, by their hash, is held out from training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    held_out = F.coalesce(third == 1, F.lit(False))
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    scored = score_texts(docs, train(docs, known))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

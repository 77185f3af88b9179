"""The text classifier: held-out accuracy and odd rows, on small texts that are made up here."""

from __future__ import annotations

import random

import numpy as np

from tessera.llm.margin import BUCKETS, fit_model, ngrams, quality_scores, score_texts, train


def _texts(n: int) -> list[tuple[int, str, int]]:
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(n):
        found = rng.choices(words, k=rng.randint(8, 60))
        good = i % 3 > 0
        if not good:
            found = [w + "%%" for w in found] if i % 2 else [w for w in found[:9] for _ in range(5)]
        rows.append((i, " ".join(found), int(good)))
    return rows


def test_tells_unseen_texts_apart(spark):
    rows = _texts(360)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in rows], "doc_id long, text string, label string, id string").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:240]] + [(None, 1), (3, None)], "doc_id long, label int")
    model = train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs, model).collect()}
    assert len(scores) == 360 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows[240:]]) > 0.97
    assert np.array_equal(train(docs, labels).weight, model.weight)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "word " * 300_000), (4, "a"), (4, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (4, 1)], "doc_id long, label int")
    assert train(docs, labels) is None
    assert [r["score"] for r in score_texts(docs, None).collect()] == [0.5] * 5
    model = train(docs, labels.selectExpr("doc_id", "int(doc_id = 4) AS label"))
    assert score_texts(docs, model).count() == 5
    assert score_texts(docs.where("false"), model).count() == 0


def test_features_cover_the_whole_text():
    long = b"x" * (1 << 20) + b"%%!"
    assert (ngrams(long) & ngrams(b"%%!")).sum() == ngrams(b"%%!").sum() > 3
    assert ngrams(b"der der")[BUCKETS] and not ngrams(b"der der")[BUCKETS + 1] and ngrams(b"der der der")[BUCKETS + 1]


def test_label_is_learned_from_few_texts():
    features = [np.flatnonzero(ngrams(t)) for t in (b"good one", b"good two", b"bad##", b"bad ##!")]
    model = fit_model(features, np.array([1, 1, 0, 0]))
    assert model.chance(ngrams(b"good three")) > model.chance(ngrams(b"##bad"))


def test_a_third_of_the_ids_is_held_out(spark, sf001):
    got = quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = got.where("held_out").join(labels, "doc_id")
    assert judged.where("predicted = quality").count() > 0.95 * judged.count()

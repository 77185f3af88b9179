"""Language-model counts against plain Python versions."""

import math
import re

import pytest

from tessera.llm import toxicity

TEXTS = ["The cat, the dog and the CAT", "a cat\na dog", None, "", "cat", "the cat, the dog and the cat", "été 12 été"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, word string").repartition(3)


def contexts():
    found = set()
    for text in TEXTS:
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        found |= set(zip(["", *words], words))
    return found


def test_corpus_contexts_match_a_plain_count(docs):
    known = ["cat", "dog", "absent"]
    closed = {(v if v in ["", *known] else "other", w if w in known else "other") for v, w in contexts()}
    want = [len({v for v, w in closed if w == k}) for k in [*known, "other"]]
    assert toxicity.corpus_contexts(docs, known) == want
    assert toxicity.corpus_contexts(docs.where("false"), known) == [0, 0, 0, 0]


def test_rare_words_follow_the_corpus():
    # Made up: "dolt" follows ten words in toxic texts; "odd" is as rare in both classes.
    counts = {"the": (40, 20, 900), "dolt": (0, 10, 12), "odd": (2, 2, 88)}
    models = toxicity.ClassModels(counts, (60, 40, 1000), (21, 14))
    toxic = (7 + 14 * 12 / 1000) / 40
    ordinary = 21 * 12 / 1000 / 60
    assert models.word["dolt"] == pytest.approx(math.log(toxic / ordinary))
    assert models.word["odd"] == pytest.approx(models.other)
    assert models.ratio("the dolt") == pytest.approx((models.word["the"] + models.word["dolt"]) / 2)
    assert models.ratio("12 !") == 0.0


def test_no_model_without_both_labels(spark, docs):
    labels = spark.createDataFrame([(0, 1), (1, 1), (99, 0), (2, None)], "doc_id long, label int")
    assert toxicity.train(docs, labels) is None
    assert [r["score"] for r in toxicity.score_texts(docs, None).collect()] == [0.0] * len(TEXTS)

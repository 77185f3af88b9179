"""Spelling variants against a comparison of all words, on small texts that are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm.spelling import variants, words_in


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts: list[str | None]) -> set[tuple]:
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    n = {w: c for w, c in found.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_equals_comparing_all_words(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abÀ", k=rng.randint(4, 6))) for _ in range(120)]
    texts = [" ".join(rng.choices(stems, weights=[2.0 ** -(i % 9) for i in range(120)], k=400)) for _ in range(6)]
    chain = " ".join(["letter"] * 64 + ["lettes"] * 32 + ["lettess"] * 16 + ["lettess"] * 8 + ["lettesst"] * 4 + ["lettesstt"] * 3)
    odd = [None, "", "123 -- \n", chain, "Größe GRÖßE größe gröBe " * 3, "straße,strase;stra\U0001f600sse " * 5, "x" * 5000 + " " + "many " * 3000]
    docs = spark.createDataFrame([(i % 4, t, "n") for i, t in enumerate(texts + odd)], "doc_id long, text string, n string").repartition(3)
    got = variants(words_in(docs)).collect()
    assert len(got) == len({r["word"] for r in got}) > 50
    assert {tuple(r) for r in got} == _expected(texts + odd)
    assert max(r["n_near"] for r in got) > 2 and any(r["root"] != (r["form"] or r["word"]) for r in got)
    assert variants(words_in(docs.where("false"))).count() == 0

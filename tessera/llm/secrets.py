"""Finds secrets in texts: known forms by pattern, others by how random they look."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, read, whole_text

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
ALPHABETS = (
    ("0123456789abcdef", re.compile(r"[0-9a-f]+")),
    ("0123456789ABCDEF", re.compile(r"[0-9A-F]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", re.compile(r"[A-Z]+")),
    ("abcdefghijklmnopqrstuvwxyz", re.compile(r"[a-z]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", re.compile(r"[A-Za-z]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", re.compile(r"[A-Z0-9]+")),
    ("abcdefghijklmnopqrstuvwxyz0123456789", re.compile(r"[a-z0-9]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", re.compile(r"[A-Za-z0-9+/]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", re.compile(r"[A-Za-z0-9_-]+")),
)
FINE, DECADES = 1000, 10  # steps in which p-values are told apart, by their logarithm, and the powers of ten they span
FALSE_SHARE = 0.05
SIGNS = 28  # letters in either case, digits, all else
SIGN = np.full(256, SIGNS - 1)
SIGN[48:58] = SIGNS - 2
SIGN[65:91] = SIGN[97:123] = np.arange(26)


def _tail(z: float) -> float:
    return 1 - NormalDist().cdf(z)


class Writing:
    """How letters follow each other in ordinary text, from the counts of neighbouring signs."""

    def __init__(self, counts: np.ndarray):
        self.follows = np.log((counts + 1) / (counts + 1).sum(axis=1, keepdims=True))
        self.drawn: dict[str, tuple] = {}

    def _drawn(self, alphabet: str) -> tuple:
        """The weights of an alphabet's sign pairs for writing against chance, and their moments under chance."""
        if alphabet not in self.drawn:
            share = np.bincount(SIGN[list(alphabet.encode())], minlength=SIGNS) / len(alphabet)
            weights = self.follows - np.log(np.where(share > 0, share, 1))
            mean = share @ weights @ share
            apart = weights - mean
            self.drawn[alphabet] = weights, mean, share @ apart**2 @ share, share @ ((share @ apart) * (apart @ share))
        return self.drawn[alphabet]

    def chance(self, body: str, alphabet: str) -> float:
        """The chance that random characters of the alphabet would look as much like writing."""
        weights, mean, own, shared = self._drawn(alphabet)
        at, n = SIGN[list(body.encode())], len(body) - 1
        spread = math.sqrt(max(n * own + 2 * (n - 1) * shared, 1e-9))
        return _tail((weights[at[:-1], at[1:]].sum() - n * mean) / spread)


def randomness(candidate: str, writing: Writing | None = None) -> float | None:
    """The chance that a random string of the encoding it seems to have would look less random than this.

    Three tests: chi-squared for even use of the alphabet, the number of runs above and below
    its middle, and the correlation of neighbours; with ``writing`` a fourth, whether letters
    follow each other as in words. Their p-values are joined by Fisher's method. None for
    strings that are no such encoding, and for plain numbers.
    """
    body = candidate.rstrip("=")
    alphabet = next((a for a, form in ALPHABETS if form.fullmatch(body)), None)
    if alphabet is None or body.isdigit():
        return None
    at, n, k = [alphabet.index(c) for c in body], len(body), len(alphabet)
    chi = sum(at.count(i) ** 2 for i in set(at)) * k / n - n
    # Wilson and Hilferty's normal approximation of the chi-squared distribution
    even = _tail(((max(chi, 0) / (k - 1)) ** (1 / 3) - 1 + 2 / (9 * (k - 1))) / math.sqrt(2 / (9 * (k - 1))))
    high = [2 * i >= k for i in at]
    ups, downs = sum(high), n - sum(high)
    if ups and downs:
        expected = 1 + 2 * ups * downs / n
        spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
        runs = 2 * _tail(abs(1 + sum(a != b for a, b in zip(high, high[1:])) - expected) / spread)
    else:
        runs = 2.0 ** (1 - n)
    mean = sum(at) / n
    power = sum((i - mean) ** 2 for i in at)
    serial = 2 * _tail(abs(sum((a - mean) * (b - mean) for a, b in zip(at, at[1:])) / power) * math.sqrt(n)) if power else 0.0
    chances = [even, runs, serial] + ([writing.chance(body, alphabet)] if writing else [])
    x = -sum(math.log(max(p, 1e-12)) for p in chances)
    return math.exp(-x) * sum(x**i / math.factorial(i) for i in range(len(chances)))


def _step(p: float) -> int:
    return min(max(int(FINE * (1 + math.log10(max(p, 1e-300)) / DECADES)), 0), FINE - 1)


def find(text: str, writing: Writing | None = None) -> tuple[list[dict], list[dict]]:
    """Spans of known forms, and candidates outside them with their p-values in steps."""
    known = []
    lowered = text.lower()
    if any(k in lowered for k in ("passw", "secret", "token", "api")):
        known += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    known += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known.sort()
    others, at, covered = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][2])
            at += 1
        p = None if covered > m.start() else randomness(m[0], writing)
        if p is not None:
            others.append({"start": m.start(), "end": m.end(), "length": min((m.end() - m.start()).bit_length(), 10), "step": _step(p)})
    return [{"start": s, "kind": k, "end": e} for s, k, e in known], others


KNOWN = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
OTHERS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("length", pa.int32()), ("step", pa.int32())]))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SIGNS * SIGNS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            at = SIGN[np.frombuffer(text.as_buffer(), np.uint8)]
            counts += np.bincount(at[:-1] * SIGNS + at[1:], minlength=SIGNS * SIGNS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIGNS * SIGNS)), pa.array(counts)], ["pair", "n"])


def writing_of(docs: DataFrame, text_col: str = "text") -> Writing:
    """How letters follow each other in all texts, whatever their languages."""
    counts = np.zeros(SIGNS * SIGNS)
    for r in docs.select(whole_text(text_col)).mapInArrow(_neighbours, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[r["pair"]] = r["n"]
    return Writing(counts.reshape(SIGNS, SIGNS))


def _scan(writing: Writing):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(t, writing) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([k for k, _ in found], KNOWN), pa.array([o for _, o in found], OTHERS)], ["id", "known", "others"]
            )

    return run


def least_steps(scanned: DataFrame) -> dict[int, int]:
    """For each class of length, the p-value step below which a string is taken for ordinary.

    Benjamini and Hochberg's rule over all candidates of about the same length: at most one in
    twenty of the strings set aside as ordinary is expected to be random. Short strings, on
    which the tests have little power, so don't share a limit with long ones.
    """
    counts = scanned.select(F.explode("others").alias("o")).groupBy("o.length", "o.step").count().collect()
    limits = {}
    for length in {r["length"] for r in counts}:
        steps = [0] * FINE
        for r in counts:
            if r["length"] == length:
                steps[r["step"]] = r["count"]
        total, below, limits[length] = sum(steps), 0, 0
        for step, n in enumerate(steps):
            below += n
            if 10 ** (DECADES * ((step + 1) / FINE - 1)) <= FALSE_SHARE * below / total:
                limits[length] = step + 1
    return limits


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, known, found) per row: spans (start, kind, end) in code points, end exclusive.

    ``known`` are assigned passwords and tokens (kind 0), access keys (1) and long hexadecimal
    strings (2). ``found`` also has strings of 20 characters or more elsewhere that pass for
    random (3). NULL text is empty and has none; repeated rows are scanned each time.
    """
    scanned = cut(docs.select(F.col(id_col).cast("long"), whole_text(text_col)).mapInArrow(_scan(writing_of(docs, text_col)), "id long, known array<struct<start: long, kind: int, end: long>>, others array<struct<start: long, end: long, length: int, step: int>>"))
    limits = least_steps(scanned)
    table = F.array(*(F.lit(limits.get(i, 0)) for i in range(11)))
    random = F.transform(
        F.filter("others", lambda o: o["step"] >= F.get(table, o["length"])), lambda o: F.struct(o["start"].alias("start"), F.lit(3).alias("kind"), o["end"].alias("end"))
    )
    return scanned.select(F.col("id").alias(id_col), "known", F.sort_array(F.concat("known", random)).alias("found"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of the secrets in every document."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id",
        *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])),
        F.sha2(listed("known"), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )

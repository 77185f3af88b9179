"""Token counts of whole texts and of every prefix of a text, for byte-level BPE vocabularies."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import CACHES, read, whole_text

BLANKS = r"\t-\r \x85\xa0  -     　"
# A stretch of blanks with the word after it. A byte-level BPE vocabulary never joins a
# blank to the word before it, so a text's tokens are those of its stretches in turn.
STRETCH = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
LEADING = re.compile(f"[{BLANKS}]*")
# How byte-level BPE vocabularies divide a text before they merge bytes.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 1_000_000  # entries of a worker's caches


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Remembering(dict):
    """Computes a missing value once; emptied when it grows past its bound."""

    def __init__(self, compute, most: int = REMEMBERED):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= 200:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Token ids of a stretch, as the ``tokenizers`` library gives them for a vocabulary file.

    The same merges run several times faster in ``tiktoken``. It takes the stretches of
    Latin letters, on whose classes all versions of Unicode agree; others, and those that may
    hold a special token, go to ``tokenizers``.
    """

    def __init__(self, path: str):
        self.general = Tokenizer.from_file(path)
        added = {t.content for t in self.general.get_added_tokens_decoder().values()}
        unusual = ["[^\x00-\u024f]", *(re.escape(t[:2]) for t in added)]
        self.unusual = re.compile("|".join(unusual)).search
        as_byte = byte_letters()
        ranks = {bytes(as_byte[c] for c in t): i for t, i in self.general.get_vocab().items() if t not in added}
        self.latin = tiktoken.Encoding("latin", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, stretch: str) -> list[int]:
        if self.unusual(stretch):
            return self.general.encode(stretch, add_special_tokens=False).ids
        return self.latin.encode_ordinary(stretch)


class PrefixCounts:
    """Exact token counts at every prefix of a text.

    The last token of a prefix's encoding is the one vocabulary entry that ends there and
    that merging would leave next to the last token of what precedes it. One pass from left
    to right therefore yields the count at every prefix: that of the shorter prefix plus one.
    A text's own count is the last of them; it needs only the prefixes that its last tokens
    continue. Versions of Unicode may differ on the characters of some stretches, so there the
    ``tokenizers`` library divides the text into the pieces that are counted.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        as_byte = byte_letters()
        word = lambda text: bytes(as_byte[c] for c in text)
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank = {(word(a), word(b)): i for i, (a, b) in enumerate(merges)}
        special = {t["content"] for t in spec["added_tokens"]}
        self.entries = {word(t) for t in spec["model"]["vocab"] if t not in special}
        self.longest = max(map(len, self.entries))
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.made_of = {a + b: (a, b, i) for (a, b), i in self.rank.items()}
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart = Remembering(self._stay_apart)
        self.pieces = Remembering(self._piece, 100_000)
        self.ends = Remembering(self._end, 300_000)
        self.encoder, self.as_byte = Encoder(path), as_byte
        self.totals = Remembering(self._total)

    def merged(self, data: bytes) -> list[bytes]:
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda pair: self.rank.get(pair, len(self.rank)))
            if best not in self.rank:
                break
            out, i = [], 0
            while i < len(parts):
                if i + 1 < len(parts) and (parts[i], parts[i + 1]) == best:
                    out.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def _edge(self, entry: bytes, at_end: bool) -> list[tuple[bytes, float]]:
        """The parts that stand at one end of an entry while it is merged, with the merge that takes up each."""
        known = self.edges[at_end].get(entry)
        if known is None:
            out, part, until = [], entry, float("inf")
            while True:
                out.append((part, until))
                if part not in self.made_of:
                    break
                until = self.made_of[part][2]
                part = self.made_of[part][at_end]
            known = self.edges[at_end][entry] = out[::-1]
        return known

    def _stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether merging leaves the second entry whole, next to the first instead of joined with it.

        Merges happen in the order of their ranks, the leftmost first. So the two stay apart
        unless, at some time, the parts then at their border merge before either is taken up.
        """
        left, right = pair
        if not left:
            return self.merged(right) == [right]
        ends, starts = self._edge(left, True), self._edge(right, False)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            joined = self.rank.get((a, b))
            if joined is not None and joined < a_until and joined <= b_until:
                return False
            if a_until <= b_until:
                i += 1
            else:
                j += 1
            if i == len(ends) or j == len(starts):
                return True

    def _piece(self, piece: str) -> list[int]:
        """Counts at each character's end of a piece within which bytes may merge."""
        data, entries, apart = piece.encode(), self.entries, self.apart
        last, count = [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                entry = data[start:end]
                if entry in entries and apart[last[start], entry]:
                    last.append(entry)
                    count.append(count[start] + 1)
                    break
            else:
                raise ValueError("the vocabulary has no entry for a byte")
        if len(data) == len(piece):
            return count[1:]
        ends = [i for i in range(1, len(data)) if data[i] & 0xC0 != 0x80] + [len(data)]
        return [count[i] for i in ends]

    def _plain(self, text: str) -> list[int]:
        """Counts at each character's end of a stretch without special tokens."""
        pieces = PIECE.findall(text)
        if len(pieces) == 1:
            return self.pieces[text]
        out: list[int] = []
        for piece in pieces:
            base = out[-1] if out else 0
            out += [base + n for n in self.pieces[piece]]
        blanks = len(LEADING.match(text)[0])
        if blanks > 1:  # a prefix that ends among the blanks has them all in one piece
            out[:blanks] = self.pieces[text[:blanks]]
        return out

    def stretch(self, text: str) -> list[int]:
        found = [m.span() for m in self.special.finditer(text)] if self.special else []
        if not found:
            return self._plain(text)
        out: list[int] = []
        at = 0
        for start, end in found:
            base = out[-1] if out else 0
            out += [base + n for n in self._plain(text[at : end - 1])]  # not yet the special token
            whole = base + (self._plain(text[at:start])[-1] if start > at else 0)
            out.append(whole + 1)
            at = end
        if at < len(text):
            base = out[-1]
            out += [base + n for n in self._plain(text[at:])]
        return out

    def _end(self, data: bytes) -> tuple[bytes, int]:
        """The last token and the count of a piece's prefix, from the shorter prefixes that it may continue."""
        if not data:
            return b"", 0
        for start in range(max(0, len(data) - self.longest), len(data)):
            entry = data[start:]
            if entry in self.entries:
                last, count = self.ends[data[:start]]
                if self.apart[last, entry]:
                    return entry, count + 1
        raise ValueError("the vocabulary has no entry for a byte")

    def _total(self, stretch: str) -> int:
        if not self.encoder.unusual(stretch):
            return sum(self._count(piece.encode()) for piece in PIECE.findall(stretch))
        parts = self.special.split(stretch) if self.special else [stretch]
        divide = self.encoder.general.pre_tokenizer.pre_tokenize_str
        pieces = (bytes(self.as_byte[c] for c in piece) for part in parts for piece, _ in divide(part))
        return len(parts) - 1 + sum(map(self._count, pieces))

    def _count(self, piece: bytes) -> int:
        return self.ends[piece][1] if len(piece) <= 100 else self.pieces[piece.decode()][-1]

    def table(self, text: str) -> list[int]:
        """Token counts of ``text[:1]``, ``text[:2]``, … up to the whole text."""
        out: list[int] = []
        for stretch in STRETCH.findall(text):
            base = out[-1] if out else 0
            out += [base + n for n in self.stretch(stretch)]
        return out

    def total_and_fit(self, text: str, budget: int) -> tuple[int, int]:
        """The text's token count, and the characters of its longest prefix within ``budget`` tokens."""
        stretches = STRETCH.findall(text)
        counts = [self.totals[s] for s in stretches]
        total = sum(counts)
        if total <= budget:
            return total, len(text)
        so_far = characters = 0
        for stretch, n in zip(stretches, counts):
            if so_far + n > budget:
                inside = self.stretch(stretch)
                characters += max((i + 1 for i, c in enumerate(inside) if so_far + c <= budget), default=0)
                break
            so_far += n
            characters += len(stretch)
        return total, characters


@lru_cache(maxsize=2)
def prefix_counts(path: str) -> PrefixCounts:
    return PrefixCounts(path)


class TokenIds:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers, remembered by stretch."""

    def __init__(self, path: str):
        encode = Encoder(path)
        self.known = Remembering(lambda stretch: array("I", encode(stretch)).tobytes())

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, STRETCH.findall(text)))


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


CACHES += [prefix_counts.cache_clear, token_ids.cache_clear]


def count_tokens(
    docs: DataFrame, limit: int, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", with_table: bool = False
) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit, fit_chars[, prefix_tokens]) for each row of ``docs``.

    Counts are those of the vocabulary in the file ``tokenizer`` without begin or end
    tokens; the strings of special tokens within a text count as that token. ``fit_chars``
    is the length of the longest prefix of at most ``limit`` tokens. ``with_table`` adds the
    exact count at every prefix (entry n - 1: the first n characters), which answers any
    later question about budgets or truncation without encoding again. NULL text is empty:
    no tokens and an empty table. Rows pass through one by one, repeated ones included.
    """
    table = ", prefix_tokens array<int>" if with_table else ""
    names = ["id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "prefix_tokens"][: 6 if with_table else 5]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counts(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            totals, fits = zip(*(counter.total_and_fit(t, limit) for t in texts)) if texts else ((), ())
            columns = [
                batch.column(0),
                batch.column(2),
                pa.array(totals, pa.int64()),
                pa.array([n > limit for n in totals], pa.bool_()),
                pa.array(fits, pa.int64()),
            ]
            if with_table:
                columns.append(pa.array([counter.table(t) for t in texts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text")).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    schema = f"id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long{table}"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document against a context of 1024 tokens."""
    return count_tokens(read(spark, folder, "documents"), 1024, tokenizer_path())

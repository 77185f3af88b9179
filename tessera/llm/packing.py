"""Packs token sequences into as few training sequences of a fixed length as it can."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import hashed_lane, read, running_total, stored, whole_text
from .tokens import token_ids, tokenizer_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def split_documents(
    docs: DataFrame, capacity: int, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Token pieces of each document: its ids and an end token, cut only where longer than ``capacity``.

    The first piece takes the remainder, the others are full. ``with_ids`` adds the ids
    themselves. NULL text is empty: a piece of just the end token.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text) + end
                total = len(ids) // 4
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part), part))
                    start, stop, piece = stop, stop + capacity, piece + 1
            doc, piece, start, length, crc, ids = zip(*rows) if rows else ((),) * 6
            columns = {
                "doc_id": pa.array(doc, pa.int64()),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([np.frombuffer(i, "<i4") for i in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).cast("long"), whole_text(text_col))
    return rows.mapInArrow(run, PIECES + (", ids array<int>" if with_ids else ""))


class Plan:
    """Which pieces share a sequence, by length alone.

    ``stock`` counts the pieces of each length, at most ``capacity`` numbers however many
    pieces there are. A combination of lengths is used as often as the stock allows before
    the next is sought, so each one uses up a length and the plan stays as small as the stock.
    """

    def __init__(self, stock: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in stock.items():
            self.left[length] = n
        self.used = np.zeros(capacity + 1, np.int64)
        self.rows: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.sequences = 0
        self._fill_exactly()
        self._fill_best()

    def _use(self, lengths: list[int]) -> None:
        """Take the combination as often as its lengths are in stock."""
        need = {x: lengths.count(x) for x in lengths}
        times = int(min(self.left[x] // n for x, n in need.items()))
        offset = 0
        for x in lengths:
            self.rows.append((x, int(self.used[x]), self.sequences, offset))
            self.used[x] += times
            self.left[x] -= times
            offset += x
        self.sequences += times

    def _complement(self, gap: int, most: int) -> list[int] | None:
        """One, two or three lengths in stock that add up to exactly ``gap``."""
        have = self.left > 0
        if self.left[gap] > 0:
            return [gap]
        two = np.flatnonzero(have[1:gap] & have[gap - 1 : 0 : -1]) + 1
        for a in two[::-1]:
            if 2 * a != gap or self.left[a] > 1:
                return [int(a), gap - int(a)]
        if most < 3:
            return None
        for a in np.flatnonzero(have[:gap])[::-1]:
            rest = gap - int(a)
            pair = np.flatnonzero(have[1:rest] & have[rest - 1 : 0 : -1]) + 1
            for b in pair[::-1]:
                found = [int(a), int(b), rest - int(b)]
                if all(found.count(x) <= self.left[x] for x in found):
                    return found
        return None

    def _fill_exactly(self) -> None:
        """From the longest length down, close the gap it leaves with a sum found among those in stock."""
        if self.left[self.capacity]:
            self._use([self.capacity])
        for most in (2, 3):
            for length in range(self.capacity - 1, 0, -1):
                while self.left[length]:
                    self.left[length] -= 1  # the longest piece itself is not there to fill its own gap
                    found = self._complement(self.capacity - length, most)
                    self.left[length] += 1
                    if not found:
                        break
                    self._use([length, *found])

    def _fill_best(self) -> None:
        """Put what is left where it leaves the least room: each gap takes the longest length that fits."""
        while self.left.any():
            stock, gap, lengths = self.left.copy(), self.capacity, []
            while (fitting := np.flatnonzero(stock[: gap + 1])).size:
                longest = int(fitting[-1])
                times = min(int(stock[longest]), gap // longest)
                lengths += [longest] * times
                stock[longest] -= times
                gap -= longest * times
            self._use(lengths)

    def lookup(self) -> np.ndarray:
        """Rows by length and first rank."""
        return np.array(sorted(self.rows), np.int64).reshape(-1, 4)


def place(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds sequence_id and offset to stored ``pieces`` with a ``length`` of 1 to ``capacity``.

    The plan is made from the number of pieces of each length, which has at most
    ``capacity`` entries; a piece finds its place by its rank among those of its length.
    """
    stock = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = Plan(stock, capacity).lookup()
    ranked = running_total(pieces, "length", hashed_lane(*order), order, F.lit(1).cast("long"), "_rank")
    fields = [f for f in ranked.schema if f.name != "_rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 40
        keys = (table[:, 0] << bits) + table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, (length << bits) + rank, side="right") - 1
            kept = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])],
                [*(f.name for f in fields), "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int, tokenizer: str, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with the sequence and the place there that it takes.

    Sequences are gapless from offset 0. First, combinations of two to four lengths that
    fill a sequence exactly are used up, found by the sum that closes a gap; the rest is
    packed best-fit. Repeated documents and ids are packed as often as they occur, empty
    texts as their end token, and an empty table gives no pieces.
    """
    return place(stored(split_documents(docs, capacity, tokenizer, end_id, with_ids=with_ids)), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from pieces packed ``with_ids``; a sequence holds at most its capacity of ids."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), 2048, tokenizer_path())

"""Exact duplicates: the copies of a text meet in a compressed trie that names their owner."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SHORT_LIST, cut, free_caches, read, small, whole_text

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Trie:
    """A Patricia trie over byte strings; a terminal node holds the best identifier and the copies seen."""

    __slots__ = ("edges", "owner", "copies")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, Trie]] = {}
        self.owner: int | None = None
        self.copies = 0

    def insert(self, key: bytes, owner: int | None, copies: int, best) -> None:
        node, at = self, 0
        while at < len(key):
            edge = node.edges.get(key[at])
            if edge is None:
                leaf = Trie()
                node.edges[key[at]] = (key[at:], leaf)
                node, at = leaf, len(key)
                continue
            label, child = edge
            if key.startswith(label, at):
                node, at = child, at + len(label)
                continue
            same = len(os.path.commonprefix([label, key[at : at + len(label)]]))
            fork = Trie()
            fork.edges[label[same]] = (label[same:], child)
            node.edges[key[at]] = (label[:same], fork)
            node, at = fork, at + same
        known = [x for x in (node.owner, owner) if x is not None]
        node.owner, node.copies = (best(known) if known else None), node.copies + copies

    def terminals(self) -> Iterator[tuple[bytes, int | None, int]]:
        walk = [(b"", self)]
        while walk:
            prefix, node = walk.pop()
            if node.copies:
                yield prefix, node.owner, node.copies
            walk += [(prefix + label, child) for label, child in node.edges.values()]


TEXTS = "length long, content long, text binary, owner long, copies long"
OWNERS = "length long, text_sha256 string, owner long, copies long"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _combined(best, held_bytes: int):
    """Copies within one input partition become one row before any shuffle."""
    out = pa.schema([("length", pa.int64()), ("content", pa.int64()), ("text", pa.binary()), ("owner", pa.int64()), ("copies", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches()
        tries: dict[tuple[int, int], Trie] = {}
        held = 0

        def spill() -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            while tries:
                (length, content), trie = tries.popitem()
                for text, owner, copies in trie.terminals():
                    rows.append((length, content, text, owner, copies))
                    size += length
                if size > 1 << 23:
                    yield _batch(rows, out)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, out)

        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                key = text.as_buffer().to_pybytes().lower()
                home = (len(key), xxhash.xxh3_64_intdigest(key) - (1 << 63))
                if home not in tries:
                    tries[home] = Trie()
                    held += len(key)
                tries[home].insert(key, owner, 1, best)
                if held > held_bytes:
                    yield from spill()
                    held = 0
        yield from spill()

    return run


def _owned(best):
    """Builds the trie of each length and content hash in turn; rows arrive sorted by the two."""
    out = pa.schema([("length", pa.int64()), ("text_sha256", pa.string()), ("owner", pa.int64()), ("copies", pa.int64())])

    def done(home, trie: Trie) -> list[tuple]:
        return [(home[0], hashlib.sha256(text).hexdigest(), owner, copies) for text, owner, copies in trie.terminals()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, trie = None, Trie()
        for batch in batches:
            rows: list[tuple] = []
            length, content, text, owner, copies = batch.columns
            for here, key, who, n in zip(zip(length.to_pylist(), content.to_pylist()), text, owner.to_pylist(), copies.to_pylist()):
                if here != home:
                    rows += done(home, trie) if home else []
                    home, trie = here, Trie()
                trie.insert(key.as_py(), who, n, best)
            if rows:
                yield _batch(rows, out)
        if home:
            yield _batch(done(home, trie), out)

    return run


def _text_sha256(text: Column) -> Column:
    return F.sha2(F.translate(text, UPPER, LOWER), 256)


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", held_bytes: int = 1 << 26
) -> DataFrame:
    """Groups texts that are identical after lower-casing A-Z only; one row per input row.

    Adds nothing to ``docs`` but returns (id, keep_id, group_size, kept, text_sha256).
    Texts are first combined within their input partition, so a text with any number of
    copies reaches its owner's task at most once per partition (and per ``held_bytes`` of
    distinct text, where the tries are written out). They are dealt by length and content
    hash; each such subtree is finished and dropped before the next begins.

    ``keep`` chooses the owner: the ``smallest`` or ``largest`` id. NULL text counts as
    empty. Rows repeated with the owner's id are one document repeated: all stay marked as
    kept. A NULL id owns a group only if all its ids are NULL.
    """
    best = {"smallest": min, "largest": max}[keep]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    texts = rows.select("id", F.col("text").cast("binary")).mapInArrow(_combined(best, held_bytes), TEXTS)
    owners = (
        texts.repartition("length", "content").sortWithinPartitions("length", "content").mapInArrow(_owned(best), OWNERS)
    )
    named = rows.select(
        "id", F.octet_length("text").cast("long").alias("length"), _text_sha256(F.col("text")).alias("text_sha256")
    )
    return named.join(owners, ["length", "text_sha256"]).select(
        F.col("id").alias(id_col),
        F.col("owner").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("owner")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that own their text, unchanged; of repeated rows, one.

    Rows are told apart by id and text: where an id is NULL or stands with several texts,
    each of its texts is judged on its own.
    """
    groups = exact_groups(docs, id_col, text_col, keep)
    groups = cut(groups.select(F.col(id_col).alias("_id"), F.xxhash64("text_sha256").alias("_content"), "kept"))
    owners = groups.where("kept").groupBy("_id", "_content").agg(F.count("*").alias("n"))
    copies = small(cut(groups.where("NOT kept").select("_id", "_content").distinct()), SHORT_LIST // 2)
    repeated = small(cut(owners.where("n > 1").select("_id", "_content")), SHORT_LIST // 2)
    named = docs.withColumn("_name", F.xxhash64(_text_sha256(whole_text(text_col))))
    same = named[id_col].eqNullSafe(F.col("_id")) & (F.col("_name") == F.col("_content"))
    once = named.join(copies, same, "left_anti").join(repeated, same, "left_anti")
    return once.union(named.join(repeated, same, "left_semi").dropDuplicates([id_col, "_name"])).drop("_name")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts: the largest id."""
    return exact_groups(read(spark, folder, "documents"), keep="largest")

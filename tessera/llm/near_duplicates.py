"""Exact set-similarity join on word shingles, by partitioning the universe of shingles.

Two sets of at most ``h`` shingles with a Jaccard similarity of ``p`` percent or more differ
in at most ``d = 2h (100 - p) / (100 + p)`` shingles. Hash every shingle to one of several
segments. If the differences allowed per segment, plus one each, add up to more than ``d``,
some segment must differ by no more than it is allowed. A set is therefore indexed by its
segments: by the whole content where no difference is allowed, and also by the content less
each one shingle where one is. Sets that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import SHORT_LIST, cut, read, small, stored, whole_text
from .components import components
from .shingles import mix, shingle_sets, text_slices

WORDS, PERCENT = 5, 80
SPARE = 0.15  # share of extra segments, so that as many of the most frequent keys can be left out
COSTLY = 24  # sets under one key from which the key counts as costly
SKETCH = 1024  # bits of the smallest parity sketch


@lru_cache(maxsize=None)
def band_limits(band: int, percent: int) -> tuple[int, int]:
    """Smallest and largest set size of a band: linked sets lie in the same band or in adjacent ones."""
    low = 1
    for _ in range(band):
        low = max(low + 1, low * 100 // percent)
    return low, max(low + 1, low * 100 // percent) - 1


@lru_cache(maxsize=1 << 16)
def band_of(size: int, percent: int) -> int:
    band = 0
    while band_limits(band, percent)[1] < size:
        band += 1
    return band


@lru_cache(maxsize=None)
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """Segments of a band, the weight of each (differences allowed, plus one), and the weight to spare.

    Whole segments cost one key each, segments with one deletion a key per shingle, so the
    latter serve only where whole ones would hold under two shingles and collide.
    """
    low, high = band_limits(band, percent)
    needed = 2 * high * (100 - percent) // (100 + percent) + 1
    spare = int(SPARE * needed) + 2
    if needed == 1:
        return 1, 1, 0
    if low >= 2 * (needed + spare):
        return needed + spare, 1, spare
    segments = -(-needed // 2)
    return segments, 2, 2 * segments - needed


def segment_keys(shingles: np.ndarray, band: int, percent: int) -> np.ndarray:
    """The keys by which a set is found within a band."""
    segments, weight, _ = allocation(band, percent)
    at = (shingles % np.uint64(segments)).astype(np.int64)
    value = mix(shingles + np.uint64(band + 1))
    whole = np.zeros(segments, np.uint64)
    np.add.at(whole, at, value)
    name = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
    keys = mix(whole ^ name)
    if weight == 2:
        keys = np.unique(np.r_[keys, mix((whole[at] - value) ^ name[at])])
    return keys.view(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit, so sets differ in at least as many shingles as their sketches in bits.

    The number of bits is a power of two no less than the set's size, else large sketches
    would be too full to tell sets apart.
    """
    bits = max(SKETCH, 1 << max(len(shingles) - 1, 0).bit_length())
    flips = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has with fewer bits."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _profiles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column(1), words)
            sketches = [_sketch(s) for s in sets]
            short = np.array([_fold(s, 4) for s in sketches], np.int64).reshape(-1, 4)
            columns = {
                "id": batch.column(0),
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "name": pa.array([int(mix(s + np.uint64(5)).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                **{f"s{i}": pa.array(short[:, i]) for i in range(4)},
                "sketch": pa.array([s.tobytes() for s in sketches], pa.binary()),
                "content": batch.column(2),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _keys(words: int, percent: int):
    """Every set's keys in its own band, and in the next if it may have partners there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, sizes, bands, keys = [], [], [], []
            for doc, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words)):
                if not len(shingles):
                    continue
                band = band_of(len(shingles), percent)
                for b in (band, band + 1) if 100 * len(shingles) >= percent * band_limits(band + 1, percent)[0] else (band,):
                    found = segment_keys(shingles, b, percent)
                    keys.append(found)
                    ids.append(np.full(len(found), doc, np.int64))
                    sizes.append(np.full(len(found), len(shingles), np.int64))
                    bands.append(np.full(len(found), b, np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in (keys, ids, sizes, bands)], ["key", "id", "size", "band"])

    return run


def _sizes_allow(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _bits_allow(a: str, b: str, a_size: str, b_size: str, percent: int) -> Column:
    """False where folded sketches differ in more bits than linked sets can."""
    bits = sum(F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(4))
    return (100 + percent) * bits <= (100 - percent) * (F.col(a_size) + F.col(b_size))


def _linked(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: by whole sketches, then by the sets themselves."""
    folded = profiles.select("id", "size", F.struct("s0", "s1", "s2", "s3").alias("bits"))
    side = lambda frame, name: frame.select(*(F.col(c).alias(f"{name}_{c}" if c != "id" else name) for c in frame.columns))
    first = pairs.join(side(folded, "a"), "a").join(side(folded, "b"), "b").where(_bits_allow("a_bits", "b_bits", "a_size", "b_size", percent))

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for sizes, x, y in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (x, y))
                n = min(len(x), len(y))
                apart = int(np.bitwise_count((_fold(x, n) ^ _fold(y, n)).view(np.uint64)).sum())
                keep.append((100 + percent) * apart <= (100 - percent) * sizes)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    whole = profiles.select("id", "sketch")
    second = first.select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes")).join(side(whole, "a"), "a").join(side(whole, "b"), "b")
    likely = cut(second.select("a", "b", "sizes", "a_sketch", "b_sketch").mapInArrow(compare_sketches, "a long, b long").distinct())
    wanted = small(cut(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()), SHORT_LIST)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    shingled = docs.join(wanted, "id", "left_semi").mapInArrow(sets, "id long, shingles binary")
    return (
        likely.join(shingled.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(shingled.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(compare, "a long, b long")
    )


def similar_groups(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) per row: documents linked by a Jaccard similarity of ``percent`` or more.

    ``component_id`` is the smallest id reachable over links, itself included. The join is
    exact: no link between different sets is lost that would change a component. In turn:

    1. Rows with the same set form a class; only its smallest id goes on.
    2. Sets meet under shared keys. Linked sets share at least one key more than their band has
       segments to spare, so each set drops that many of its most frequent keys: the rarest key
       that two linked sets share is never among them. Common passages thus bring few sets together.
    3. Under each key, sets are compared with that of the smallest id only, which joins large
       groups of near copies without forming all their pairs.
    4. Where a key still holds sets of several components, those are compared across them.

    NULL or empty text has no shingles, links with nothing and stands alone. A NULL id is
    returned with a NULL component. Rows that repeat an id are one document: if their texts
    differ, it has the links of each.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    rows = rows.withColumn("content", F.xxhash64("text"))
    known = rows.where("id IS NOT NULL")
    all_profiles = cut(rows.mapInArrow(_profiles(words), "id long, size long, name long, s0 long, s1 long, s2 long, s3 long, sketch binary, content long"))
    alike = Window.partitionBy("size", "name")
    classes = cut(
        all_profiles.where("id IS NOT NULL AND size > 0").withColumn("first", F.min("id").over(alike))
    )
    firsts = classes.where("id = first").dropDuplicates(["id", "size", "name"]).drop("first", "name", "content")
    copies = small(cut(classes.where("id <> first").select("id", "content").distinct()), SHORT_LIST // 2)
    single = known.join(copies, ["id", "content"], "left_anti").select("id", "text")

    by_key = Window.partitionBy("key")
    keys = single.mapInArrow(_keys(words, percent), "key long, id long, size long, band int")
    met = stored(keys.withColumn("n", F.count("*").over(by_key)).where("n > 1"))
    spare = F.array(*(F.lit(s // w) for _, w, s in (allocation(b, percent) for b in range(band_of(1 << 31, percent)))))
    costliest = Window.partitionBy("id", "band").orderBy(F.desc("n"), "key")
    dear = met.where(F.col("n") > COSTLY).withColumn("place", F.row_number().over(costliest)).where(F.col("place") > F.element_at(spare, F.col("band") + 1))
    kept = stored(met.where(F.col("n") <= COSTLY).select("key", "id", "size").union(dear.select("key", "id", "size")))

    stars = (
        kept.withColumn("other", F.min(F.struct("id", "size")).over(by_key))
        .where("id <> other.id")
        .where(_sizes_allow("size", "other.size", percent))
        .select(F.col("other.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )
    links = cut(_linked(stars, known, firsts, words, percent))
    joined = cut(components(links))

    part = F.coalesce("component", "id")
    labelled = kept.join(joined, kept["id"] == joined["node"], "left").select("key", "id", "size", part.alias("part"))
    mixed = labelled.withColumn("low", F.min("part").over(by_key)).withColumn("high", F.max("part").over(by_key)).where("low < high")
    mixed = stored(mixed.select("key", "id", "size", "part").join(firsts.select("id", F.struct("s0", "s1", "s2", "s3").alias("bits")), "id"))
    x, y = (mixed.select("key", F.struct("id", "size", "part", "bits").alias(name)) for name in "xy")
    near = _sizes_allow("x.size", "y.size", percent) & _bits_allow("x.bits", "y.bits", "x.size", "y.size", percent)
    across = (
        x.join(y, "key")
        .where((F.col("x.part") != F.col("y.part")) & (F.col("x.id") < F.col("y.id")) & near)
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )
    same = classes.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    found = components(links.union(_linked(across, known, firsts, words, percent)).union(same))
    return (
        all_profiles.join(found, all_profiles["id"] == found["node"], "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that are near duplicates of one with a smaller id.

    Where an id stands with several texts, each text is a document of its own, named by a
    hash. Rows with a NULL id all stay.
    """
    content = F.xxhash64(whole_text(text_col))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), content.alias("_content"))
    shared = texts.groupBy("_id").agg(F.min("_content").alias("low"), F.max("_content").alias("high")).where("low <> high")
    shared = small(cut(shared.select("_id")), SHORT_LIST)
    node = F.when(F.col("_id").isNull(), F.col(id_col).cast("long")).otherwise(F.xxhash64("_id", content))
    named = docs.join(shared, F.col(id_col).cast("long") == F.col("_id"), "left").withColumn("_node", node)
    groups = cut(similar_groups(named, words, percent, "_node", text_col).select("_node", "component_id").where("_node IS NOT NULL").distinct())
    hashed = cut(named.where("_id IS NOT NULL").select("_node", "_id").distinct())
    member = F.struct(F.coalesce("_id", "_node").alias("id"), "_node")
    members = groups.join(small(hashed, SHORT_LIST // 2), "_node", "left").select("_node", "component_id", member.alias("member"))
    first = members.groupBy("component_id").agg(F.min("member").alias("first"), F.count("*").alias("n")).where("n > 1")
    others = members.join(first, "component_id").where("member <> first").select("_node")
    return named.join(small(cut(others), SHORT_LIST), "_node", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near duplicates: 5-word shingles, similarity 80 %."""
    return similar_groups(read(spark, folder, "documents"))

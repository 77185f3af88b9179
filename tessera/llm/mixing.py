"""Mixes sources to target weights with a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import cut, hashed_lane, read, running_total, small, whole_text, words_of

BLOCK = 256  # words
CELLS = 16  # bits: at most 65,536 cells find a point's source


def mirrored(n: Column, bits: int) -> Column:
    """The lowest ``bits`` bits of a number in reverse: the van der Corput point of ``n`` in steps of ``2^-bits``."""
    for shift in (1, 2, 4, 8, 16, 32):
        low = sum(((1 << shift) - 1) << at for at in range(0, 64, 2 * shift))
        mask = F.lit(low - (1 << 64) if low >= 1 << 63 else low).cast("long")
        n = F.shiftrightunsigned(n, shift).bitwiseAND(mask).bitwiseOR(F.shiftleft(n.bitwiseAND(mask), shift))
    return F.shiftrightunsigned(n, 64 - bits) if bits else n * 0


def targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from documents with ``source`` and ``size``.

    Sources weigh ``weights`` in turn, by the code points of their names, NULL last. They share
    ``share`` times all words by weight. None gets more than ``most`` times its own words; what
    it can't take goes to the others by weight. The windows run over one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    listed = F.array(*map(F.lit, weights))
    ranked = sources.withColumn("place", F.row_number().over(named) - 1).select(
        "source", "source_size", "place", F.get(listed, F.col("place") % len(weights)).alias("weight"), (most * F.col("source_size")).alias("cap")
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    earlier, rest = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    # Once every source before this one is held at its cap, this is what a unit of weight
    # gets. It grows as long as that is so, hence its largest value is the one that holds.
    level = (share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    return ranked.withColumn("level", level).select(
        "source", "place", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everyone)).alias("target")
    )


def schedule(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """(slot, place, block, words): which block of which source comes in each slot of the mix.

    Slot ``n`` takes the ``n``-th van der Corput point and the source on whose stretch of the
    cumulative targets it falls, so any run of slots holds the sources in nearly their final
    shares. A source's slots are ranked and go round its blocks; its last one ends where its
    target is reached. ``sources`` is a stored frame as ``targets`` gives it.
    """
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    planned = sources.withColumns(
        {"goal": F.round("target").cast("long"), "blocks": F.ceil(F.col("source_size") / block)}
    ).where("goal > 0")
    left = F.col("goal") % F.col("source_size")
    planned = planned.withColumn("slots", F.floor(F.col("goal") / F.col("source_size")) * F.col("blocks") + F.ceil(left / block))
    planned = cut(planned.withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0))))
    total = planned.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    bits = max(total - 1, 0).bit_length()
    coarse = max(bits - CELLS, 0)
    cell = lambda slot: F.shiftrightunsigned(slot, coarse)
    stretches = small(cut(planned.withColumn("cell", F.explode(F.sequence(cell(F.col("first")), cell(F.col("first") + F.col("slots") - 1))))), 1 << (CELLS + 2))
    points = planned.sparkSession.range(1 << bits if total else 0).select(F.col("id").alias("slot"), mirrored(F.col("id"), bits).alias("point"))
    drawn = cut(
        points.withColumn("cell", cell(F.col("point")))
        .join(stretches, "cell")
        .where("point >= first AND point < first + slots")
        .select("slot", "place", "goal", "source_size", "blocks")
    )
    ranked = running_total(drawn, "place", F.shiftrightunsigned("slot", max(bits - 10, 0)), ["slot"], F.lit(1).cast("long"), "rank")
    at = (F.col("rank") % F.col("blocks")).alias("block")
    begun = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + at * block
    until_end = F.col("source_size") - at * block
    return ranked.select("slot", "place", at, F.least(F.lit(block), until_end, F.col("goal") - begun).alias("words"), until_end.alias("_room"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block: int = BLOCK,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """(id, source, size, source_size, target, taken) per row: how many of its words the mix takes.

    Each source's documents stand in a line shuffled by the hash of their ids and cut into
    blocks of ``block`` words; ``schedule`` draws the blocks. A source is gone through at most
    ``most`` times, so no document is taken more often. The result depends on the rows alone.
    Texts without words take no part; NULL sources are one source; repeated rows are
    documents of their own.
    """
    sizes = cut(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(words_of(whole_text(text_col))).cast("long").alias("size"))
    )
    sources = cut(targets(sizes, weights, share, most))
    known = small(sources.withColumnRenamed("source", "_source"))
    placed = cut(sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    lined = running_total(placed, "place", hashed_lane("id"), ["id", "size"], F.col("size"), "start").withColumn("end", F.col("start") + F.col("size"))

    full = F.col("words") == F.least(F.lit(block), F.col("_room"))
    drawn = (
        schedule(sources, block)
        .groupBy(F.col("place").alias("_place"), F.col("block").alias("_block"))
        .agg(F.count_if(full).alias("times"), F.coalesce(F.sum(F.when(~full, F.col("words"))), F.lit(0)).alias("part"))
    )
    spans = lined.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
    begin = F.greatest(F.col("start"), F.col("block") * block)
    within = lambda stop: F.greatest(F.least(F.col("end"), F.col("block") * block + stop) - begin, F.lit(0))
    taken = (
        spans.join(drawn, (F.col("place") == F.col("_place")) & (F.col("block") == F.col("_block")), "left")
        .select("id", "source", "size", "source_size", "target", "start", F.coalesce(F.col("times") * within(F.lit(block)) + within(F.col("part")), F.lit(0)).alias("words"))
        .groupBy("id", "source", "size", "source_size", "target", "start")
        .agg(F.sum("words").alias("taken"))
        .drop("start")
    )
    silent = placed.where("size = 0").select("id", "source", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    return taken.union(silent).withColumnsRenamed({"id": id_col, "source": source_col})


def repeat_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row left out, kept or repeated, by its words taken over its size."""
    mixed = mix_sources(docs, text_col=text_col, **options)
    id_col, source_col = mixed.columns[:2]
    times = mixed.groupBy(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.col("size").alias("_size")).agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("_times")
    )
    return (
        docs.withColumn("_words", F.size(words_of(whole_text(text_col))))
        .join(times.where("_times > 0"), docs[id_col].eqNullSafe(F.col("_id")) & docs[source_col].eqNullSafe(F.col("_source")) & (F.col("_words") == F.col("_size")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*(docs[c] for c in docs.columns))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of 150 % of the corpus takes from each document."""
    mixed = mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")

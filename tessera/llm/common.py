"""Helpers shared by the corpus operators: reading, lineage cuts and distributed running sums."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import checkpoint_root

# Words are what stands between these ASCII blanks: space, tab, line feed, vertical tab,
# form feed and carriage return.
BLANK = r"\x20\x09-\x0D"
WORD = f"[^{BLANK}]+"
SHORT_LIST = 1_000_000  # rows of a single id that may be broadcast (8 MB)
CACHES: list[Callable[[], None]] = []  # each empties one large cache of a Python worker


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def cut(df: DataFrame) -> DataFrame:
    """Compute once and keep in the shared checkpoint folder, for narrow frames read again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Compute once into a compressed table of its own in the shared checkpoint folder."""
    path = f"{checkpoint_root(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_caches() -> None:
    """Drops what earlier work left in this Python worker, as Spark keeps workers for later stages."""
    for clear in CACHES:
        clear()
    pa.default_memory_pool().release_unused()


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{BLANK}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def small(df: DataFrame, most: int = 100_000) -> DataFrame:
    """Broadcasts a stored frame of short rows if it has at most ``most`` of them; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= most else df


def hashed_lane(*columns: str, bits: int = 10) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(17), *columns), 64 - bits)


def running_total(df: DataFrame, group: str, lane: Column, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    A group may hold any share of the rows, so none is summed in one task: its rows are dealt
    over a fixed number of lanes, lanes are totalled, and a row's sum is its lane's start plus
    what precedes it in the lane. Rows count in the order of lane, then ``order``. ``df`` is
    read twice; pass a stored frame.
    """
    dealt = df.withColumns({"_lane": lane, "_amount": value})
    before = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_lane").alias("_in"))
        .agg(F.sum("_amount").alias("_total"))
        .withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .drop("_total")
    )
    within = Window.partitionBy(group, "_lane").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("_inside", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    return (
        summed.join(starts, summed[group].eqNullSafe(starts["_group"]) & (summed["_lane"] == starts["_in"]))
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_lane", "_amount", "_group", "_in", "_start", "_inside")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, label, text) of at most ``most`` labelled ids, chosen by hash; the other texts stay where they are.

    ``labels`` holds (id, label); rows with a NULL in either are ignored. Ids that repeat in
    ``docs`` return as often as they occur there.
    """
    known = labels.toDF("id", "label").dropna().groupBy("id").agg(F.min("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(most)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    return rows.join(F.broadcast(chosen), "id").select("id", "label", "text")

"""Surrogate key assignment without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parse import col_of


def assign_surrogate_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Add a dense, unique long ``name`` numbered from ``start``.

    A global ``row_number`` would pull every row into one task. Instead rows are spread
    over ``buckets`` by a hash of ``order``; each bucket is numbered on its own, and the
    bucket sizes (one small row per bucket, so a bounded broadcast) give each bucket its
    offset. The numbering is deterministic when ``order`` is unique, so replays give the
    same keys. ``start`` may be a Column, e.g. one more than an existing maximum.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [col_of(c) for c in order]
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(n)))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # n rows at most: one per bucket; the running sum runs in a single small task.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    return (tagged.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (start_col + F.col("_offset") + within - 1).cast("long"))
            .drop("_bucket", "_offset"))


VERSION_BITS = 20
_MAX_ID = 1 << (62 - VERSION_BITS)


def version_key(business_id: str | Column, ordinal: str | Column) -> Column:
    """A long for the n-th version of a numeric business id: id * 2^20 + n.

    Computed row by row, with no second pass and no global numbering, and stable across
    reruns. Ids from 2^42 on, and versions from 2^20 on, don't fit that way; they get a 62-bit hash
    above all packed keys, where two of a million such versions coincide once in some ten million cases.
    """
    k, n = col_of(business_id).cast("long"), col_of(ordinal).cast("long")
    packs = k.between(1 - _MAX_ID, _MAX_ID - 1) & (n > 0) & (n < F.lit(1 << VERSION_BITS))
    hashed = F.xxhash64(k, n).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    # A product of an id that doesn't pack would overflow even where it isn't used.
    return F.when(packs, F.when(packs, k).otherwise(0) * F.lit(1 << VERSION_BITS) + n).otherwise(hashed)

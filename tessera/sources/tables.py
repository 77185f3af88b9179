"""Reading and publishing tables stored as Parquet under a folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet`` (file or directory).

    A table landed as a few large row groups scans in as few tasks, and everything fused
    into the scan (parsing, map-side aggregation) would run on that many cores only. When
    the scan has fewer partitions than ``min_partitions`` (default: the cluster's default
    parallelism) its rows are spread round-robin first. On a big table the scan already
    has far more partitions and nothing is added. Column pruning and filters still reach
    the Parquet reader below the repartition.
    """
    df = spark.read.parquet(table_path(folder, name))
    want = spark.sparkContext.defaultParallelism if min_partitions is None else min_partitions
    if want and df.rdd.getNumPartitions() < want:
        df = df.repartition(want)
    return df


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
    view_name: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Create a table at ``path`` and return a frame reading it back.

    An existing table is an error unless ``replace`` is set (CREATE OR REPLACE). With
    ``dynamic`` only the partitions present in ``df`` are replaced, which lets a job
    rewrite just the months a batch touched. ``view_name`` also registers a temp view.
    """
    writer = df.write.mode("overwrite" if replace or dynamic else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a report as a temp view (evaluated on read, like a SQL view)."""
    df.createOrReplaceTempView(name)
    return df


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Positional bag union; names come from the first frame."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out

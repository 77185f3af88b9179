"""From raw documents to packed training sequences, stage by stage.

Every stage is written to storage before the next one reads it, so a lost executor or a
restart costs at most the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import read, stored
from tessera.llm.dedup import drop_copies
from tessera.llm.mixing import repeat_documents
from tessera.llm.near_duplicates import keep_one_of_each
from tessera.llm.packing import pack_documents
from tessera.llm.quality import keep_good
from tessera.llm.tokens import tokenizer_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, 2048, tokenizer_path())


STAGES = [
    ("quality rules", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mix of sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns where each piece of text was packed."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs

"""A training corpus from raw documents: clean, deduplicate, mix and pack them.

Each stage takes ``(spark, docs, tables)``, where ``tables`` is the folder that also holds
the labels, and returns a DataFrame. Its result is written as Parquet and read again as
the next stage's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import mixture, overlap_join, packing, substring_dedup, toxicity
from crease.llm.storage import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    return toxicity.without_toxic(docs, table(spark, tables, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles."""
    return overlap_join.one_of_each_group(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without the 50-word windows that a document with a smaller id has too."""
    cut = substring_dedup.without_repeated(docs, size=50)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated, left out or cut so that sources reach their target weights, in mixed order."""
    mixed = mixture.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of at most 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``, one after the other."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)

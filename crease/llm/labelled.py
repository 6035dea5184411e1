"""Labelled documents to learn from, and those held out."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on, and most bytes of their texts.
SAMPLE, SAMPLE_BYTES = 8000, 64 << 20

T = TypeVar("T")


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id; its label is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text", most: int = SAMPLE, most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """``text`` and ``label`` of labelled documents that aren't held out, in hash order of their ids.

    At most ``most`` of them, and as many as fit in ``most_bytes``; texts over a hundredth of
    that are left out, so that no few of them take all the room. Of repeated ids, one text counts.
    """
    rows = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = rows.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = texts.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes // 100).join(F.broadcast(chosen), "doc_id")
    once = found.groupBy("doc_id", "label").agg(F.min(F.struct(F.xxhash64("text"), "text"))["text"].alias("text"))
    # At most ``most`` rows reach this window.
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(order)
    return once.withColumn("size", size).where(F.col("size") <= most_bytes).orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label")


def fitted(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], T]) -> T:
    """What ``fit`` makes of a sample's texts and labels, computed in one task.

    Only the fitted model comes to the driver.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held)
            model = fit(rows.column("text").combine_chunks(), rows.column("label").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    found = sample.coalesce(1).mapInArrow(run, "model binary").toArrow()
    if not found.num_rows:  # no partition, so no task
        return fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    return pickle.loads(found.column("model")[0].as_py())

"""Digests of values that lie in order in their partitions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def runs_digest(rows: DataFrame, key: str, piece: str, name: str) -> DataFrame:
    """SHA-256 of each key's pieces, end to end: one row per run of equal keys.

    All rows of a key must lie together in one partition, in order. Pieces are read as
    they come, so a key may have any number of them.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            keys, found = [], []
            for own, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or own != current:
                    if digest is not None:
                        keys.append(current)
                        found.append(digest.hexdigest())
                    current, digest = own, hashlib.sha256()
                digest.update(part.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(found, pa.string())], [key, name])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], [key, name])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, piece).mapInArrow(run, f"{key} {kind}, {name} string")

"""Keep-one-row-per-key helpers and the revision order of match documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import whole_number


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    Written as ``row_number() == 1`` so Catalyst plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task already keeps only
    its best row per key, so a key that holds a third of all rows arrives at
    its reducer as at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def revision_number(payload: Column | str) -> Column:
    """``meta.revision`` of a match document as a whole number, else null."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return whole_number(F.get_json_object(p, "$.meta.revision"))


def revision_order(payload_hash: Column | None = None) -> list[Column]:
    """Newest first: higher revision (nulls last), later load, smaller file hash.

    Two different payloads of one record landed by the same file load tie on
    all three; the payload's MD5 breaks that tie so every job (batch,
    incremental, streaming) keeps the same row. Rows that no longer carry
    their payload pass its hash.
    """
    return [
        F.col("source_revision").desc_nulls_last(),
        F.col("loaded_at").desc_nulls_last(),
        F.col("file_hash").asc_nulls_last(),
        (F.md5("raw_payload") if payload_hash is None else payload_hash).asc_nulls_last(),
    ]

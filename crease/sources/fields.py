"""Which fields and value types the schemaless raw payloads carry, how often, and since and until when."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.raw import RAW_TABLES, RawZone

#: Objects of a match document whose keys are players' or teams' names, not fields.
NAMED = ("$.info.players", "$.info.registry.people")

_TYPES = {str: "string", bool: "boolean", float: "number", type(None): "null", list: "array", tuple: "object"}


def _constant(text: str) -> None:
    """A bare ``NaN`` stands for an empty table cell; infinities are no JSON."""
    if text != "NaN":
        raise ValueError(text)


def _fields(value: Any, path: str, named: tuple[str, ...]) -> Iterator[tuple[str, str]]:
    yield path, _TYPES[type(value)]
    if isinstance(value, list):
        for inner in value:
            yield from _fields(inner, f"{path}[]", named)
    elif isinstance(value, tuple):  # an object's pairs, so that a repeated key hides nothing
        for key, inner in value:
            yield from _fields(inner, f"{path}.*" if path in named else f"{path}.{key}", named)


def payload_fields(payload: str | None, named: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """Distinct (path, value type) pairs of one payload; text that is no JSON, or none at all, is ``invalid``."""
    try:
        value = json.loads(payload or "", object_pairs_hook=tuple, parse_int=float, parse_constant=_constant)
        return sorted(set(_fields(value, "$", named)))
    except (ValueError, RecursionError):
        return [("$", "invalid")]


def _profile(rows: DataFrame, dataset: str) -> DataFrame:
    named = NAMED if dataset == "matches" else ()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"path": p, "value_type": t} for p, t in payload_fields(text, named)] for text in batch["raw_payload"]]
            yield batch.drop(columns="raw_payload").assign(fields=found)

    record = F.md5(F.to_json(F.struct("record_id", "file_hash")))
    keyed = rows.select(record.alias("record"), F.unix_micros("loaded_at").alias("at"), "raw_payload")
    fields = keyed.mapInPandas(read, "record string, at long, fields array<struct<path string, value_type string>>")
    # Repeated rows of a record are merged first, so a record that fills the table reaches its task as one row a map task.
    span = lambda: (F.min("first").alias("first"), F.max("last").alias("last"))
    per_record = fields.select("record", F.col("at").alias("first"), F.col("at").alias("last"), F.inline("fields")).groupBy("path", "value_type", "record").agg(*span())
    per_field = per_record.groupBy("path", "value_type").agg(F.count(F.lit(1)).alias("records"), *span())
    whole = keyed.agg(F.count_distinct("record").alias("all_records"), F.max("at").alias("newest"))
    return per_field.crossJoin(F.broadcast(whole)).select(  # one row
        F.lit(dataset).alias("dataset_name"), "path", "value_type", "records", (F.col("records") / F.col("all_records")).alias("share"),
        F.timestamp_micros("first").alias("first_loaded_at"), F.timestamp_micros("last").alias("last_loaded_at"),
        F.coalesce(F.col("last") == F.col("newest"), F.lit(False)).alias("in_newest_load"),
    )


def raw_schema_drift(raw: RawZone) -> DataFrame:
    """One row per dataset, path and value type: the records that hold such a value, their share, first and last load.

    ``$`` is the payload, ``.key`` a key of an object and ``[]`` any element of an array. A
    record is a record id in one file; repeated rows count once.
    """
    parts = [_profile(raw.table(name), name) for name in RAW_TABLES if raw.table(name) is not None]
    return reduce(DataFrame.unionByName, parts)
